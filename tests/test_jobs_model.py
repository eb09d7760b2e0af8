"""Job results against the plain-Python model: restatement, refresh, bronze merge, sketches."""

import datetime as dt
import json

import model
from pricelake.plans import  quote_queries


def _n(x):
    return None if x is None else x + 0


def history(folder):
    qh = model.load(folder, "quote_history")
    quotes = {(r.coin_id, r.vs_currency, r.source_timestamp.to_pydatetime(), r.source_name): r.price + 0
              for r in qh.itertuples(index=False)}
    gh = model.load(folder, "gold_history")
    stored = {(r.metric_date, r.coin_id, r.vs_currency): r.avg_price for r in gh.itertuples(index=False)}
    return quotes, stored


def silver_with_landing(folder):
    quotes, stored = history(folder)
    merged = dict(quotes)
    merged.update(model.quotes(folder))
    return merged, stored


def test_approx_distinct_coins_within_bounds(spark, sf001):
    qh = model.load(sf001, "quote_history")
    qh["day"] = qh.source_timestamp.dt.date
    exact = qh.groupby(["day", "source_name"]).coin_id.nunique().to_dict()
    got = {(r.metric_date, r.source_name): r.approx_coins
           for r in quote_queries.approx_distinct_coins_daily(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n < 10:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_quote_outliers_match_exact_lower_median(spark, sf001):
    import statistics

    qh = model.load(sf001, "quote_history")
    groups = {}
    for r in qh.itertuples(index=False):
        groups.setdefault((r.source_timestamp.date(), r.coin_id, r.vs_currency), []).append(r)
    want = set()
    for key, rows in groups.items():
        if len(rows) < 3:
            continue
        med = statistics.median_low(sorted(float(r.price) for r in rows))
        if med == 0:
            continue
        for r in rows:
            if abs((float(r.price) - med) * 100 / abs(med)) > 50.0:
                want.add((key[0], r.coin_id, r.vs_currency, r.source_name, r.source_timestamp.to_pydatetime()))
    got = {(r.metric_date, r.coin_id, r.vs_currency, r.source_name, r.source_timestamp)
           for r in quote_queries.quote_outliers(spark, sf001).collect()}
    assert want and got == want
