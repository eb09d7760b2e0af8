"""A plain-Python model of the payload and fetch rules, used as a test oracle.

It reads the input tables with pandas and applies the rules row by row
with the standard json module and exact Decimal arithmetic.
"""

import datetime as dt
import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

NUMERIC = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _strict(text):
    def reject(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=reject)


def load(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def catalog(folder):
    src = load(folder, "price_sources")
    out = {}
    for r in src.itertuples(index=False):
        cur = list(r.vs_currencies) if r.vs_currencies is not None else None
        coins = [c["id"] for c in r.coins] if r.coins is not None else None
        out[r.source_name] = dict(shape=r.shape, currencies=cur, coins=coins, style=r.request_style,
                                  endpoint=r.endpoint, base_url=r.base_url, sleep=r.sleep_seconds)
    return out


def decode(text):
    try:
        v = _strict(text)
    except Exception:
        return "invalid", None
    if isinstance(v, str):
        try:
            inner = _strict(v)
        except Exception:
            return "invalid", None
        return ("encoded_object", inner) if isinstance(inner, dict) else ("other", None)
    return ("object", v) if isinstance(v, dict) else ("other", None)


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def is_numeric(v):
    return is_number(v) or (isinstance(v, str) and NUMERIC.match(v) is not None)


def to_float(v):
    return float(v) if is_number(v) else float(v.strip())


def to_price(v):
    f = to_float(v)
    return Decimal(repr(f)).quantize(Decimal("1E-10"), rounding=ROUND_HALF_UP) + Decimal(0)


def candidates(shape, obj, currencies):
    """[(coin, code, present, value, kept)] and whether some entry is bad."""
    out, bad_entry = [], False
    lookups = []
    for c in currencies if currencies is not None else ["usd"]:
        pair = (c.lower(), c.upper())
        if pair not in lookups:
            lookups.append(pair)
    for coin, entry in obj.items():
        if not isinstance(entry, dict):
            bad_entry = True
            continue
        if shape == "price_map":
            for key, code in lookups:
                present = key in entry
                v = entry.get(key)
                out.append((coin, code, present, v, present and v is not None))
        else:
            present = "priceUsd" in entry
            v = entry.get("priceUsd")
            out.append((coin, "USD", present, v, bool(v)))
    return out, bad_entry


def examine(folder):
    """Per version: dict with kind, obj, shape, reason, candidates."""
    cat = catalog(folder)
    raw = load(folder, "raw_payloads")
    versions = {}
    for r in raw.itertuples(index=False):
        key = (r.logical_date, r.source_name, r.extracted_at.to_pydatetime())
        if key in versions:
            versions[key]["copies"] += 1
            continue
        kind, obj = decode(r.raw_json_payload)
        src = cat.get(r.source_name)
        shape = src["shape"] if src else None
        info = dict(kind=kind, obj=obj, shape=shape, copies=1, reason=None, cands=[],
                    currencies=(src["currencies"] if src and src["currencies"] is not None else ["usd"]))
        if shape in ("price_map", "asset_records"):
            if kind in ("invalid", "other"):
                info["reason"] = "invalid_json"
            else:
                cands, bad_entry = candidates(shape, obj, info["currencies"])
                info["cands"] = cands
                kept = [c for c in cands if c[4]]
                if bad_entry:
                    info["reason"] = "bad_entry"
                elif any(not is_numeric(c[3]) for c in kept):
                    info["reason"] = "bad_price"
                elif any(not (abs(to_float(c[3])) < 1e10) or math.isinf(to_float(c[3])) for c in kept):
                    info["reason"] = "overflow"
        versions[key] = info
    return versions


def quotes(folder):
    """{(coin, currency, source_timestamp, source): price} of accepted versions."""
    out = {}
    for (ld, src, ts), info in examine(folder).items():
        if info["shape"] not in ("price_map", "asset_records") or info["reason"]:
            continue
        for coin, code, _, v, kept in info["cands"]:
            if kept:
                out[(coin, code, ts, src)] = to_price(v)
    return out


def refused(folder):
    return {k: v["reason"] for k, v in examine(folder).items()
            if v["shape"] in ("price_map", "asset_records") and v["reason"]}


def _ratio(num, den):
    """num/den rounded half away from zero to an integer (exact)."""
    q = (2 * abs(num) + abs(den)) // (2 * abs(den))
    return q if (num >= 0) == (den >= 0) else -q


def gold_range(quote_map, stored=None):
    """Day-by-day gold over {(coin, cur, ts, src): price}; stored {(day, coin, cur): avg}."""
    groups = {}
    for (coin, cur, ts, _), p in quote_map.items():
        groups.setdefault((ts.date(), coin, cur), []).append(p)
    unit = Decimal("1E-10")
    stats = {}
    for key, ps in groups.items():
        units = [int(p / unit) for p in ps]
        s, n = sum(units), len(units)
        stats[key] = (s, n, min(ps), max(ps), Decimal(_ratio(s, n)) * unit)
    out = {}
    for (day, coin, cur), (s, n, lo, hi, avg) in stats.items():
        prev_key = (day - dt.timedelta(days=1), coin, cur)
        if prev_key in stats:
            p = stats[prev_key][4]
        else:
            p = (stored or {}).get(prev_key)
        vol = None if lo == 0 else Decimal(_ratio(int((hi - lo) / unit) * 10**6, int(lo / unit))) / 10**4
        if p is None or p == 0:
            chg = Decimal(0)
        else:
            pu = int(p / unit)
            chg = Decimal(_ratio((s - n * pu) * 10**6, n * pu)) / 10**4
        out[(day, coin, cur)] = (avg, lo, hi, vol, chg)
    return out


def request_plan(cat):
    plan = {}
    for name, s in cat.items():
        if not s["coins"] or s["style"] not in ("batch", "per_asset") or s["endpoint"] is None:
            continue
        if s["style"] == "batch":
            plan[name] = [(0, None)]
        else:
            plan[name] = list(enumerate(s["coins"]))
    return plan


def fetch_runs(folder):
    """Per run: (ok, failed_seq, logical_date, source, fetched_at, payload or None)."""
    cat = catalog(folder)
    plan = request_plan(cat)
    log = load(folder, "fetch_log")
    runs = {}
    for r in log.itertuples(index=False):
        run = runs.setdefault(r.run_id, dict(ld=r.logical_date, src=r.source_name, at=None, req={}))
        at = r.requested_at.to_pydatetime()
        run["at"] = at if run["at"] is None else max(run["at"], at)
        prev = run["req"].get(r.request_seq)
        if prev is None or r.attempt > prev[0]:
            status = None if pd.isna(r.status_code) else int(r.status_code)
            run["req"][r.request_seq] = (r.attempt, status, r.body, r.asset_id)
    out = {}
    for rid, run in runs.items():
        steps = plan.get(run["src"])
        if steps is None:
            out[rid] = (False, None, run["ld"], run["src"], run["at"], None)
            continue
        style = cat[run["src"]]["style"]
        failed, doc = None, {}
        for seq, coin in steps:
            last = run["req"].get(seq)
            ok = last is not None and last[1] == 200
            body_obj = None
            if ok:
                try:
                    body_obj = _strict(last[2])
                except Exception:
                    ok = False
                if style == "per_asset" and not isinstance(body_obj, dict):
                    ok = False
            if not ok:
                failed = seq
                break
            if style == "batch":
                doc = body_obj
            else:
                doc[coin] = body_obj.get("data", {})
        if failed is None:
            out[rid] = (True, None, run["ld"], run["src"], run["at"], doc)
        else:
            out[rid] = (False, failed, run["ld"], run["src"], run["at"], None)
    return out


def ingest(folder):
    best = {}
    for ok, _, ld, src, at, doc in fetch_runs(folder).values():
        if ok and ((ld, src) not in best or at > best[(ld, src)][0]):
            best[(ld, src)] = (at, doc)
    return best


def payload_quotes(text, source, extracted_at, cat):
    """Quotes {(coin, code, ts, source): price} of one payload, or None when refused."""
    src = cat.get(source)
    shape = src["shape"] if src else None
    if shape not in ("price_map", "asset_records"):
        return {}
    kind, obj = decode(text)
    if kind in ("invalid", "other"):
        return None
    currencies = src["currencies"] if src["currencies"] is not None else ["usd"]
    cands, bad_entry = candidates(shape, obj, currencies)
    kept = [c for c in cands if c[4]]
    if bad_entry or any(not is_numeric(c[3]) for c in kept):
        return None
    if any(not (abs(to_float(c[3])) < 1e10) for c in kept):
        return None
    return {(c[0], c[1], extracted_at, source): to_price(c[3]) for c in kept}


def daily_runs(folder, first, last):
    """Run the daily job for every logical date first..last in order.

    Returns the gold rows written, {(day, coin, cur): (avg, lo, hi, vol, chg)}.
    """
    cat = catalog(folder)
    raw = load(folder, "raw_payloads")
    bronze = {}
    for r in raw.sort_values("extracted_at").itertuples(index=False):
        bronze[(r.logical_date, r.source_name)] = (r.extracted_at.to_pydatetime(), r.raw_json_payload)
    ingested = ingest(folder)
    qh = load(folder, "quote_history")
    silver = {(r.coin_id, r.vs_currency, r.source_timestamp.to_pydatetime(), r.source_name): r.price + 0
              for r in qh.itertuples(index=False)}
    gh = load(folder, "gold_history")
    gold_avg = {(r.metric_date, r.coin_id, r.vs_currency): r.avg_price for r in gh.itertuples(index=False)}
    written = {}
    day = first
    while day <= last:
        for (ld, src), (at, doc) in ingested.items():
            if ld == day:
                bronze[(ld, src)] = (at, json.dumps(doc))
        for (ld, src), (at, text) in bronze.items():
            if ld == day:
                silver.update(payload_quotes(text, src, at, cat) or {})
        todays = {k: v for k, v in silver.items() if k[2].date() == day}
        stored = {(day - dt.timedelta(days=1), c, cur): gold_avg[(day - dt.timedelta(days=1), c, cur)]
                  for (_, c, cur) in {(None, k[0], k[1]) for k in todays}
                  if (day - dt.timedelta(days=1), c, cur) in gold_avg}
        for key, row in gold_range(todays, stored).items():
            written[key] = row
            gold_avg[key] = row[0]
        day += dt.timedelta(days=1)
    return written
