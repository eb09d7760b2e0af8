"""Quotes saved from refused and misattributed versions, against the rules in plain Python."""

import datetime as dt
import json

import pytest

import model
from pricelake import schemas
from pricelake.operators import recovery

NOW = dt.datetime(2024, 6, 1, 12)


def good_price(value):
    return model.is_numeric(value) and abs(model.to_float(value)) < 1e10


def saved(folder):
    """{silver key: price} of what normalization loses, and every dropped part."""
    catalog = model.catalog(folder)
    best, dropped = {}, set()
    for row in model.load(folder, "raw_payloads").itertuples(index=False):
        fits = [row.source_name] if row.source_name in catalog else [
            name for name in catalog if name.lower().strip(" ") == row.source_name.lower().strip(" ")]
        kind, payload = model.decode(row.raw_json_payload)
        if len(fits) != 1 or catalog[fits[0]]["shape"] not in ("price_map", "asset_records") or payload is None:
            continue
        found, _ = model.candidates(catalog[fits[0]]["shape"], payload, catalog[fits[0]]["currencies"])
        at = row.extracted_at.to_pydatetime()
        version = (row.logical_date, row.source_name, at)
        dropped |= {(*version, coin, None, "bad_entry") for coin, entry in payload.items() if not isinstance(entry, dict)}
        for coin, code, _, value, kept in found:
            if kept and good_price(value):
                key, own = (coin, code, at, fits[0]), ((-row.logical_date.toordinal(), row.source_name), model.to_price(value))
                best[key] = min(best.get(key, own), own, key=lambda ranked: ranked[0])
            elif kept:
                dropped.add((*version, coin, code, "overflow" if model.is_numeric(value) else "bad_price"))
    given = model.quotes(folder)
    return {key: price for key, (_, price) in best.items() if key not in given}, dropped


def test_names_that_fit_several_sources_stay_unknown(spark):
    # Made-up sources and payloads.
    source = ("batch", "price_map", "", "/", [("a", "A")], ["usd"], 0.0, 1)
    sources = spark.createDataFrame([("One", *source), ("one", *source), ("Two", *source)], schemas.SOURCES)
    then, payload = dt.datetime(2024, 1, 2), json.dumps({"a": {"usd": 1}, "b": 5, "c": {"usd": "N/A"}, "d": {"usd": 1e10}})
    landing = spark.createDataFrame([(dt.date(2024, 1, day), name, payload, then, then) for day, name in
                                     [(1, "ONE"), (1, " two "), (1, "TWO"), (2, "two"), (2, "three")]], schemas.LANDING)
    parts = recovery.examine_parts(landing, sources)
    assert [tuple(r) for r in recovery.lost_quotes(parts).collect()] == [("a", "USD", then, "Two", 1)]
    assert {tuple(r)[3:] for r in recovery.dropped_parts(parts).collect()} == {
        ("b", None, "bad_entry"), ("c", "USD", "bad_price"), ("d", "USD", "overflow")}
