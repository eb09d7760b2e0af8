"""Payload, fetch and gold queries agree with the plain-Python model."""

import json

import pytest

import model
from pricelake.plans import  landing_queries, payload_queries
from pricelake.sources import inputs

FOLDERS = ["sf001", "odd", "sf01"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_quarantine_matches_model(spark, folder):
    got = {(r.logical_date, r.source_name, r.extracted_at): r.reason
           for r in payload_queries.payload_quarantine(spark, folder).collect()}
    assert got == model.refused(folder)


def test_decode_matches_model(spark, folder):
    got = {(r.logical_date, r.source_name, r.extracted_at): (r.kind, json.loads(r.payload) if r.payload else None)
           for r in payload_queries.json_decode_encode(spark, folder).collect()}
    want = {k: (v["kind"], v["obj"]) for k, v in model.examine(folder).items()}
    assert got == want


def test_dropped_prices_match_model(spark, folder):
    ex = model.examine(folder)
    null_want, falsy_want = set(), {}
    for (ld, src, ts), info in ex.items():
        if info["reason"] or info["shape"] not in ("price_map", "asset_records"):
            continue
        for coin, code, present, v, kept in info["cands"]:
            if kept:
                continue
            if info["shape"] == "price_map":
                null_want.add((ld, src, ts, coin, code))
            else:
                falsy_want[(ld, src, ts, coin)] = v if present else "absent"
    null_got = {tuple(r) for r in payload_queries.drop_null_price(spark, folder).collect()}
    assert null_got == null_want
    falsy_got = {(r.logical_date, r.source_name, r.extracted_at, r.coin_id):
                 (json.loads(r.raw_price) if r.raw_price is not None else "absent")
                 for r in payload_queries.drop_falsy_price(spark, folder).collect()}
    assert falsy_got == falsy_want


def test_bronze_scan_date_parameter(spark, folder):
    raw = inputs.raw_payloads(spark, folder)
    first = raw.agg({"logical_date": "min"}).first()[0]
    rows = landing_queries.bronze_scan_date(spark, folder, first).collect()
    assert rows and all(r.extracted_at is not None for r in rows)


@pytest.mark.parametrize("name", ["odd", "sf01"])
def test_stale_source_days_match_model(spark, request, name):
    folder = request.getfixturevalue(name)
    raw = model.load(folder, "raw_payloads")
    latest = raw.sort_values("extracted_at").groupby(["logical_date", "source_name"]).tail(1)
    keys = {(r.logical_date, r.source_name, r.extracted_at.to_pydatetime()) for r in latest.itertuples(index=False)}
    want = {}
    for key, info in model.examine(folder).items():
        if key not in keys or info["shape"] not in ("price_map", "asset_records"):
            continue
        if info["reason"]:
            want[key] = "refused:" + info["reason"]
        elif not any(c[4] for c in info["cands"]):
            want[key] = "no_quotes"
    got = {(r.logical_date, r.source_name, r.extracted_at): r.status
           for r in payload_queries.stale_source_days(spark, folder).collect()}
    assert got == want
    if name == "sf01":
        assert want
