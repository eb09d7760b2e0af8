"""Row-style payloads and payload formats against the rules in plain Python."""

import datetime as dt
import json

import pytest

import model
from pricelake import schemas
from pricelake.operators import formats, row_layouts
from pricelake.plans import payload_queries

NOW = dt.datetime(2024, 6, 1, 12)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_a_further_layout_needs_settings_only(spark):
    # Made-up source and payloads.
    coins = [("a", "A"), ("b", "B"), ("b", "B"), ("c", "C"), ("d", "C"), (None, None)]
    sources = spark.createDataFrame([("one", "batch", "bars", "", "/", coins, None, 0.0, 1)], schemas.SOURCES)
    bars = [["A", 1], {"t": "A", "v": 1}, {"t": "A", "v": "2.5"}, {"t": "B", "v": -1}, {"t": "C", "v": 1}, {"t": None, "v": 1}, {"t": "A"},
            {"t": "A", "v": 1e10}, {"t": "A", "v": True}]
    then = dt.datetime(2024, 1, 2)
    landing = spark.createDataFrame([(dt.date(2024, 1, 1), "one", text, then, then) for text in
                                     (json.dumps(json.dumps({"bars": bars})), "{", '{"bars": {}}', '{"bars": []}')], schemas.LANDING)
    rows = row_layouts.examine_rows(landing, sources, {"bars": row_layouts.Layout("bars", "t", "v", "EUR")})
    assert sorted((r.coin_id, r.vs_currency, float(r.price)) for r in row_layouts.row_quotes(rows).collect()) == [("a", "EUR", 2.5), ("b", "EUR", -1)]
    faults = sorted((r.at is None, r.at or 0, r.fault) for r in rows.where("fault is not null").collect())
    assert faults == [(False, 0, "unknown_symbol"), (False, 4, "ambiguous_symbol"), (False, 5, "unknown_symbol"), (False, 6, "bad_price"),
                      (False, 7, "overflow"), (False, 8, "bad_price"), (True, 0, "no_rows"), (True, 0, "no_rows")]


def test_fields_of_a_document():
    text = '{"a": {"x": 1, "x": null, "y.z": [true, [2.5]]}, "b": "s"}'
    inner = {("$", "object"), ("$.*", "object"), ("$.*", "string"), ("$.*.x", "null"), ("$.*.y.z", "array"), ("$.*.y.z[]", "boolean"),
             ("$.*.y.z[]", "array"), ("$.*.y.z[][]", "number")}
    assert formats.fields(text, True) == formats.fields(json.dumps(text), True) == inner
    assert formats.fields('{"a": 1}', False) == {("$", "object"), ("$.a", "number")}
    assert formats.fields('"{"', True) == formats.fields("NaN", True) == formats.fields("", True) == {("$", "invalid")}


def test_payload_formats(spark, folder):
    shapes = {r.source_name: r.shape for r in model.load(folder, "price_sources").itertuples(index=False)}
    versions = {(r.logical_date, r.source_name, r.extracted_at): r.raw_json_payload for r in model.load(folder, "raw_payloads").itertuples(index=False)}
    want = {}
    for (_, source, at), text in versions.items():
        for field in formats.fields(text, shapes.get(source, "price_map") in ("price_map", "asset_records")):
            n, first, last = want.get((source, *field), (0, at, at))
            want[source, *field] = n + 1, min(first, at), max(last, at)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in payload_queries.payload_format_changes(spark, folder).collect()}
    assert got == want
