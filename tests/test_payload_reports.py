"""Reports over payloads, runs and stored quotes agree with the plain-Python model."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import model
from pricelake.functions import jsonvalues
from pricelake.functions.jsonvalues import members_one_by_one, numbers_as_strings
from pricelake.plans import  landing_queries, payload_queries
from pricelake.session import prepare

NOW = dt.datetime(2025, 1, 1)
PARSED = ("price_map", "asset_records")


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def accepted(folder, *shapes):
    return {k: v for k, v in model.examine(folder).items() if v["shape"] in (shapes or PARSED) and not v["reason"]}


def kept_quotes(versions):
    """{(coin, code, time, source): (logical date, value)} of accepted versions."""
    return {(coin, code, ts, src): (ld, value) for (ld, src, ts), info in versions.items()
            for coin, code, _, value, kept in info["cands"] if kept}


def landed(folder):
    return model.load(folder, "raw_payloads").groupby(["logical_date", "source_name", "extracted_at"])


class Sent(str):
    """A JSON number as it was written."""


def text_of(value):
    return str(value) if isinstance(value, Sent) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def sent_prices(folder):
    """{(logical date, source, time, coin, code): JSON text} of all members that could be prices."""
    texts, catalog = {}, model.catalog(folder)
    for r in model.load(folder, "raw_payloads").itertuples(index=False):
        shape = (catalog.get(r.source_name) or {}).get("shape")
        if shape not in PARSED or not isinstance(model.decode(r.raw_json_payload)[1], dict):
            continue
        doc = json.loads(r.raw_json_payload, parse_float=Sent, parse_int=Sent)
        if isinstance(doc, str):
            doc = json.loads(doc, parse_float=Sent, parse_int=Sent)
        for coin, entry in doc.items():
            for name, value in (entry.items() if isinstance(entry, dict) else ()):
                code = name.upper() if shape == "price_map" and name == name.lower() else "USD" if name == "priceUsd" else None
                if code:
                    texts[r.logical_date, r.source_name, r.extracted_at.to_pydatetime(), coin, code] = text_of(value)
    return texts


def test_price_texts_are_those_sent(spark, folder):
    texts = sent_prices(folder)
    want = {key: (texts[ld, key[3], key[2], key[0], key[1]], model.to_price(value))
            for key, (ld, value) in kept_quotes(accepted(folder)).items()}
    got = {tuple(r[:4]): (r.raw_value, r.price + 0) for r in payload_queries.price_to_decimal(spark, folder).select(
        "coin_id", "vs_currency", "source_timestamp", "source_name", "raw_value", "price").collect()}
    assert got == want
    dropped = {(ld, src, ts, coin): texts.get((ld, src, ts, coin, "USD"))
               for (ld, src, ts), info in accepted(folder, "asset_records").items()
               for coin, _, _, _, kept in info["cands"] if not kept}
    assert {tuple(r[:4]): r.raw_price for r in payload_queries.drop_falsy_price(spark, folder).collect()} == dropped


def test_numbers_keep_their_spelling(spark):
    # Made-up text with what could be mistaken for numbers and quotes inside strings.
    text = r'{"a": {"p": 1.50, "q" : -1e-06, "s": "\"x\": 1, \\"}, "b\"": 0.0, "c": [1], "d": "2"}'
    row = spark.createDataFrame([(text,)], "t string").select(numbers_as_strings(F.col("t"))).first()
    assert json.loads(row[0]) == {"a": {"p": "1.50", "q": "-1e-06", "s": '"x": 1, \\'}, 'b"': "0.0", "c": [1], "d": "2"}


def test_documents_too_large_for_one_variant_are_parsed_by_member(spark):
    prepare(spark)
    rows = spark.createDataFrame(
        [('{"a":{"usd":1.5},"b":null,"c":5,"a":{"usd":2}}',), ('{"a":{"usd":1}',), ("{}",)], "t string")
    members = F.map_entries(members_one_by_one(F.col("t")))
    got = [r[0] and [tuple(x) for x in r[0]] for r in rows.select(
        F.transform(members, lambda x: F.struct(x["key"], F.to_json(x["value"])))).collect()]
    assert got == [[("a", '{"usd":2}'), ("b", "null"), ("c", "5")], None, []]


def test_large_payloads_decode_like_others(spark, monkeypatch):
    prepare(spark)
    # Made-up payloads, some of them damaged on purpose.
    texts = ['{"a":{"usd":1.5},"b":null,"c":5,"d":"{}","e":[1],"a":{"usd":2}}', '{"a":{"usd":1}', "{'a':{'usd':1}}",
             '[1,{"a":{"usd":2}}]', '"no object at all"', '{"a":NaN,"b":{"usd":1}}']
    rows = spark.createDataFrame([(t,) for t in texts + [json.dumps(t) for t in texts]], "t string").repartition(1)

    def decoded():
        kind, members = jsonvalues.decode_payload(F.col("t"))
        return rows.select("t", kind, F.to_json(members)).collect()

    want, parse = decoded(), F.try_parse_json
    monkeypatch.setattr(jsonvalues, "LARGE_BYTES", 10)
    monkeypatch.setattr(F, "try_parse_json", lambda text: F.when(F.octet_length(text) <= 10, parse(text)))
    assert decoded() == want


def test_flattened_payloads(spark, folder):
    for shape, query in (("price_map", payload_queries.flatten_price_map),
                         ("asset_records", payload_queries.flatten_asset_records)):
        got = {(r.coin_id, r.vs_currency, r.source_timestamp, r.source_name): r.price + 0
               for r in query(spark, folder).collect()}
        assert got == {k: model.to_price(v) for k, (_, v) in kept_quotes(accepted(folder, shape)).items()}


def test_catalog_lookups(spark, folder):
    versions = model.examine(folder)
    assert {tuple(r[:3]): (r["shape"], r.parsed) for r in payload_queries.dispatch_by_source(spark, folder).collect()} == {
        k: (v["shape"], v["shape"] in PARSED) for k, v in versions.items()}
    assert {tuple(r[:3]): r.vs_currencies for r in payload_queries.source_settings_lookup(spark, folder).collect()} == {
        k: v["currencies"] for k, v in versions.items()}


def test_currencies_nobody_asked_for(spark, folder):
    want = {(*key, coin, name) for key, info in accepted(folder, "price_map").items()
            for coin, entry in info["obj"].items() for name in entry
            if name not in [c.lower() for c in info["currencies"]]}
    assert {tuple(r) for r in payload_queries.currency_allowlist(spark, folder).collect()} == want


def test_lineage_stamps(spark, folder):
    first = {(ld, src, ts.to_pydatetime()): at.to_pydatetime() for (ld, src, ts), at in landed(folder)["landed_at"].min().items()}
    want = {key: (ld, first[ld, key[3], key[2]], NOW) for key, (ld, _) in kept_quotes(accepted(folder)).items()}
    got = {tuple(r[:4]): tuple(r[4:]) for r in payload_queries.stamp_lineage(spark, folder, NOW).collect()}
    assert got == want


def test_counts_by_source_and_day(spark, folder):
    versions, by_source, by_day = model.examine(folder), {}, {}
    for (ld, src, ts), info in versions.items():
        day = by_day.setdefault(ld, [set(), 0, 0, 0])
        day[0].add(src)
        day[1] += 1
        if info["shape"] in PARSED and info["reason"]:
            day[2] += 1
        elif info["shape"] in PARSED:
            kept = [c[:2] for c in info["cands"] if c[4]]
            day[3] += len(set(kept))
            if kept:
                total = by_source.setdefault((ld, src), [0, 0])
                total[0] += len(kept) * info["copies"]
                total[1] += len(set(kept))
    assert {tuple(r[:2]): [*r[2:]] for r in payload_queries.union_sources(spark, folder).collect()} == by_source
    assert {r[0]: [*r[1:]] for r in landing_queries.daily_row_counts(spark, folder).collect()} == {
        ld: [len(sources), *rest] for ld, (sources, *rest) in by_day.items()}


def test_coins_outside_the_catalog_and_missing_ones(spark, folder):
    catalog, seen = model.catalog(folder), {}
    quotes = kept_quotes(accepted(folder))
    for coin, _, ts, src in quotes:
        if coin not in (catalog[src]["coins"] or []):
            seen.setdefault((src, coin), []).append(ts)
    assert {tuple(r[:2]): tuple(r[2:]) for r in payload_queries.untracked_coins(spark, folder).collect()} == {
        k: (len(times), min(times), max(times)) for k, times in seen.items()}
    plan = model.request_plan(catalog)
    missing = set()
    for (ld, src, ts), info in accepted(folder).items():
        codes = [c.upper() for c in info["currencies"]] if info["shape"] == "price_map" else ["USD"]
        for coin in catalog[src]["coins"] if src in plan else []:
            missing |= {(ld, src, ts, coin, code) for code in codes if (coin, code, ts, src) not in quotes}
    assert {tuple(r) for r in payload_queries.missing_configured_quotes(spark, folder).collect()} == missing


def test_rerun_stamps_bronze(spark, folder):
    raw = model.load(folder, "raw_payloads").sort_values("extracted_at")
    want = {(r.logical_date, r.source_name): (r.raw_json_payload, NOW) for r in raw.itertuples(index=False)}
    got = {tuple(r[:2]): tuple(r[2:]) for r in landing_queries.audit_timestamps(spark, folder, NOW).collect()}
    assert got == want
