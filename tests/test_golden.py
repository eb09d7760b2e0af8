"""A hand-worked three-day case from bronze to gold, and value edge cases."""

import datetime as dt
from decimal import Decimal as D

import pytest

from pricelake import schemas
from pricelake.operators import payloads
from pricelake.operators.contracts import ContractViolation
from pricelake.plans import stages
from pricelake.sources.warehouse import Warehouse

T = dt.datetime
DAY = dt.date


def sources_df(spark, pm_currencies=("usd", "eur")):
    coins = [("orvane", "ORV"), ("tessil", "TSL"), ("brimcoin", "BRM"), ("lumora", "LMR")]
    rows = [
        ("pm", "batch", "price_map", "https://example.invalid", "/quotes", coins,
         list(pm_currencies) if pm_currencies is not None else None, 0.5, 30),
        ("ar", "per_asset", "asset_records", "https://example.invalid", "/coins", coins[:2], ["usd"], 0.25, 90),
    ]
    return spark.createDataFrame(rows, schemas.SOURCES)


def bronze_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BRONZE)


# Provider payloads below are made up for the test; some are deliberately
# malformed (truncated JSON, non-object entries, non-numeric prices).
GOLDEN_BRONZE = [
    (DAY(2024, 1, 1), "pm", '{"orvane":{"usd":250,"eur":220},"tessil":{"usd":12,"eur":null},"brimcoin":{"usd":0}}',
     T(2024, 1, 1, 0, 5, 0)),
    (DAY(2024, 1, 1), "ar", '{"orvane":{"id":"orvane","priceUsd":"251.5"},"tessil":{}}', T(2024, 1, 1, 0, 5, 2)),
    (DAY(2024, 1, 2), "pm", '{"orvane":{"usd":260,"eur":209,"gbp":190},"brimcoin":{"usd":0.5}}', T(2024, 1, 2, 0, 5, 0)),
    (DAY(2024, 1, 2), "ar", '{"orvane":{"priceUsd":"261"},"tessil":{"priceUsd":"12.6"}}', T(2024, 1, 2, 0, 5, 2)),
    (DAY(2024, 1, 2), "other", '{"orvane":{"usd":1}}', T(2024, 1, 2, 0, 5, 4)),
    (DAY(2024, 1, 4), "pm", '{"orvane":{"usd":270}}', T(2024, 1, 4, 0, 5, 0)),
    (DAY(2024, 1, 4), "ar", '{"orvane":{"priceUsd":""},"tessil":{"priceUsd":0},"lumora":{"priceUsd":"0"}}',
     T(2024, 1, 4, 0, 5, 2)),
]

GOLDEN_GOLD = {
    (DAY(2024, 1, 1), "orvane", "EUR"): ("220", "220", "220", "0", "0"),
    (DAY(2024, 1, 1), "orvane", "USD"): ("250.75", "250", "251.5", "0.6", "0"),
    (DAY(2024, 1, 1), "brimcoin", "USD"): ("0", "0", "0", None, "0"),
    (DAY(2024, 1, 1), "tessil", "USD"): ("12", "12", "12", "0", "0"),
    (DAY(2024, 1, 2), "orvane", "EUR"): ("209", "209", "209", "0", "-5"),
    (DAY(2024, 1, 2), "orvane", "USD"): ("260.5", "260", "261", "0.3846", "3.8883"),
    (DAY(2024, 1, 2), "brimcoin", "USD"): ("0.5", "0.5", "0.5", "0", "0"),
    (DAY(2024, 1, 2), "tessil", "USD"): ("12.6", "12.6", "12.6", "0", "5"),
    (DAY(2024, 1, 4), "orvane", "USD"): ("270", "270", "270", "0", "0"),
    (DAY(2024, 1, 4), "lumora", "USD"): ("0", "0", "0", None, "0"),
}


def expected(table):
    return {k: tuple(None if x is None else D(x).normalize() if D(x) != 0 else D(0) for x in v) for k, v in table.items()}


def normalize_one(spark, payload, shape="pm", currencies=("usd", "eur")):
    bronze = bronze_df(spark, [(DAY(2024, 1, 1), shape, payload, T(2024, 1, 1, 0, 5))])
    ex = payloads.examine(bronze, sources_df(spark, currencies))
    reasons = [r.reason for r in ex.select("reason").collect()]
    quotes = {(r.coin_id, r.vs_currency): r.price for r in payloads.quotes(ex).collect()}
    return reasons[0], quotes


# Made-up payloads, several deliberately corrupted, one per rule.
@pytest.mark.parametrize("payload,shape,currencies,reason,quotes", [
    ('{"orvane":null}', "pm", ("usd",), "bad_entry", {}),
    ('{"orvane":5}', "ar", ("usd",), "bad_entry", {}),
    ('"{\\"orvane\\":{\\"usd\\":1}}"', "pm", ("usd",), None, {("orvane", "USD"): D("1")}),
    ('{"orvane":{"USD":1}}', "pm", ("usd",), None, {}),
    ('{"orvane":{"usd":1}}', "pm", None, None, {("orvane", "USD"): D("1")}),
    ('{"orvane":{"usd":1}}', "pm", (), None, {}),
    ('{"orvane":{"usd":0}}', "pm", ("usd",), None, {("orvane", "USD"): D("0")}),
    ('{"orvane":{"priceUsd":0}}', "ar", ("usd",), None, {}),
    ('{"orvane":{"usd":""}}', "pm", ("usd",), "bad_price", {}),
    ('{"orvane":{"priceUsd":""}}', "ar", ("usd",), None, {}),
    ('{"orvane":{"usd":-1}}', "pm", ("usd",), None, {("orvane", "USD"): D("-1")}),
    ('{"orvane":{"usd":"abc"}}', "pm", ("usd",), "bad_price", {}),
    ('{"orvane":{"priceUsd":"318.1234567890499999"}}', "ar", ("usd",), None,
     {("orvane", "USD"): D("318.1234567891")}),
    ('{"orvane":{"usd":2}}', "pm", ("usd", "USD"), None, {("orvane", "USD"): D("2")}),
    ('{"orvane":{"usd":1e10}}', "pm", ("usd",), "overflow", {}),
    ('{"orvane":{"priceUsd":"0"}}', "ar", ("usd",), None, {("orvane", "USD"): D("0")}),
    ('{"orvane":{"priceUsd":" 1.5 "}}', "ar", ("usd",), None, {("orvane", "USD"): D("1.5")}),
    ('{"orvane":{"priceUsd":true}}', "ar", ("usd",), "bad_price", {}),
    ('{"orvane":{"priceUsd":[]}}', "ar", ("usd",), None, {}),
    ('{"orvane":{"priceUsd":false}}', "ar", ("usd",), None, {}),
    ('{"orvane":{"priceUsd":{}}}', "ar", ("usd",), None, {}),
    ('{"orvane":{"priceUsd":-0.0}}', "ar", ("usd",), None, {}),
    ('{"orvane":{"priceUsd":[0]}}', "ar", ("usd",), "bad_price", {}),
    ('{"orvane":{"usd":false}}', "pm", ("usd",), "bad_price", {}),
    ('{"orvane":{"usd":null}}', "pm", ("usd",), None, {}),
    ('{"orvane":{"usd":"-0.0"}}', "pm", ("usd",), None, {("orvane", "USD"): D("0")}),
    ('{"orvane":{"usd":12345678901234567890123456789012345678901234567890}}', "pm", ("usd",), "overflow", {}),
    ('{"orvane":{"priceUsd":"1_000"}}', "ar", ("usd",), "bad_price", {}),
    ('{"orvane":{"usd":1},"orvane":{"usd":2}}', "pm", ("usd",), None, {("orvane", "USD"): D("2")}),
    ('{"orvane":{"usd":1}', "pm", ("usd",), "invalid_json", {}),
    ('[1]', "pm", ("usd",), "invalid_json", {}),
])
def test_payload_edge_cases(spark, payload, shape, currencies, reason, quotes):
    got_reason, got_quotes = normalize_one(spark, payload, shape, currencies)
    assert got_reason == reason
    assert {k: v + 0 for k, v in got_quotes.items()} == quotes


def quotes_df(spark, prices, day=DAY(2024, 1, 2)):
    rows = [("c", "USD", D(p), f"s{i % 2}", T(day.year, day.month, day.day, 1, i), None) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, schemas.SILVER)


def test_pooled_average_and_range_volatility(spark):
    rows = stages.curate_day(quotes_df(spark, ["1", "1", "4"]), spark.createDataFrame([], schemas.GOLD),
                             DAY(2024, 1, 2)).collect()
    assert rows[0].avg_price == D("2") and rows[0].volatility_pct == D("300")


def test_change_uses_unrounded_mean(spark):
    prev = spark.createDataFrame([(DAY(2024, 1, 1), "c", "USD", D("1E-10"), None, None, None, None)], schemas.GOLD)
    rows = stages.curate_day(quotes_df(spark, ["1E-10", "1E-10", "2E-10"]), prev, DAY(2024, 1, 2)).collect()
    assert rows[0].daily_change_pct == D("33.3333")


def test_silver_write_refuses_long_currency(spark, scratch):
    wh = Warehouse(spark, scratch)
    bad = spark.createDataFrame([("c", "ABCDEFGHIJK", D("1"), "s", T(2024, 1, 1), None)], schemas.SILVER)
    with pytest.raises(ContractViolation):
        wh.silver.upsert(bad)
    assert not wh.silver.exists()


def test_gold_write_fails_on_huge_volatility(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = stages.curate_day(quotes_df(spark, ["0.01", "100.01"]), spark.createDataFrame([], schemas.GOLD),
                             DAY(2024, 1, 2))
    with pytest.raises(Exception, match="volatility_pct out of range"):
        wh.gold.upsert(rows)
    assert not wh.gold.exists()
