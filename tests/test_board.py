"""The price board equals a plain reading of all quotes, whatever the order of arrival."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pricelake.plans.stages import normalize
from pricelake.sources import inputs
from pricelake.streaming import board
from test_streaming import split_copy

QUOTES = "coin_id string, vs_currency string, quoted_at timestamp_ntz, source_name string, price decimal(20,10)"


def plain_board(quotes):
    found, coins = {}, {}
    for coin, currency, at, source, price in sorted(quotes, key=lambda q: q[3], reverse=True):
        coins.setdefault((coin, currency), {})[at] = (price, source)
    for coin, prices in coins.items():
        now = max(prices)
        before = max((at for at in prices if at <= now - dt.timedelta(days=1)), default=None)
        then = before and prices[before][0]
        change = then and ((prices[now][0] - then) * 100 / then).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        found[coin] = (*prices[now], now, then, before, change)
    return found


def as_dict(rows):
    return {tuple(row)[:2]: tuple(row)[2:] for row in rows.collect()}


@pytest.mark.parametrize("order", ["landed_at", "raw_json_payload"])
def test_stream_equals_plain_reading(spark, odd, tmp_path, order):
    landing, root = split_copy(odd, str(tmp_path / "landing"), "raw_payloads", order, 4), str(tmp_path / "board")
    quotes, _ = normalize(inputs.raw_payloads(spark, odd), inputs.price_sources(spark, odd))
    want = plain_board(map(tuple, quotes.where("price > 0").select("coin_id", "vs_currency", "source_timestamp", "source_name", "price").collect()))
    assert as_dict(board.live_price_board_at(spark, landing, root, max_files_per_trigger=1)) == want
    assert len(want) > 10 and any(row[-1] for row in want.values())

    # What is read again, after a restart, changes nothing; old versions are gone.
    os.link(f"{landing}/raw_payloads-000.parquet", f"{landing}/raw_payloads-again.parquet")
    assert as_dict(board.live_price_board_at(spark, landing, root)) == want
    assert sorted(os.listdir(f"{root}/recent_quotes")) == [f"{batch:012d}" for batch in (2, 3, 4)]

    # A version that was never completed doesn't count.
    os.makedirs(f"{root}/recent_quotes/{5:012d}")
    assert as_dict(board.PriceBoard(spark, root, None).read()) == want


def test_late_quotes_and_ties(spark):
    at = dt.datetime(2024, 1, 5)
    # Made-up prices: the first batch is newer than the second.
    first = [("a", "USD", at, "z", Decimal(3)), ("a", "USD", at, "b", Decimal(2)), ("b", "USD", at, "z", Decimal(1))]
    late = [("a", "USD", at - dt.timedelta(days=days), "c", Decimal(price)) for days, price in ((9, 7), (1, 3), (2, 9))]
    kept = board.recent_quotes(spark.createDataFrame(first, QUOTES))
    kept = board.recent_quotes(kept.unionByName(spark.createDataFrame(late, QUOTES)))
    assert kept.count() == 3
    assert as_dict(board.price_board(kept)) == plain_board(first + late)
    assert board.price_board(kept.limit(0)).count() == 0
