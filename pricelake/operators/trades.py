"""Trades valued at market prices, and sales matched with earlier purchases, first in first out.

All bought units of a user and coin form a line in the order of purchase.  Sales take units off
its front, so what a sale costs is the difference between two running totals along the line.
No task looks at all trades of a user together.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.exact import WIDE, price_units
from pricelake.operators.running import in_blocks, with_running

OWNER = ["user_id", "coin_id"]
SALE = ["user_id", "event_id", "ts", "coin_id", "units", "matched", "price"]


def with_market_price(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Adds ``price``: the coin's latest positive price at or before ``ts``, in units of 1e-10.

    Of several sources at one instant, the first name counts.  Null before a coin's first price.
    """
    prices = quotes.where("price > 0").groupBy("coin_id", F.col("source_timestamp").alias("ts")).agg(
        F.min_by(price_units(F.col("price")), "source_name").alias("quoted"))
    rows = trades.withColumn("traded", F.lit(True)).unionByName(prices.withColumn("traded", F.lit(False)), allowMissingColumns=True)
    latest = F.when(~F.col("traded"), F.struct("ts", "quoted"))
    priced = with_running(in_blocks(rows, "coin_id", "ts", "traded"), ["coin_id"], ["ts", "traded"], F.max, F.greatest, latest=latest)
    return priced.where("traded").select(*trades.columns, F.col("latest.quoted").alias("price"))


def realized_gains(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per sale, with its matched units' proceeds, cost and gain.

    ``trades`` has user_id, event_id, ts, coin_id, units and ``buys`` (false for a sale); other
    columns and trades without units are ignored.  ``quotes`` are of one currency.  A user's
    trades of a coin run by ts, then event_id.  Units sold beyond those in hand stay unmatched
    for good.  Amounts are null where a price that they need is missing, and have at most 17
    digits before the point.
    """
    own = trades.where("units > 0").select("user_id", "event_id", "ts", "coin_id", F.col("units").cast("long").alias("units"), "buys")
    ledger = _ledger(with_market_price(own, quotes))
    units, price, matched = F.col("units"), F.col("price"), F.col("matched")

    bought = ledger.where("buys").select(*OWNER, (F.col("bought") - units).alias("place"), F.lit(False).alias("sells"), F.struct(
        (F.col("bought") - units).alias("start"), (F.col("paid") - _value(units, price)).alias("paid"), "price",
        (F.col("unpriced") - F.when(price.isNull(), units).otherwise(0)).alias("unpriced")).alias("purchase"))
    first = F.col("sold") - units + F.col("lowest")
    ends = ledger.where("not buys").select(*SALE, F.explode(F.array(first, first + matched)).alias("place"), F.lit(True).alias("sells"))
    line = in_blocks(bought.unionByName(ends, allowMissingColumns=True), *OWNER, "place", "sells")
    reached = with_running(line, OWNER, ["place", "sells"], F.max, F.greatest, latest=F.col("purchase")).where("sells")

    taken = F.col("place") - F.col("latest.start")
    paid = F.col("latest.paid") + _value(taken, F.col("latest.price"))
    unpriced = F.col("latest.unpriced") + F.when(F.col("latest.price").isNull(), taken).otherwise(0)
    sales = reached.groupBy(*SALE).agg((F.max(paid) - F.min(paid)).alias("cost"), (F.max(unpriced) - F.min(unpriced)).alias("unpriced"))
    proceeds = F.when((matched == 0) | price.isNotNull(), _value(matched, price))
    cost = F.when(matched == 0, F.lit(0).cast(WIDE)).when(F.col("unpriced") == 0, F.col("cost"))
    return sales.select("user_id", "event_id", F.col("ts").alias("sold_at"), "coin_id", "units", (units - matched).alias("unmatched"),
                        _amount(proceeds).alias("proceeds"), _amount(cost).alias("cost"), _amount(proceeds - cost).alias("gain"))


def _ledger(trades: DataFrame) -> DataFrame:
    """Priced trades with the owner's totals so far, and how many units of each sale are ``matched``."""
    order = ["ts", "event_id"]
    units, price, buys = F.col("units"), F.col("price"), F.col("buys")
    totals = with_running(
        in_blocks(trades, *OWNER, *order), OWNER, order, F.sum, lambda here, before: here + before,
        bought=F.when(buys, units).otherwise(0), sold=F.when(buys, 0).otherwise(units),
        paid=F.when(buys, _value(units, price)).otherwise(0), unpriced=F.when(buys & price.isNull(), units).otherwise(0),
    )
    # Purchases less sales before this trade.  The lowest value so far, negated, is what was sold without being in hand.
    before = F.col("bought") - F.col("sold") - F.when(buys, units).otherwise(-units)
    lowest = with_running(totals, OWNER, order, F.min, F.least, lowest=before)
    return lowest.withColumn("matched", F.least(units, before - F.col("lowest")))


def _value(units: Column, price: Column) -> Column:
    """``units`` at a price in units of 1e-10; nothing without a price."""
    return (units.cast("decimal(17,0)") * F.coalesce(price, F.lit(0))).cast(WIDE)


def _amount(value: Column) -> Column:
    return (value.cast("decimal(27,0)") * F.lit(Decimal("1E-10"))).cast("decimal(38,10)")
