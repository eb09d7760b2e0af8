"""Daily statistics and gold metrics.

Daily aggregates are algebraic (sum of integer price units, count, min,
max), so Spark combines them map-side before the shuffle and a hot coin
costs no more than any other.  Averages and percentages are derived from
the aggregates with exact integer rounding (see functions.exact).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.dates import metric_day
from pricelake.functions.exact import price_units, with_change, with_mean, with_volatility
from pricelake.operators.joins import join_small
from pricelake.schemas import GOLD_KEY

AGG_COLS = ["sum_units", "quotes", "min_price", "max_price"]


def daily_aggregates(quotes: DataFrame, *extra_keys: str) -> DataFrame:
    """Per (metric_date, coin_id, vs_currency, *extra_keys): sum_units, quotes,
    min_price and max_price, with metric_date the fetch date."""
    return quotes.groupBy(
        metric_day(F.col("source_timestamp")).alias("metric_date"), "coin_id", "vs_currency", *extra_keys
    ).agg(
        F.sum(price_units(F.col("price"))).alias("sum_units"),
        F.count(F.lit(1)).alias("quotes"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def with_average(aggs: DataFrame) -> DataFrame:
    return with_mean(aggs, "avg_price")


def shifted_averages(gold: DataFrame, name: str) -> DataFrame:
    """A gold-shaped table keyed by the day after each row: (metric_date,
    coin_id, vs_currency, <name>) where <name> is that row's avg_price."""
    return gold.select(
        F.date_add("metric_date", 1).alias("metric_date"),
        "coin_id",
        "vs_currency",
        F.col("avg_price").alias(name),
    )


def attach_previous(aggs: DataFrame, stored_gold: DataFrame) -> DataFrame:
    """Left-join the stored average of exactly one calendar day earlier."""
    prev = shifted_averages(stored_gold, "prev_avg_price")
    return join_small(aggs, prev, GOLD_KEY, "left")


def attach_range_previous(aggs: DataFrame, stored_gold: DataFrame) -> DataFrame:
    """Previous average as a day-by-day run over the range would see it.

    The range's own rounded average for d-1 wins when it was produced;
    otherwise the stored row for d-1 is used; a gap is never bridged.  The
    range's own previous day comes from a window over the daily aggregates
    (one row per day and pair, however many quotes), so the quotes are
    scanned once.
    """
    w = Window.partitionBy("coin_id", "vs_currency").orderBy("metric_date")
    with_own = with_average(aggs).withColumn(
        "own_prev",
        F.when(F.datediff("metric_date", F.lag("metric_date").over(w)) == 1, F.lag("avg_price").over(w)),
    ).drop("avg_price")
    stored = shifted_averages(stored_gold, "stored_prev")
    joined = join_small(with_own, stored, GOLD_KEY, "left")
    prev = F.when(F.col("own_prev").isNotNull(), F.col("own_prev")).otherwise(F.col("stored_prev"))
    return joined.withColumn("prev_avg_price", prev).drop("own_prev", "stored_prev")


def gold_metrics(aggs_with_prev: DataFrame, unstorable_change: str = "fail") -> DataFrame:
    """The five gold metrics from daily aggregates and prev_avg_price.

    ``unstorable_change='null'`` stores NULL for a change too large for
    decimal(10,4) instead of failing; ``'full'`` gives both percentages in a
    type that holds them whatever their size.
    """
    df = with_mean(aggs_with_prev, "avg_price")
    df = with_volatility(df, "volatility_pct", in_full=unstorable_change == "full")
    df = with_change(df, "daily_change_pct", unstorable=unstorable_change)
    return df.select("metric_date", "coin_id", "vs_currency", "avg_price", "min_price", "max_price",
                     "volatility_pct", "daily_change_pct")
