"""Queries over stored quotes: daily statistics, gaps, coverage and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions.dates import metric_day, previous_day
from pricelake.functions.exact import with_volatility
from pricelake.operators.contracts import violations
from pricelake.operators.joins import join_small
from pricelake.operators.stats import daily_aggregates, with_average
from pricelake.plans.stages import fetch_day_span, quotes_on
from pricelake.sources import inputs

# Exact reference arithmetic for DuckDB: prices as HUGEINT units of 1e-10,
# rounded half away from zero with integer division.
DAILY_UNITS_SQL = """
SELECT CAST(source_timestamp AS DATE) AS metric_date, coin_id, vs_currency,
       sum(CAST(price * 10000000000 AS HUGEINT)) AS s, count(*) AS n,
       min(price) AS min_price, max(price) AS max_price
FROM quote_history GROUP BY ALL
"""

AVG_FROM_UNITS_SQL = "CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) / 10000000000"

DAILY_PRICE_STATS_SQL = f"""
SELECT metric_date, coin_id, vs_currency, CAST({AVG_FROM_UNITS_SQL} AS DECIMAL(20,10)) AS avg_price,
       min_price, max_price, n AS quotes
FROM ({DAILY_UNITS_SQL})
"""

PER_SOURCE_DAILY_STATS_SQL = f"""
SELECT metric_date, coin_id, vs_currency, source_name, CAST({AVG_FROM_UNITS_SQL} AS DECIMAL(20,10)) AS avg_price,
       min_price, max_price, n AS quotes
FROM ({DAILY_UNITS_SQL.replace("coin_id, vs_currency,", "coin_id, vs_currency, source_name,", 1)})
"""

VOLATILITY_UNITS_SQL = """
CASE WHEN min_price = 0 THEN NULL ELSE
  CAST(sign((CAST(max_price * 10000000000 AS HUGEINT) - CAST(min_price * 10000000000 AS HUGEINT)) * sign(min_price))
       * ((2 * abs(CAST(max_price * 10000000000 AS HUGEINT) - CAST(min_price * 10000000000 AS HUGEINT)) * 1000000
           + abs(CAST(min_price * 10000000000 AS HUGEINT)))
          // (2 * abs(CAST(min_price * 10000000000 AS HUGEINT)))) AS DECIMAL(38,0)) / 10000 END
"""

VOLATILITY_PCT_SQL = f"""
SELECT metric_date, coin_id, vs_currency, CAST({VOLATILITY_UNITS_SQL} AS DECIMAL(10,4)) AS volatility_pct
FROM ({DAILY_UNITS_SQL})
"""

SILVER_SCAN_DAY_SQL = """
SELECT * FROM quote_history
WHERE CAST(source_timestamp AS DATE) = (SELECT max(CAST(source_timestamp AS DATE)) FROM quote_history)
"""

DAY_ARITHMETIC_SQL = """
SELECT CAST(source_timestamp AS DATE) AS metric_date, CAST(source_timestamp AS DATE) - 1 AS prev_date, count(*) AS quotes
FROM quote_history GROUP BY 1
"""

NONPOSITIVE_PRICES_SQL = """
SELECT source_name, coin_id, vs_currency,
       sum(CASE WHEN price = 0 THEN 1 ELSE 0 END)::BIGINT AS zero_quotes,
       sum(CASE WHEN price < 0 THEN 1 ELSE 0 END)::BIGINT AS negative_quotes,
       count(*) AS quotes
FROM quote_history GROUP BY ALL HAVING sum(CASE WHEN price <= 0 THEN 1 ELSE 0 END) > 0
"""

COIN_FIRST_LAST_SEEN_SQL = """
SELECT coin_id, vs_currency, min(source_timestamp) AS first_seen, max(source_timestamp) AS last_seen,
       count(DISTINCT source_name) AS sources, count(DISTINCT CAST(source_timestamp AS DATE)) AS days, count(*) AS quotes
FROM quote_history GROUP BY ALL
"""

QUOTE_DAY_GAPS_SQL = """
SELECT coin_id, vs_currency, prev_day + 1 AS gap_start, day - 1 AS gap_end, CAST(day - prev_day - 1 AS INTEGER) AS gap_days
FROM (SELECT coin_id, vs_currency, day, lag(day) OVER (PARTITION BY coin_id, vs_currency ORDER BY day) AS prev_day
      FROM (SELECT DISTINCT coin_id, vs_currency, CAST(source_timestamp AS DATE) AS day FROM quote_history))
WHERE day - prev_day > 1
"""

TABLE_CONTRACT_SQL = """
WITH s AS (
  SELECT sum(CASE WHEN coin_id IS NULL OR vs_currency IS NULL OR source_timestamp IS NULL OR source_name IS NULL
                       OR price IS NULL THEN 1 ELSE 0 END) AS null_required,
         sum(CASE WHEN length(vs_currency) > 10 THEN 1 ELSE 0 END) AS currency_too_long,
         sum(CASE WHEN abs(price) >= 10000000000 THEN 1 ELSE 0 END) AS price_out_of_range,
         0 AS pct_out_of_range,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT coin_id, vs_currency, source_timestamp, source_name FROM quote_history)) AS duplicate_key
  FROM quote_history),
g AS (
  SELECT sum(CASE WHEN metric_date IS NULL OR coin_id IS NULL OR vs_currency IS NULL THEN 1 ELSE 0 END) AS null_required,
         sum(CASE WHEN length(vs_currency) > 10 THEN 1 ELSE 0 END) AS currency_too_long,
         sum(CASE WHEN coalesce(abs(avg_price) >= 10000000000, false) OR coalesce(abs(min_price) >= 10000000000, false)
                       OR coalesce(abs(max_price) >= 10000000000, false) THEN 1 ELSE 0 END) AS price_out_of_range,
         sum(CASE WHEN coalesce(abs(volatility_pct) >= 1000000, false) OR coalesce(abs(daily_change_pct) >= 1000000, false)
                  THEN 1 ELSE 0 END) AS pct_out_of_range,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT metric_date, coin_id, vs_currency FROM gold_history)) AS duplicate_key
  FROM gold_history)
SELECT table_name, rule, CAST(coalesce(violations, 0) AS BIGINT) AS violations FROM (
  SELECT 'quote_history' AS table_name, * FROM (UNPIVOT s ON null_required, currency_too_long, price_out_of_range, pct_out_of_range, duplicate_key INTO NAME rule VALUE violations)
  UNION ALL
  SELECT 'gold_history' AS table_name, * FROM (UNPIVOT g ON null_required, currency_too_long, price_out_of_range, pct_out_of_range, duplicate_key INTO NAME rule VALUE violations))
"""


def last_fetch_day(spark: SparkSession, data_dir: str) -> dt.date:
    return fetch_day_span(inputs.quote_history(spark, data_dir))[1]


def silver_scan_day(spark: SparkSession, data_dir: str, ds: dt.date | None = None) -> DataFrame:
    """Stored quotes fetched on one calendar day (default: the last fetch day)."""
    if ds is None:
        ds = last_fetch_day(spark, data_dir)
    return quotes_on(inputs.quote_history(spark, data_dir), ds, ds)


def daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, low and high price per fetch day, coin and currency, all sources pooled."""
    aggs = with_average(daily_aggregates(inputs.quote_history(spark, data_dir)))
    return aggs.select("metric_date", "coin_id", "vs_currency", "avg_price", "min_price", "max_price", "quotes")


def per_source_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily average, low and high per source, to compare providers."""
    aggs = with_average(daily_aggregates(inputs.quote_history(spark, data_dir), "source_name"))
    return aggs.select("metric_date", "coin_id", "vs_currency", "source_name", "avg_price",
                       "min_price", "max_price", "quotes")


def volatility_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's price range as a percentage of its minimum."""
    aggs = with_volatility(daily_aggregates(inputs.quote_history(spark, data_dir)), "volatility_pct")
    return aggs.select("metric_date", "coin_id", "vs_currency", "volatility_pct")


def day_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetch date with the previous calendar day and its quote count."""
    q = inputs.quote_history(spark, data_dir)
    days = q.groupBy(metric_day(F.col("source_timestamp")).alias("metric_date")).agg(F.count(F.lit(1)).alias("quotes"))
    return days.select("metric_date", previous_day(F.col("metric_date")).alias("prev_date"), "quotes")


def quote_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of calendar days without quotes per coin and currency.

    Days are reduced to distinct (coin, currency, day) before the window, so
    a coin's partition holds at most one row per day however many quotes
    it has.
    """
    q = inputs.quote_history(spark, data_dir)
    days = q.select("coin_id", "vs_currency", metric_day(F.col("source_timestamp")).alias("day")).distinct()
    w = Window.partitionBy("coin_id", "vs_currency").orderBy("day")
    with_prev = days.withColumn("prev_day", F.lag("day").over(w))
    gaps = with_prev.where(F.datediff("day", "prev_day") > 1)
    return gaps.select("coin_id", "vs_currency", F.date_add("prev_day", 1).alias("gap_start"),
                       F.date_sub("day", 1).alias("gap_end"),
                       (F.datediff("day", "prev_day") - 1).cast("int").alias("gap_days"))


def nonpositive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with a zero or negative price per source, coin and currency."""
    q = inputs.quote_history(spark, data_dir)
    g = q.groupBy("source_name", "coin_id", "vs_currency").agg(
        F.sum(F.when(F.col("price") == 0, 1).otherwise(0)).cast("bigint").alias("zero_quotes"),
        F.sum(F.when(F.col("price") < 0, 1).otherwise(0)).cast("bigint").alias("negative_quotes"),
        F.count(F.lit(1)).alias("quotes"),
    )
    return g.where((F.col("zero_quotes") + F.col("negative_quotes")) > 0)


def approx_distinct_coins_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct coins per source and fetch day, from mergeable HLL sketches."""
    q = inputs.quote_history(spark, data_dir)
    g = q.groupBy(metric_day(F.col("source_timestamp")).alias("metric_date"), "source_name").agg(
        F.hll_sketch_agg("coin_id", 14).alias("sketch"))
    return g.select("metric_date", "source_name", F.hll_sketch_estimate("sketch").cast("double").alias("approx_coins"))


def coin_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each coin and currency was first and last quoted, by how many sources and days."""
    q = inputs.quote_history(spark, data_dir)
    per_day = q.groupBy("coin_id", "vs_currency", metric_day(F.col("source_timestamp")).alias("day"), "source_name").agg(
        F.min("source_timestamp").alias("first_seen"), F.max("source_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("quotes"))
    return per_day.groupBy("coin_id", "vs_currency").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count_distinct("source_name").alias("sources"),
        F.count_distinct("day").alias("days"),
        F.sum("quotes").cast("bigint").alias("quotes"),
    )


def table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of stored silver and gold breaking each table constraint."""
    silver = violations(inputs.quote_history(spark, data_dir), "silver").withColumn("table_name", F.lit("quote_history"))
    gold = violations(inputs.gold_history(spark, data_dir), "gold").withColumn("table_name", F.lit("gold_history"))
    return silver.unionByName(gold).select("table_name", "rule", "violations")


SOURCE_PRICE_SPREAD_SQL = f"""
SELECT metric_date, coin_id, vs_currency, count(*) AS sources,
       min(avg_price) AS low_source_avg, max(avg_price) AS high_source_avg,
       CASE WHEN min(avg_price) = 0 THEN NULL
            ELSE CAST((max(avg_price) - min(avg_price)) AS DOUBLE) * 100 / CAST(min(avg_price) AS DOUBLE) END AS spread_pct
FROM ({PER_SOURCE_DAILY_STATS_SQL}) GROUP BY metric_date, coin_id, vs_currency
"""


def source_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far providers disagree before their quotes are pooled.

    Per fetch day, coin and currency: the number of sources and the lowest
    and highest per-source average, with the spread as a percentage of the
    lowest (NULL when it is 0; a double, since disagreeing providers can
    differ by more than a stored percentage allows).
    """
    per_source = with_average(daily_aggregates(inputs.quote_history(spark, data_dir), "source_name"))
    g = per_source.groupBy("metric_date", "coin_id", "vs_currency").agg(
        F.count(F.lit(1)).alias("sources"),
        F.min("avg_price").alias("low_source_avg"),
        F.max("avg_price").alias("high_source_avg"),
    )
    spread = F.when(F.col("low_source_avg") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("high_source_avg") - F.col("low_source_avg")).cast("double") * 100
        / F.col("low_source_avg").cast("double"))
    return g.withColumn("spread_pct", spread)


def quote_outliers(spark: SparkSession, data_dir: str, max_deviation_pct: float = 50.0,
                   min_quotes: int = 3) -> DataFrame:
    """Quotes far from their day's pooled median, before they distort the mean.

    Per fetch day, coin and currency with at least ``min_quotes`` quotes,
    the median price comes from a mergeable quantile sketch (exact for
    groups smaller than its accuracy, the lower middle value for an even
    count).  A quote deviating from a non-zero median by more than
    ``max_deviation_pct`` percent is listed with its deviation.
    """
    q = inputs.quote_history(spark, data_dir).withColumn("metric_date", metric_day(F.col("source_timestamp")))
    keys = ["metric_date", "coin_id", "vs_currency"]
    medians = q.groupBy(*keys).agg(
        F.percentile_approx(F.col("price").cast("double"), 0.5, 100000).alias("day_median"),
        F.count(F.lit(1)).alias("day_quotes"),
    ).where((F.col("day_quotes") >= min_quotes) & (F.col("day_median") != 0))
    joined = q.join(medians.drop("day_quotes"), keys)
    deviation = (F.col("price").cast("double") - F.col("day_median")) * 100 / F.abs(F.col("day_median"))
    return joined.withColumn("deviation_pct", deviation).where(F.abs("deviation_pct") > max_deviation_pct).select(
        "metric_date", "coin_id", "vs_currency", "source_name", "source_timestamp", "price", "day_median",
        "deviation_pct")
