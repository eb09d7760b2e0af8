"""Queries over the landing log: bronze, versions, coverage and sizes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.dates import metric_day, ntz, utc_now
from pricelake.operators import catalog, landing, payloads
from pricelake.plans.stages import parse_landing
from pricelake.schemas import VERSION_KEY
from pricelake.session import scratch_path
from pricelake.sources import inputs
from pricelake.sources.warehouse import Warehouse

# Reference SQL (DuckDB) over a view raw_payloads (and price_sources).
BRONZE_FROM_LANDING_SQL = """
SELECT logical_date, source_name, arg_max(raw_json_payload, extracted_at) AS raw_json_payload,
       max(extracted_at) AS extracted_at
FROM raw_payloads GROUP BY logical_date, source_name
"""

BRONZE_SCAN_DATE_SQL = f"""
SELECT source_name, raw_json_payload, extracted_at FROM ({BRONZE_FROM_LANDING_SQL})
WHERE logical_date = (SELECT max(logical_date) FROM raw_payloads)
"""

LANDING_DUPLICATES_SQL = """
SELECT logical_date, source_name, extracted_at, count(*) AS copies,
       count(*) - count(DISTINCT (raw_json_payload, landed_at)) AS exact_copies,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM raw_payloads GROUP BY logical_date, source_name, extracted_at HAVING count(*) > 1
"""

BRONZE_VERSIONS_SQL = """
SELECT logical_date, source_name, count(DISTINCT extracted_at) AS versions,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       count(DISTINCT extracted_at) - 1 AS superseded
FROM raw_payloads GROUP BY logical_date, source_name
"""

SOURCE_DAILY_COVERAGE_SQL = """
WITH span AS (SELECT CAST(unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY)) AS DATE) AS logical_date
              FROM raw_payloads),
usable AS (SELECT source_name FROM price_sources
           WHERE coalesce(len(coins), 0) > 0 AND request_style IN ('batch', 'per_asset') AND endpoint IS NOT NULL),
landed AS (SELECT logical_date, source_name, count(DISTINCT extracted_at) AS versions
           FROM raw_payloads GROUP BY logical_date, source_name)
SELECT d.logical_date, u.source_name, l.versions IS NOT NULL AS has_payload, coalesce(l.versions, 0) AS versions
FROM span d CROSS JOIN usable u
LEFT JOIN landed l ON l.logical_date = d.logical_date AND l.source_name = u.source_name
"""

LOGICAL_FETCH_DATE_SKEW_SQL = """
SELECT logical_date, count(*) AS versions,
       sum(CASE WHEN CAST(extracted_at AS DATE) = logical_date THEN 1 ELSE 0 END)::BIGINT AS same_day,
       sum(CASE WHEN CAST(extracted_at AS DATE) = logical_date + 1 THEN 1 ELSE 0 END)::BIGINT AS next_day,
       sum(CASE WHEN CAST(extracted_at AS DATE) > logical_date + 1 THEN 1 ELSE 0 END)::BIGINT AS later,
       sum(CASE WHEN CAST(extracted_at AS DATE) < logical_date THEN 1 ELSE 0 END)::BIGINT AS earlier
FROM (SELECT DISTINCT logical_date, source_name, extracted_at FROM raw_payloads) GROUP BY logical_date
"""

PAYLOAD_SIZE_STATS_SQL = """
SELECT source_name, count(*) AS versions, max(n) AS max_chars, sum(n)::BIGINT AS total_chars
FROM (SELECT logical_date, source_name, extracted_at, length(min(raw_json_payload)) AS n
      FROM raw_payloads GROUP BY logical_date, source_name, extracted_at)
GROUP BY source_name
"""


def bronze_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze built from the landing log, written partitioned by logical_date.

    The result is the table as written: the latest fetch version of each
    (logical_date, source_name).  Writing is a keyed 'latest wins' merge,
    so running it again over the same landing leaves the table unchanged.
    """
    wh = Warehouse(spark, scratch_path(spark, "bronze-from-landing"))
    rows = landing.bronze_from_landing(inputs.raw_payloads(spark, data_dir))
    wh.bronze.upsert(rows, how="latest", order="extracted_at")
    return wh.bronze.read()


def latest_landed_date(spark: SparkSession, data_dir: str) -> dt.date:
    return inputs.raw_payloads(spark, data_dir).agg(F.max("logical_date")).first()[0]


def bronze_scan_date(spark: SparkSession, data_dir: str, ds: dt.date | None = None) -> DataFrame:
    """Stored payloads of one logical date (default: the latest landed date)."""
    if ds is None:
        ds = latest_landed_date(spark, data_dir)
    raw = inputs.raw_payloads(spark, data_dir).where(F.col("logical_date") == F.lit(ds))
    return landing.bronze_from_landing(raw).select("source_name", "raw_json_payload", "extracted_at")


def landing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch versions that landed more than once, and how many were exact copies."""
    raw = inputs.raw_payloads(spark, data_dir)
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(*VERSION_KEY).agg(
            F.sum("n").cast("bigint").alias("copies"),
            (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("exact_copies"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") > 1)
    )


def bronze_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch versions per bronze key; all but the latest live only in silver."""
    raw = inputs.raw_payloads(spark, data_dir).select(*VERSION_KEY).distinct()
    return raw.groupBy("logical_date", "source_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        (F.count(F.lit(1)) - 1).alias("superseded"),
    )


def source_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every usable source and landing day, whether a payload landed."""
    raw = inputs.raw_payloads(spark, data_dir)
    first, last = raw.agg(F.min("logical_date"), F.max("logical_date")).first()
    usable = catalog.usable_sources(inputs.price_sources(spark, data_dir)).select("source_name")
    if first is None:
        return usable.select(F.lit(None).cast("date").alias("logical_date"), "source_name",
                             F.lit(False).alias("has_payload"), F.lit(0).cast("bigint").alias("versions")).limit(0)
    # Each usable source expands to its own row per day of the landing span.
    grid = usable.select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("logical_date"), "source_name")
    landed = raw.select(*VERSION_KEY).distinct().groupBy("logical_date", "source_name").agg(
        F.count(F.lit(1)).alias("landed_versions"))
    out = grid.join(landed, ["logical_date", "source_name"], "left")
    return out.select(
        "logical_date", "source_name",
        F.col("landed_versions").isNotNull().alias("has_payload"),
        F.coalesce(F.col("landed_versions"), F.lit(0)).cast("bigint").alias("versions"),
    )


def logical_fetch_date_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far fetch dates (which decide the gold day) stray from logical dates."""
    v = inputs.raw_payloads(spark, data_dir).select(*VERSION_KEY).distinct()
    fetch_day = metric_day(F.col("extracted_at"))
    lag = F.datediff(fetch_day, F.col("logical_date"))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return v.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("versions"),
        count_if(lag == 0).alias("same_day"),
        count_if(lag == 1).alias("next_day"),
        count_if(lag > 1).alias("later"),
        count_if(lag < 0).alias("earlier"),
    )


def payload_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed payload sizes per source, each version counted once."""
    raw = inputs.raw_payloads(spark, data_dir)
    per_version = raw.groupBy(*VERSION_KEY).agg(F.max(F.char_length("raw_json_payload")).alias("n"))
    return per_version.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("n").cast("bigint").alias("max_chars"),
        F.sum("n").cast("bigint").alias("total_chars"),
    )


def audit_timestamps(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Bronze as a re-run would leave it: payloads unchanged, extracted_at = now.

    ``now`` defaults to the current UTC time.
    """
    stamp = now or utc_now()
    bronze = landing.bronze_from_landing(inputs.raw_payloads(spark, data_dir))
    return bronze.select("logical_date", "source_name", "raw_json_payload", ntz(stamp).alias("extracted_at"))


def daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logical date: bronze rows, versions, refused versions and quotes."""
    raw = inputs.raw_payloads(spark, data_dir)
    compact = parse_landing(raw, inputs.price_sources(spark, data_dir))
    base = raw.select(*VERSION_KEY).distinct().groupBy("logical_date").agg(
        F.count_distinct("source_name").alias("bronze_rows"),
        F.count(F.lit(1)).alias("versions"),
    )
    refused = (compact.where(F.col("parsed") & F.col("reason").isNotNull()).select(*VERSION_KEY).distinct()
               .groupBy("logical_date").agg(F.count(F.lit(1)).alias("refused")))
    quotes = payloads.parsed_quotes(compact, "logical_date").groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("quotes"))
    out = base.join(refused, "logical_date", "left").join(quotes, "logical_date", "left")
    return out.select(
        "logical_date", "bronze_rows", "versions",
        F.coalesce("refused", F.lit(0)).cast("bigint").alias("refused"),
        F.coalesce("quotes", F.lit(0)).cast("bigint").alias("quotes"),
    )
