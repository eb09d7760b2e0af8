"""Declared schemas and keys of every table the pipeline reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(20, 10)
PCT = DecimalType(10, 4)

# Provider catalog: one row per endpoint.
SOURCES = StructType([
    StructField("source_name", StringType()),
    StructField("request_style", StringType()),
    StructField("shape", StringType()),
    StructField("base_url", StringType()),
    StructField("endpoint", StringType()),
    StructField("coins", ArrayType(StructType([
        StructField("id", StringType()),
        StructField("symbol", StringType()),
    ]))),
    StructField("vs_currencies", ArrayType(StringType())),
    StructField("sleep_seconds", DoubleType()),
    StructField("requests_per_minute", IntegerType()),
])

# Recorded HTTP attempts, one row per attempt.
FETCH_LOG = StructType([
    StructField("response_id", LongType()),
    StructField("run_id", LongType()),
    StructField("logical_date", DateType()),
    StructField("source_name", StringType()),
    StructField("request_seq", IntegerType()),
    StructField("asset_id", StringType()),
    StructField("url", StringType()),
    StructField("attempt", IntegerType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("status_code", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
])

# Append-only landing log of raw payloads.
LANDING = StructType([
    StructField("logical_date", DateType()),
    StructField("source_name", StringType()),
    StructField("raw_json_payload", StringType()),
    StructField("extracted_at", TimestampNTZType()),
    StructField("landed_at", TimestampNTZType()),
])

BRONZE = StructType([
    StructField("logical_date", DateType()),
    StructField("source_name", StringType()),
    StructField("raw_json_payload", StringType()),
    StructField("extracted_at", TimestampNTZType()),
])
BRONZE_KEY = ["logical_date", "source_name"]

SILVER = StructType([
    StructField("coin_id", StringType()),
    StructField("vs_currency", StringType()),
    StructField("price", PRICE),
    StructField("source_name", StringType()),
    StructField("source_timestamp", TimestampNTZType()),
    StructField("processed_timestamp", TimestampNTZType()),
])
SILVER_KEY = ["coin_id", "vs_currency", "source_timestamp", "source_name"]

GOLD = StructType([
    StructField("metric_date", DateType()),
    StructField("coin_id", StringType()),
    StructField("vs_currency", StringType()),
    StructField("avg_price", PRICE),
    StructField("min_price", PRICE),
    StructField("max_price", PRICE),
    StructField("volatility_pct", PCT),
    StructField("daily_change_pct", PCT),
])
GOLD_KEY = ["metric_date", "coin_id", "vs_currency"]

QUARANTINE = StructType([
    StructField("logical_date", DateType()),
    StructField("source_name", StringType()),
    StructField("extracted_at", TimestampNTZType()),
    StructField("reason", StringType()),
])
VERSION_KEY = ["logical_date", "source_name", "extracted_at"]
