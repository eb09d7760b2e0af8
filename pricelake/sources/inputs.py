"""Readers for the pipeline's input tables, always with their declared schema.

Each reader takes the folder that holds ``<table>.parquet``.  Declared
schemas keep jobs independent of file footers and let Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricelake import schemas
from pricelake.session import prepare


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    prepare(spark)
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))


def price_sources(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_sources", schemas.SOURCES)


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_log", schemas.FETCH_LOG)


def raw_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_payloads", schemas.LANDING)


def quote_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_history", schemas.SILVER)


def gold_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gold_history", schemas.GOLD)
