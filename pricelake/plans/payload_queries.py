"""Queries over landed payloads: decoding, dispatch, flattening and refusals.

A version is a distinct (logical_date, source_name, extracted_at) of the
landing log.  Its copies carry the same payload, so per-version results
are computed per row and de-duplicated on the version key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.dates import ntz, utc_now
from pricelake.operators import catalog, payloads
from pricelake.operators.formats import field_spans
from pricelake.operators.joins import join_small
from pricelake.schemas import SILVER_KEY, VERSION_KEY
from pricelake.operators.landing import bronze_from_landing
from pricelake.plans.stages import parse_landing
from pricelake.session import scratch_path
from pricelake.sources import inputs
from pricelake.sources.warehouse import Warehouse


def _examined(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.examine(inputs.raw_payloads(spark, data_dir), inputs.price_sources(spark, data_dir))


def json_decode_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version's payload kind and its decoded object as JSON text."""
    return payloads.decoded_versions(inputs.raw_payloads(spark, data_dir))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions the silver stage refuses, with the first reason.

    The refused versions are also written to a quarantine table.
    """
    refused = payloads.refused_versions(_examined(spark, data_dir))
    wh = Warehouse(spark, scratch_path(spark, "quarantine"))
    wh.quarantine.upsert(refused)
    return wh.quarantine.read()


def dispatch_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version's payload layout from its exactly matching catalog entry."""
    v = inputs.raw_payloads(spark, data_dir).select(*VERSION_KEY).distinct()
    shapes = inputs.price_sources(spark, data_dir).select("source_name", "shape")
    out = join_small(v, shapes, "source_name", "left")
    return out.select(*VERSION_KEY, "shape",
                      F.coalesce(F.col("shape").isin(*catalog.KNOWN_SHAPES), F.lit(False)).alias("parsed"))


def source_settings_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version's currency list from the catalog, defaulting to ['usd']."""
    v = inputs.raw_payloads(spark, data_dir).select(*VERSION_KEY).distinct()
    lists = inputs.price_sources(spark, data_dir).select("source_name", "vs_currencies")
    out = join_small(v, lists, "source_name", "left")
    return out.select(*VERSION_KEY, F.coalesce("vs_currencies", F.array(F.lit("usd"))).alias("vs_currencies"))


def _flattened(spark: SparkSession, data_dir: str, shape: str) -> DataFrame:
    q = payloads.quote_rows(_examined(spark, data_dir)).where(F.col("shape") == shape)
    return q.select("coin_id", "vs_currency", "price", "source_name", "source_timestamp").dropDuplicates(SILVER_KEY)


def flatten_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """price_map payloads as one quote per coin and requested currency."""
    return _flattened(spark, data_dir, payloads.PRICE_MAP)


def flatten_asset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """asset_records payloads as one USD quote per coin with a truthy priceUsd."""
    return _flattened(spark, data_dir, payloads.ASSET_RECORDS)


def currency_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """price_map currency members ignored because the source did not request them."""
    ex = payloads.accepted(_examined(spark, data_dir)).where(F.col("shape") == payloads.PRICE_MAP)
    wanted = F.transform("vs_currencies", lambda c: F.lower(c))
    coins = ex.select(*VERSION_KEY, wanted.alias("wanted"), F.explode("entries").alias("x"))
    members = coins.select(*VERSION_KEY, "wanted", F.col("x.coin_id").alias("coin_id"),
                           F.explode(F.map_keys("x.m")).alias("currency_key"))
    return (members.where(~F.array_contains("wanted", F.col("currency_key")))
            .select(*VERSION_KEY, "coin_id", "currency_key").distinct())


def drop_null_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested price_map quotes dropped because the price is absent or null."""
    c = payloads.candidate_rows(_examined(spark, data_dir), "logical_date").where(
        (F.col("shape") == payloads.PRICE_MAP) & ~F.col("kept"))
    return c.select("logical_date", "source_name", F.col("source_timestamp").alias("extracted_at"),
                    "coin_id", "vs_currency").distinct()


def drop_falsy_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """asset_records entries dropped because priceUsd is absent or falsy."""
    c = payloads.candidate_rows(_examined(spark, data_dir), "logical_date", texts=True).where(
        (F.col("shape") == payloads.ASSET_RECORDS) & ~F.col("kept"))
    return c.select("logical_date", "source_name", F.col("source_timestamp").alias("extracted_at"),
                    "coin_id", F.col("text").alias("raw_price")).dropDuplicates(
        ["logical_date", "source_name", "extracted_at", "coin_id"])


def price_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept price's JSON text and its ten-place decimal."""
    q = payloads.quote_rows(_examined(spark, data_dir), texts=True)
    return q.select("coin_id", "vs_currency", "source_name", "source_timestamp",
                    F.col("text").alias("raw_value"), "price").dropDuplicates(SILVER_KEY)


def stamp_lineage(spark: SparkSession, data_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Every silver quote tied to its landed version and the run's processing time."""
    raw = inputs.raw_payloads(spark, data_dir)
    q = payloads.quotes(payloads.examine(raw, inputs.price_sources(spark, data_dir)), "logical_date")
    first_landed = raw.groupBy(*VERSION_KEY).agg(F.min("landed_at").alias("first_landed_at"))
    out = q.withColumn("extracted_at", F.col("source_timestamp")).join(
        first_landed, ["logical_date", "source_name", "extracted_at"], "left")
    return out.select("coin_id", "vs_currency", "source_timestamp", "source_name", "logical_date",
                      "first_landed_at", ntz(processed_at or utc_now()).alias("processed_timestamp"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes per logical date and source with all copies concatenated."""
    q = payloads.quote_rows(_examined(spark, data_dir), "logical_date")
    key = F.struct(*[F.col(c) for c in SILVER_KEY])
    return q.groupBy("logical_date", "source_name").agg(
        F.count(F.lit(1)).alias("quote_rows"),
        F.count_distinct(key).alias("distinct_keys"),
    )


def untracked_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins a source quoted that are not in its tracked list."""
    q = payloads.quotes(_examined(spark, data_dir))
    tracked = inputs.price_sources(spark, data_dir).select(
        "source_name", F.explode(catalog.coin_ids()).alias("coin_id")).distinct()
    out = join_small(q, tracked, ["source_name", "coin_id"], "left_anti")
    return out.groupBy("source_name", "coin_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min("source_timestamp").alias("first_seen"),
        F.max("source_timestamp").alias("last_seen"),
    )


def missing_configured_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured pairs that produced no quote in an accepted version."""
    sources = inputs.price_sources(spark, data_dir)
    compact = parse_landing(inputs.raw_payloads(spark, data_dir), sources)
    accepted = compact.where(F.col("parsed") & F.col("reason").isNull()).select(*VERSION_KEY).distinct()
    pairs = catalog.configured_pairs(sources)
    expected = join_small(accepted, pairs, "source_name", "inner")
    got = payloads.parsed_quotes(compact).select("source_name", F.col("source_timestamp").alias("extracted_at"),
                                                 "coin_id", "vs_currency")
    return expected.join(got, ["source_name", "extracted_at", "coin_id", "vs_currency"], "left_anti").select(
        *VERSION_KEY, "coin_id", "vs_currency")


def stale_source_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing days whose stored (latest) payload gives no quotes.

    Per known-shape catalog source and logical date in bronze: the latest
    version is refused ('refused:<reason>') or accepted but without a single
    quote ('no_quotes'); such days leave holes in silver although a payload
    landed.
    """
    bronze = bronze_from_landing(inputs.raw_payloads(spark, data_dir))
    ex = payloads.examine(bronze, inputs.price_sources(spark, data_dir)).where("parsed")
    kept = F.size(F.filter("candidates", lambda q: q["kept"]))
    status = F.when(F.col("reason").isNotNull(), F.concat(F.lit("refused:"), F.col("reason"))).when(
        F.coalesce(kept, F.lit(0)) == 0, F.lit("no_quotes"))
    return ex.select(*VERSION_KEY, status.alias("status")).where(F.col("status").isNotNull())


def payload_format_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and value type in each provider's payloads, and when it first and last came.

    A field that stopped or began to come, or changed its type, tells of a new format.
    """
    return field_spans(inputs.raw_payloads(spark, data_dir), inputs.price_sources(spark, data_dir))
