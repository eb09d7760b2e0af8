"""Source catalog: definition checks, request plans and configured pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_SHAPES = ("price_map", "asset_records")
STYLES = ("batch", "per_asset")


def definition_reason(sources: DataFrame) -> DataFrame:
    """Every catalog row with the first reason it cannot be fetched.

    Columns: source_name, usable, reason, known_shape.
    """
    coins_empty = F.coalesce(F.size("coins"), F.lit(-1)) <= 0
    reason = (
        F.when(F.col("coins").isNull() | coins_empty, F.lit("no_coins"))
        .when(F.col("request_style").isNull() | ~F.col("request_style").isin(*STYLES),
              F.lit("unsupported_style"))
        .when(F.col("endpoint").isNull(), F.lit("no_endpoint"))
        .otherwise(F.lit("ok"))
    )
    return sources.select(
        "source_name",
        (reason == "ok").alias("usable"),
        reason.alias("reason"),
        F.coalesce(F.col("shape").isin(*KNOWN_SHAPES), F.lit(False)).alias("known_shape"),
    )


def usable_sources(sources: DataFrame) -> DataFrame:
    """Catalog rows that can be fetched: coins, a known style and an endpoint."""
    return sources.where(
        (F.coalesce(F.size("coins"), F.lit(0)) > 0)
        & F.col("request_style").isin(*STYLES)
        & F.col("endpoint").isNotNull()
    )


def currencies_or_usd(col: str = "vs_currencies"):
    """The requested currency list; a missing list means ['usd']."""
    return F.coalesce(F.col(col), F.array(F.lit("usd")))


def coin_ids(col: str = "coins"):
    return F.transform(F.col(col), lambda c: c["id"])


def batch_plan(sources: DataFrame) -> DataFrame:
    """One request per usable batch source: url, ids and currencies."""
    usable = usable_sources(sources).where(F.col("request_style") == "batch")
    return usable.select(
        "source_name",
        F.concat("base_url", "endpoint").alias("url"),
        F.array_join(coin_ids(), ",").alias("ids"),
        F.array_join(currencies_or_usd(), ",").alias("vs_currencies"),
        F.lit(None).cast("string").alias("asset_id"),
    )


def per_asset_plan(sources: DataFrame) -> DataFrame:
    """One request per coin of every usable per-asset source."""
    usable = usable_sources(sources).where(F.col("request_style") == "per_asset")
    return usable.select(
        "source_name", "base_url", "endpoint", F.posexplode("coins").alias("seq", "coin")
    ).select(
        "source_name",
        F.col("seq").cast("int").alias("seq"),
        F.col("coin.id").alias("asset_id"),
        F.concat("base_url", "endpoint", F.lit("/"), F.col("coin.id")).alias("url"),
    )


def request_plan(sources: DataFrame) -> DataFrame:
    """Every planned request with the full URL a transport sends.

    Columns: source_name, request_style, request_seq, asset_id, url.
    """
    batch = batch_plan(sources).select(
        "source_name",
        F.lit("batch").alias("request_style"),
        F.lit(0).alias("request_seq"),
        "asset_id",
        F.concat("url", F.lit("?ids="), "ids", F.lit("&vs_currencies="), "vs_currencies").alias("url"),
    )
    per_asset = per_asset_plan(sources).select(
        "source_name",
        F.lit("per_asset").alias("request_style"),
        F.col("seq").alias("request_seq"),
        "asset_id",
        "url",
    )
    return batch.unionByName(per_asset)


def currency_codes(sources: DataFrame) -> DataFrame:
    """Each price_map currency with its payload lookup key and stored code."""
    pm = sources.where(F.col("shape") == "price_map")
    return (
        pm.select("source_name", F.explode(F.array_distinct(currencies_or_usd())).alias("currency"))
        .select(
            "source_name",
            "currency",
            F.lower("currency").alias("lookup_key"),
            F.upper("currency").alias("output_code"),
        )
    )


def configured_pairs(sources: DataFrame) -> DataFrame:
    """(source_name, coin_id, vs_currency) each usable known-shape source delivers."""
    usable = usable_sources(sources).where(F.col("shape").isin(*KNOWN_SHAPES))
    codes = F.when(
        F.col("shape") == "price_map",
        F.transform(currencies_or_usd(), lambda c: F.upper(c)),
    ).otherwise(F.array(F.lit("USD")))
    return (
        usable.select("source_name", F.explode(coin_ids()).alias("coin_id"), codes.alias("codes"))
        .select("source_name", "coin_id", F.explode("codes").alias("vs_currency"))
        .distinct()
    )


def payload_settings(sources: DataFrame) -> DataFrame:
    """Per source name: payload shape and the currency list (default ['usd'])."""
    return sources.select("source_name", "shape", currencies_or_usd().alias("vs_currencies"))
