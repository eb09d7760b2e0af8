"""Flattening landed payloads into quotes, with the silver stage's refusals.

Every landing row is examined on its own: the payload is decoded once into
a variant, its coin entries and candidate prices are built with
higher-order functions, and the refusal reason is decided from those
arrays.  No step needs a shuffle; only the final quote table is
de-duplicated on its key.  Copies of a version carry the same payload, so
examining each copy gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import prices
from pricelake.functions.jsonvalues import (
    ENCODED_OBJECT,
    INVALID,
    OBJECT,
    OTHER,
    as_object,
    decode_payload,
    document_text,
    numbers_as_strings,
    object_members,
)
from pricelake.operators.catalog import KNOWN_SHAPES, payload_settings
from pricelake.operators.groups import dealt_by_key
from pricelake.operators.joins import join_small
from pricelake.schemas import SILVER_KEY, VERSION_KEY
from pricelake.session import prepare

PRICE_MAP = "price_map"
ASSET_RECORDS = "asset_records"

# Refusal reasons, in the order they are checked.
INVALID_JSON = "invalid_json"
BAD_ENTRY = "bad_entry"
BAD_PRICE = "bad_price"
OVERFLOW = "overflow"


def with_settings(landing: DataFrame, sources: DataFrame) -> DataFrame:
    """Attach the exactly matching source's shape and currency list.

    Unknown sources get a NULL shape and the default ['usd'] list.
    """
    joined = join_small(landing, payload_settings(sources), "source_name", "left")
    return joined.withColumn(
        "vs_currencies", F.coalesce(F.col("vs_currencies"), F.array(F.lit("usd")))
    )


def _entries(coins: Column) -> Column:
    """array<struct<coin_id, m>>: each coin member, m its members or NULL."""
    return F.transform(
        F.map_entries(coins),
        lambda e: F.struct(e["key"].alias("coin_id"), as_object(e["value"]).alias("m")),
    )


def _lookups(currencies: Column) -> Column:
    """Distinct (payload key, stored code) pairs of a currency list."""
    return F.array_distinct(
        F.transform(currencies, lambda c: F.struct(F.lower(c).alias("key"), F.upper(c).alias("code")))
    )


def _price_map_candidates(entries: Column, currencies: Column) -> Column:
    def per_coin(x):
        return F.transform(
            _lookups(currencies),
            lambda c: F.struct(
                x["coin_id"].alias("coin_id"),
                c["code"].alias("vs_currency"),
                F.try_element_at(x["m"], c["key"]).alias("p"),
            ),
        )

    return F.flatten(F.transform(entries, per_coin))


def _asset_record_candidates(entries: Column) -> Column:
    return F.transform(
        entries,
        lambda x: F.struct(
            x["coin_id"].alias("coin_id"),
            F.lit("USD").alias("vs_currency"),
            F.try_element_at(x["m"], F.lit("priceUsd")).alias("p"),
        ),
    )


def _kept(shape: Column, p: Column, info: Column) -> Column:
    """The provider's missing-price filter: price_map drops only absent or
    null; asset_records drops anything falsy (the string "0" survives)."""
    return F.when(shape == PRICE_MAP, p.isNotNull() & (info["t"] != "VOID")).otherwise(
        ~prices.described_falsy(p, info)
    )


def examine(landing: DataFrame, sources: DataFrame) -> DataFrame:
    """Decode and check every landing row.

    Adds: kind, shape, parsed (known shape), reason (NULL when accepted or
    not parsed), coins (the decoded top-level object), entries and
    candidates: array<struct<coin_id, vs_currency, p variant, info, kept>>,
    where info holds the price's type, numeric value and text (computed
    once, see prices.describe) and kept applies the provider's filter.
    """
    prepare(landing.sparkSession)
    rows = with_settings(landing, sources)
    kind, coins = decode_payload(F.col("raw_json_payload"))
    rows = rows.withColumn("kind", kind).withColumn("coins", coins)
    shape = F.col("shape")
    rows = rows.withColumn("parsed", F.coalesce(shape.isin(*KNOWN_SHAPES), F.lit(False)))
    rows = rows.withColumn("entries", F.when(F.col("parsed"), _entries(F.col("coins"))))
    cands = F.when(shape == PRICE_MAP, _price_map_candidates(F.col("entries"), F.col("vs_currencies"))).when(
        shape == ASSET_RECORDS, _asset_record_candidates(F.col("entries"))
    )
    typed = F.transform(cands, lambda q: F.struct(
        q["coin_id"].alias("coin_id"), q["vs_currency"].alias("vs_currency"), q["p"].alias("p"),
        F.schema_of_variant(q["p"]).alias("t")))
    described = F.transform(typed, lambda q: F.struct(
        q["coin_id"].alias("coin_id"), q["vs_currency"].alias("vs_currency"), q["p"].alias("p"),
        prices.describe(q["p"], q["t"]).alias("info")))
    rows = rows.withColumn(
        "candidates",
        F.transform(described, lambda q: F.struct(
            q["coin_id"].alias("coin_id"),
            q["vs_currency"].alias("vs_currency"),
            q["p"].alias("p"),
            q["info"].alias("info"),
            _kept(shape, q["p"], q["info"]).alias("kept"),
        )),
    )
    bad_entry = F.exists("entries", lambda x: x["m"].isNull())
    bad_price = F.exists("candidates", lambda q: q["kept"] & ~prices.described_numeric(q["info"]))
    overflow = F.exists("candidates", lambda q: q["kept"] & prices.described_overflow(q["info"]))
    reason = (
        F.when(~F.col("parsed"), F.lit(None).cast("string"))
        .when(F.col("kind").isin(INVALID, OTHER), F.lit(INVALID_JSON))
        .when(bad_entry, F.lit(BAD_ENTRY))
        .when(bad_price, F.lit(BAD_PRICE))
        .when(overflow, F.lit(OVERFLOW))
    )
    return rows.withColumn("reason", reason)


def accepted(examined: DataFrame) -> DataFrame:
    return examined.where(F.col("parsed") & F.col("reason").isNull())


def with_price_texts(examined: DataFrame) -> DataFrame:
    """Adds ``text`` to every candidate: the price's JSON text, numbers as the provider wrote them."""
    as_sent = object_members(numbers_as_strings(document_text(F.col("raw_json_payload"))))

    def price_text(coins: Column, q: Column) -> Column:
        key = F.when(F.col("shape") == PRICE_MAP, F.lower(q["vs_currency"])).otherwise("priceUsd")
        sent = F.try_element_at(as_object(F.try_element_at(coins, q["coin_id"])), key)
        number = F.when(prices.is_number_type(q["info"]["t"]), F.try_variant_get(sent, "$", "string"))
        return F.coalesce(number, F.to_json(q["p"]))

    # The outer transform binds the parsed document once for all its candidates.
    texts = F.transform(F.array(as_sent), lambda coins: F.transform(
        "candidates", lambda q: q.withField("text", price_text(coins, q))))
    return examined.withColumn("candidates", F.get(texts, F.lit(0)))


def candidate_rows(examined: DataFrame, *keep: str, texts: bool = False) -> DataFrame:
    """One row per candidate price of accepted rows (kept or not); with
    ``texts``, the price's JSON text is added."""
    rows = accepted(examined)
    return (with_price_texts(rows) if texts else rows).select(
        *keep, "shape", "source_name", "extracted_at", F.explode("candidates").alias("q")
    ).select(
        *keep,
        "shape",
        F.col("q.coin_id").alias("coin_id"),
        F.col("q.vs_currency").alias("vs_currency"),
        "source_name",
        F.col("extracted_at").alias("source_timestamp"),
        F.col("q.p").alias("p"),
        F.col("q.kept").alias("kept"),
        *([F.col("q.text").alias("text")] if texts else []),
    )


def quote_rows(examined: DataFrame, *keep: str, texts: bool = False) -> DataFrame:
    """Quotes of every accepted landing row, repeats kept (one per copy)."""
    q = candidate_rows(examined, *keep, texts=texts).where("kept")
    return q.withColumn("price", prices.to_price(F.col("p")))


def quotes(examined: DataFrame, *keep: str) -> DataFrame:
    """One quote per silver key: coin_id, vs_currency, price, source_name,
    source_timestamp (plus any ``keep`` columns of the landing row)."""
    q = quote_rows(examined, *keep).select(
        "coin_id", "vs_currency", "price", "source_name", "source_timestamp", *keep
    )
    return q.dropDuplicates(SILVER_KEY)


def parsed(examined: DataFrame, *keep: str) -> DataFrame:
    """A compact, variant-free form of examined rows: the version key, any
    ``keep`` columns, shape, parsed, reason and the kept quotes as
    array<struct<coin_id, vs_currency, price>> (accepted rows only)."""
    kept = F.filter("candidates", lambda q: q["kept"])
    quotes_arr = F.when(F.col("parsed") & F.col("reason").isNull(), F.transform(kept, lambda q: F.struct(
        q["coin_id"].alias("coin_id"), q["vs_currency"].alias("vs_currency"),
        prices.described_price(q["info"]).alias("price"))))
    return examined.select(*VERSION_KEY, *keep, "shape", "parsed", "reason", quotes_arr.alias("quotes"))


def parsed_quotes(compact: DataFrame, *keep: str) -> DataFrame:
    """One quote per silver key from the compact form of ``parsed``, once that is written."""
    count = compact.agg(F.sum(F.size("quotes"))).first()[0] or 0
    q = compact.select(*keep, "source_name", "extracted_at", F.explode("quotes").alias("q")).select(
        F.col("q.coin_id").alias("coin_id"), F.col("q.vs_currency").alias("vs_currency"),
        F.col("q.price").alias("price"), "source_name", F.col("extracted_at").alias("source_timestamp"), *keep)
    return dealt_by_key(q, SILVER_KEY, count).dropDuplicates(SILVER_KEY)


def refused_versions(examined: DataFrame) -> DataFrame:
    """One row per refused version: version key and the first reason."""
    return (
        examined.where(F.col("parsed") & F.col("reason").isNotNull())
        .select(*VERSION_KEY, "reason")
        .dropDuplicates(VERSION_KEY)
    )


def decoded_versions(landing: DataFrame) -> DataFrame:
    """One row per version: kind and the decoded object as compact JSON."""
    prepare(landing.sparkSession)
    kind, members = decode_payload(F.col("raw_json_payload"))
    rows = landing.select(*VERSION_KEY, kind.alias("kind"), F.to_json(members).alias("payload"))
    return rows.dropDuplicates(VERSION_KEY)


__all__ = [
    "ASSET_RECORDS", "BAD_ENTRY", "BAD_PRICE", "ENCODED_OBJECT", "INVALID", "INVALID_JSON",
    "OBJECT", "OTHER", "OVERFLOW", "PRICE_MAP", "accepted", "candidate_rows", "decoded_versions",
    "examine", "parsed", "parsed_quotes", "quote_rows", "quotes", "refused_versions", "with_price_texts", "with_settings",
]
