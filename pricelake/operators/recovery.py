"""Quotes that normalization loses to small faults of their payload, and what can't be saved.

Normalization takes a landed version whole or not at all, and only under its source's exact
name.  Here a name that differs from one catalog name in case or outer spaces alone stands for
it, and a bad entry or price is dropped by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import prices
from pricelake.operators import payloads
from pricelake.operators.joins import join_small
from pricelake.schemas import SILVER_KEY


def _plain_name(column: str):
    return F.lower(F.trim(column))


def repaired_names(sources: DataFrame, stored: DataFrame) -> DataFrame:
    """``stored_name`` and the catalog's ``source_name`` for every name in ``stored``.

    A name that isn't in the catalog stands for the only one that is equal without case and
    outer spaces; names that fit none or several are left out.
    """
    names = stored.select(F.col("source_name").alias("stored_name")).distinct()
    catalog = sources.select("source_name", _plain_name("source_name").alias("plain"))
    only = catalog.groupBy("plain").agg(F.min("source_name").alias("source_name"), F.count("*").alias("n")).where("n = 1")
    exact = sources.select(F.col("source_name").alias("stored_name"), F.lit(True).alias("exact"))
    found = join_small(join_small(names, exact, "stored_name", "left").withColumn("plain", _plain_name("stored_name")), only, "plain", "left")
    name = F.when(F.col("exact"), F.col("stored_name")).otherwise(F.col("source_name"))
    return found.select("stored_name", name.alias("source_name")).where(F.col("source_name").isNotNull())


def examine_parts(landing: DataFrame, sources: DataFrame) -> DataFrame:
    """Every landed version under its catalog name, with its good ``quotes`` and ``dropped`` parts.

    Columns: logical_date, source_name, stored_name, extracted_at, ``normalized`` (whether
    normalization takes the version, with all its quotes), ``quotes`` and ``dropped`` (coin_id,
    vs_currency, reason).  Versions that aren't JSON objects have neither.
    """
    rows = landing.select("logical_date", F.col("source_name").alias("stored_name"), "extracted_at", "raw_json_payload")
    named = join_small(rows, repaired_names(sources, landing), "stored_name", "inner")
    examined = payloads.examine(named, sources).where("parsed")

    def fault(q):
        """Why a price that its source sent can't be stored."""
        return F.when(~prices.described_numeric(q["info"]), payloads.BAD_PRICE).when(
            prices.described_price(q["info"]).isNull(), payloads.OVERFLOW)

    def named_fault(coin_id, vs_currency, reason):
        return F.struct(coin_id.alias("coin_id"), vs_currency.cast("string").alias("vs_currency"), reason.alias("reason"))

    sent = F.filter("candidates", lambda q: q["kept"])
    quotes = F.transform(F.filter(sent, lambda q: fault(q).isNull()), lambda q: F.struct(
        q["coin_id"].alias("coin_id"), q["vs_currency"].alias("vs_currency"), prices.described_price(q["info"]).alias("price")))
    bad_entries = F.transform(F.filter("entries", lambda x: x["m"].isNull()), lambda x: named_fault(
        x["coin_id"], F.lit(None), F.lit(payloads.BAD_ENTRY)))
    bad_prices = F.transform(F.filter(sent, lambda q: fault(q).isNotNull()), lambda q: named_fault(
        q["coin_id"], q["vs_currency"], fault(q)))
    return examined.select(
        "logical_date", "source_name", "stored_name", "extracted_at",
        (F.col("reason").isNull() & (F.col("stored_name") == F.col("source_name"))).alias("normalized"),
        quotes.alias("quotes"), F.concat(bad_entries, bad_prices).alias("dropped"),
    )


def lost_quotes(parts: DataFrame) -> DataFrame:
    """One row per silver key that normalization doesn't give: the key and its price.

    Where versions share a key, the greatest logical date counts, then the first stored name.
    """
    version = ["source_name", "extracted_at"]
    lost = parts.where(~F.col("normalized"))
    # Only versions that share source and time with a lost one can hold its keys.
    known = parts.where("normalized").join(lost.select(*version).distinct(), version, "left_semi")

    def exploded(rows: DataFrame) -> DataFrame:
        return rows.withColumn("q", F.explode("quotes")).select(
            "q.coin_id", "q.vs_currency", "source_name", F.col("extracted_at").alias("source_timestamp"),
            "q.price", "logical_date", "stored_name")

    age = F.datediff(F.lit("9999-12-31").cast("date"), "logical_date")
    best = exploded(lost).groupBy(*SILVER_KEY).agg(F.min_by("price", F.struct(age, "stored_name")).alias("price"))
    return best.join(exploded(known).select(*SILVER_KEY), SILVER_KEY, "left_anti")


def dropped_parts(parts: DataFrame) -> DataFrame:
    """Every dropped entry (without currency) or price, with its version and the reason."""
    return parts.select("logical_date", F.col("stored_name").alias("source_name"), "extracted_at",
                        F.explode("dropped").alias("part")).select("logical_date", "source_name", "extracted_at", "part.*").distinct()
