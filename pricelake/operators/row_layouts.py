"""Quotes from payloads that list their prices as rows, each with a ticker symbol.

Such providers differ in names only, so a layout is a setting: which member holds the rows,
which members of a row are its symbol and price, and the currency of all prices.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import prices
from pricelake.functions.jsonvalues import OBJECT_MAP, as_object, decode_payload
from pricelake.operators.joins import join_small
from pricelake.schemas import SILVER_KEY
from pricelake.session import prepare


class Layout(NamedTuple):
    rows: str = "rows"
    symbol: str = "s"
    price: str = "p"
    currency: str = "USD"


#: Layouts by the shape that the catalog gives a source.
LAYOUTS: dict[str, Layout] = {"ticker_rows": Layout(), "ohlc_bars": Layout()}

NO_ROWS, NO_COIN, SEVERAL_COINS, BAD_PRICE, OVERFLOW = "no_rows", "unknown_symbol", "ambiguous_symbol", "bad_price", "overflow"


def _by_shape(layouts: Mapping[str, Layout], field: str) -> Column:
    return F.create_map(*(F.lit(x) for shape, layout in layouts.items() for x in (shape, getattr(layout, field))))[F.col("shape")]


def tickers(sources: DataFrame) -> DataFrame:
    """Per source, a map from each symbol of its coins to a coin id and how many different ones it has."""
    coins = sources.select("source_name", F.explode("coins").alias("coin")).select("source_name", "coin.*").dropna().distinct()
    by_symbol = coins.groupBy("source_name", "symbol").agg(F.struct(F.min("id").alias("coin_id"), F.count("*").alias("ids")).alias("coin"))
    return by_symbol.groupBy("source_name").agg(F.map_from_entries(F.collect_list(F.struct("symbol", "coin"))).alias("tickers"))


def examine_rows(landing: DataFrame, sources: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS) -> DataFrame:
    """Every row of every landed version with such a layout: its coin and price, or why it has none.

    Columns: logical_date, source_name, extracted_at, ``at`` (the row's place), symbol, coin_id,
    vs_currency, price and ``fault``.  A version without an array of rows has one line.
    """
    prepare(landing.sparkSession)
    known = sources.where(F.col("shape").isin(*layouts))
    catalog = known.select("source_name", "shape").join(tickers(known), "source_name", "left")
    versions = join_small(landing, catalog, "source_name", "inner")
    _, members = decode_payload(F.col("raw_json_payload"))
    listed = F.try_variant_get(F.try_element_at(members, _by_shape(layouts, "rows")), "$", "array<variant>")

    def line(at: Column, fields: Column, listed: bool) -> Column:
        return F.struct(at.cast("int").alias("at"), fields.cast(OBJECT_MAP).alias("fields"), F.lit(listed).alias("listed"))

    # One list of lines, so that each payload is parsed once and left behind.
    lines = F.coalesce(F.transform(listed, lambda row, at: line(at, as_object(row), True)), F.array(line(F.lit(None), F.lit(None), False)))
    rows = versions.select("logical_date", "source_name", "extracted_at", "shape", "tickers", F.explode(lines).alias("line")).select("*", "line.*")
    symbol = F.try_element_at("fields", _by_shape(layouts, "symbol"))
    price = F.try_element_at("fields", _by_shape(layouts, "price"))
    rows = rows.withColumn("symbol", F.when(F.schema_of_variant(symbol) == "STRING", F.try_variant_get(symbol, "$", "string")))
    rows = rows.withColumn("coin", F.try_element_at("tickers", F.col("symbol"))).withColumn(
        "info", prices.describe(price, F.schema_of_variant(price)))
    fault = (
        F.when(~F.col("listed"), NO_ROWS).when(F.col("coin").isNull(), NO_COIN).when(F.col("coin.ids") > 1, SEVERAL_COINS)
        .when(~F.coalesce(prices.described_numeric(F.col("info")), F.lit(False)), BAD_PRICE)
        .when(prices.described_price(F.col("info")).isNull(), OVERFLOW)
    )
    return rows.select("logical_date", "source_name", "extracted_at", "at", "symbol", "coin.coin_id",
                       _by_shape(layouts, "currency").alias("vs_currency"), prices.described_price(F.col("info")).alias("price"),
                       fault.alias("fault"))


def row_quotes(rows: DataFrame) -> DataFrame:
    """One quote per silver key: of the greatest logical date, and there of the last row."""
    good = rows.where("fault is null").withColumnRenamed("extracted_at", "source_timestamp")
    return good.groupBy(*SILVER_KEY).agg(F.max_by("price", F.struct("logical_date", "at")).alias("price"))
