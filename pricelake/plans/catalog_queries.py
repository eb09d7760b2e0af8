"""Queries over the provider catalog: definitions, request plans, pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import catalog
from pricelake.sources import inputs

# Reference SQL (DuckDB) of the catalog queries, over a view price_sources.
USABLE_SOURCES_SQL = """
SELECT * FROM price_sources
WHERE coalesce(len(coins), 0) > 0 AND request_style IN ('batch', 'per_asset') AND endpoint IS NOT NULL
"""

SOURCE_DEFINITION_CHECK_SQL = """
SELECT source_name, reason = 'ok' AS usable, reason, coalesce(shape IN ('price_map', 'asset_records'), false) AS known_shape
FROM (SELECT *, CASE WHEN coins IS NULL OR len(coins) = 0 THEN 'no_coins'
                     WHEN request_style IS NULL OR request_style NOT IN ('batch', 'per_asset') THEN 'unsupported_style'
                     WHEN endpoint IS NULL THEN 'no_endpoint' ELSE 'ok' END AS reason
      FROM price_sources)
"""

REQUEST_PLAN_BATCH_SQL = f"""
SELECT source_name, base_url || endpoint AS url,
       array_to_string(list_transform(coins, lambda c: c.id), ',') AS ids,
       CASE WHEN vs_currencies IS NULL THEN 'usd' ELSE array_to_string(vs_currencies, ',') END AS vs_currencies,
       CAST(NULL AS VARCHAR) AS asset_id
FROM ({USABLE_SOURCES_SQL}) WHERE request_style = 'batch'
"""

REQUEST_PLAN_PER_ASSET_SQL = f"""
SELECT source_name, CAST(i - 1 AS INTEGER) AS seq, coins[i].id AS asset_id,
       base_url || endpoint || '/' || coins[i].id AS url
FROM (SELECT *, unnest(range(1, len(coins) + 1)) AS i FROM ({USABLE_SOURCES_SQL}) WHERE request_style = 'per_asset')
"""

REQUEST_STRINGS_SQL = f"""
SELECT source_name, 0 AS request_seq, CAST(NULL AS VARCHAR) AS asset_id,
       url || '?ids=' || ids || '&vs_currencies=' || vs_currencies AS url
FROM ({REQUEST_PLAN_BATCH_SQL})
UNION ALL
SELECT source_name, seq AS request_seq, asset_id, url FROM ({REQUEST_PLAN_PER_ASSET_SQL})
"""

CURRENCY_CASE_SQL = """
SELECT DISTINCT source_name, c AS currency, lower(c) AS lookup_key, upper(c) AS output_code
FROM (SELECT source_name, unnest(coalesce(vs_currencies, ['usd'])) AS c FROM price_sources WHERE shape = 'price_map')
"""

CONFIGURED_PAIRS_SQL = f"""
SELECT DISTINCT source_name, coin_id, vs_currency FROM (
  SELECT source_name, coin_id, unnest(codes) AS vs_currency FROM (
    SELECT source_name, unnest(list_transform(coins, lambda c: c.id)) AS coin_id,
           CASE WHEN shape = 'price_map' THEN list_transform(coalesce(vs_currencies, ['usd']), lambda c: upper(c))
                ELSE ['USD'] END AS codes
    FROM ({USABLE_SOURCES_SQL}) WHERE shape IN ('price_map', 'asset_records')))
"""


def source_definition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog source with the first reason it cannot be fetched."""
    return catalog.definition_reason(inputs.price_sources(spark, data_dir))


def request_plan_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per usable batch source covering all its coins and currencies."""
    return catalog.batch_plan(inputs.price_sources(spark, data_dir))


def request_plan_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per coin of every usable per-asset source."""
    return catalog.per_asset_plan(inputs.price_sources(spark, data_dir))


def request_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full URL of every planned request."""
    return catalog.request_plan(inputs.price_sources(spark, data_dir)).select(
        "source_name", "request_seq", "asset_id", "url")


def currency_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each price_map currency's payload lookup key and stored code."""
    return catalog.currency_codes(inputs.price_sources(spark, data_dir))


def configured_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin and currency pairs each usable source is set up to deliver."""
    return catalog.configured_pairs(inputs.price_sources(spark, data_dir))


