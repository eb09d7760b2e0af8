"""The three pipeline stages as DataFrame functions.

ingest:    fetch attempts -> one bronze payload per (logical_date, source)
normalize: landed payloads -> silver quotes (+ refused versions)
curate:    silver quotes (+ stored gold) -> gold daily metrics
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.dates import metric_day, ntz, on_days, utc_now
from pricelake.operators import payloads
from pricelake.operators.fetches import assembled_payloads, latest_runs, run_status
from pricelake.operators.stats import attach_previous, attach_range_previous, daily_aggregates, gold_metrics
from pricelake.session import materialize


def ingest(fetch_log: DataFrame, sources: DataFrame, logical_dates: list[dt.date] | None = None):
    """Bronze rows from recorded fetch attempts, and the runs that failed.

    A run is stored only when every planned request of its source
    succeeded; per key the successful run fetched last wins, and its
    latest request time becomes extracted_at.
    """
    if logical_dates is not None:
        fetch_log = fetch_log.where(F.col("logical_date").isin(list(logical_dates)))
    status = materialize(run_status(fetch_log, sources), "run-status")
    bronze = assembled_payloads(fetch_log, sources, latest_runs(status)).select(
        "logical_date", "source_name",
        F.col("payload").alias("raw_json_payload"),
        F.col("fetched_at").alias("extracted_at"),
    ).where(F.col("raw_json_payload").isNotNull())  # a null payload never replaces a stored document
    return bronze, status.where(~F.col("ok"))


def normalize(bronze: DataFrame, sources: DataFrame, processed_at: dt.datetime | None = None,
              logical_dates: list[dt.date] | None = None, keep_logical_date: bool = False):
    """Silver quotes from bronze (or landing) rows, and the refused versions.

    Returns (quotes, refused).  quotes has the silver columns (and
    logical_date when asked), one row per silver key; every quote is
    stamped with ``processed_at`` (default: the current UTC time).
    """
    if logical_dates is not None:
        bronze = bronze.where(F.col("logical_date").isin(list(logical_dates)))
    compact = parse_landing(bronze, sources)
    keep = ("logical_date",) if keep_logical_date else ()
    q = payloads.parsed_quotes(compact, *keep).withColumn("processed_timestamp", ntz(processed_at or utc_now()))
    cols = ["coin_id", "vs_currency", "price", "source_name", "source_timestamp", "processed_timestamp", *keep]
    refused = compact.where(F.col("parsed") & F.col("reason").isNotNull()).select(
        "logical_date", "source_name", "extracted_at", "reason").dropDuplicates(["logical_date", "source_name", "extracted_at"])
    return q.select(*cols), refused


def parse_landing(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Decode and check landing (or bronze) rows once, written as a compact
    table that every later branch reads (see payloads.parsed)."""
    return materialize(payloads.parsed(payloads.examine(rows, sources)), "parsed-payloads")


def quotes_on(quotes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Quotes fetched on days first..last (a timestamp range, pushed to the scan)."""
    return quotes.where(on_days(F.col("source_timestamp"), first, last))


def quotes_on_days(quotes: DataFrame, days: set[dt.date]) -> DataFrame:
    """Quotes fetched on any of ``days``, whose span is pushed to the scan."""
    if not days:
        return quotes.limit(0)
    return quotes_on(quotes, min(days), max(days)).where(metric_day(F.col("source_timestamp")).isin(list(days)))


def curate_day(quotes: DataFrame, stored_gold: DataFrame, ds: dt.date) -> DataFrame:
    """Gold rows for one fetch day; the change uses stored gold for ds - 1."""
    aggs = daily_aggregates(quotes_on(quotes, ds, ds))
    prev = stored_gold.where(F.col("metric_date") == F.lit(ds - dt.timedelta(days=1)))
    return gold_metrics(attach_previous(aggs, prev))


def curate_days(quotes: DataFrame, stored_gold: DataFrame) -> DataFrame:
    """Gold rows for every fetch day, each day's change using stored gold only."""
    return gold_metrics(attach_previous(daily_aggregates(quotes), stored_gold))


def curate_range(quotes: DataFrame, stored_gold: DataFrame | None,
                 first: dt.date | None = None, last: dt.date | None = None,
                 unstorable_change: str = "fail", days: list[dt.date] | None = None) -> DataFrame:
    """The gold rows a day-by-day run from first to last would leave.

    Each day's change uses the range's own average for the day before when
    it was produced, else the stored row for that day, else 0.  With ``days``,
    only their rows are returned, from quotes of these days and the ones before
    them.  See :func:`gold_metrics` for ``unstorable_change``.
    """
    if days is not None:
        quotes = quotes_on_days(quotes, {day - dt.timedelta(days=back) for day in days for back in (0, 1)})
    if first is not None and last is not None:
        quotes = quotes_on(quotes, first, last)
    aggs = daily_aggregates(quotes)
    if stored_gold is None:
        stored_gold = aggs.sparkSession.createDataFrame(
            [], "metric_date date, coin_id string, vs_currency string, avg_price decimal(20,10)")
    elif first is not None and last is not None:
        stored_gold = stored_gold.where(
            F.col("metric_date").between(F.lit(first - dt.timedelta(days=1)), F.lit(last)))
    with_previous = attach_range_previous(aggs, stored_gold.select(
        "metric_date", "coin_id", "vs_currency", "avg_price"))
    if days is not None:
        with_previous = with_previous.where(F.col("metric_date").isin(list(days)))
    return gold_metrics(with_previous, unstorable_change)


def fetch_day_span(quotes: DataFrame):
    """(first, last) fetch dates of a quote table; one small aggregate job."""
    row = quotes.agg(F.min(metric_day(F.col("source_timestamp"))), F.max(metric_day(F.col("source_timestamp")))).first()
    return row[0], row[1]
