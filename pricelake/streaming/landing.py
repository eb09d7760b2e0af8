"""Streams over the append-only landing log.

Each stream reads the landing folder with its declared schema and applies
every micro-batch with ``foreachBatch`` through keyed upserts.  The
upserts are idempotent, so a batch that is replayed after a failure (the
sink committed, the checkpoint not yet) changes nothing, and the stream's
checkpoint makes a restart resume after the last committed batch.  State
lives in the tables themselves, not in streaming state stores: no
watermark is needed and late data corrects its own day.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.functions.dates import utc_now
from pricelake.operators.landing import latest_per_key
from pricelake.operators.stats import attach_range_previous, daily_aggregates, gold_metrics
from pricelake.plans.stages import normalize
from pricelake.session import prepare, scratch_path
from pricelake.sources import inputs
from pricelake.sources.warehouse import Warehouse


def read_file_stream(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files matching ``pattern`` in ``folder`` as a stream.

    Files are taken oldest first, so rows arrive in landing order.  What
    matches may be a file or a table stored as a folder of part files.
    """
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def read_landing_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing log (files in ``folder``) as a stream, in arrival order."""
    return read_file_stream(spark, folder, schemas.LANDING, pattern, max_files_per_trigger)


def run_stream(stream: DataFrame, handle, checkpoint: str, once: bool = True):
    """Run ``handle(batch_df, batch_id)`` for each micro-batch.

    With ``once`` the query processes everything available and stops
    (``availableNow``); otherwise it is returned running.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


class LandingRefresh:
    """Keeps bronze, silver and gold current from landing micro-batches."""

    def __init__(self, warehouse: Warehouse, sources: DataFrame, processed_at: dt.datetime | None = None,
                 bronze: bool = True, silver: bool = True, gold: bool = True):
        self.wh = warehouse
        self.sources = sources
        self.processed_at = processed_at
        self.do_bronze, self.do_silver, self.do_gold = bronze, silver, gold
        self._touched_path = os.path.join(warehouse.root, "_touched_days")

    def seed(self, quote_history: DataFrame | None, gold_history: DataFrame | None) -> None:
        if quote_history is not None:
            self.wh.silver.on_base(quote_history)
        if gold_history is not None:
            self.wh.gold.on_base(gold_history)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("logical_date", "source_name", "raw_json_payload", "extracted_at", "landed_at")
        if self.do_bronze:
            latest = latest_per_key(rows.drop("landed_at"), schemas.BRONZE_KEY, "extracted_at")
            self.wh.bronze.upsert(latest, how="latest", order="extracted_at")
        if not (self.do_silver or self.do_gold):
            return
        quotes, refused = normalize(rows, self.sources, self.processed_at or utc_now())
        self.wh.quarantine.upsert(refused)
        touched = self.wh.silver.upsert(quotes)
        if touched:
            self._record_touched(touched)
        if self.do_gold and touched:
            self.recompute_gold(touched)

    def _record_touched(self, days: list[dt.date]) -> None:
        spark = self.wh.spark
        spark.createDataFrame([(d,) for d in days], "metric_date date").coalesce(1).write.mode(
            "append").parquet(self._touched_path)

    def touched_days(self) -> DataFrame:
        """Fetch days that received quotes from the stream, over all batches."""
        spark = self.wh.spark
        try:
            return spark.read.schema("metric_date date").parquet(self._touched_path).distinct()
        except AnalysisException:
            return spark.createDataFrame([], "metric_date date")

    def recompute_gold(self, days: list[dt.date]) -> None:
        """Recompute gold for the touched fetch days, in ascending order.

        Each day uses all its silver rows; its change uses the recomputed
        row of the day before when that day was touched too, else the
        stored gold row.
        """
        days = sorted(days)
        silver = self.wh.silver.read(days)
        before = [d - dt.timedelta(days=1) for d in days]
        stored = self.wh.gold.read(before).select("metric_date", "coin_id", "vs_currency", "avg_price")
        # The change depends on batch boundaries; one that cannot be stored is
        # kept as NULL so that a dirty day does not stop the stream.
        rows = gold_metrics(attach_range_previous(daily_aggregates(silver), stored), unstorable_change="null")
        self.wh.gold.upsert(rows)


def _warehouse(spark: SparkSession, root: str | None, name: str) -> Warehouse:
    return Warehouse(spark, root or scratch_path(spark, name))


LANDING_FILES = "raw_payloads*.parquet"


def stream_bronze_landing_at(spark: SparkSession, folder: str, warehouse_root: str | None = None,
                             pattern: str = LANDING_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing files in ``folder`` into bronze; returns the table.

    Re-running with the same ``warehouse_root`` resumes from its checkpoint.
    """
    wh = _warehouse(spark, warehouse_root, "stream-bronze")
    refresh = LandingRefresh(wh, inputs.price_sources(spark, folder), silver=False, gold=False)
    stream = read_landing_stream(spark, folder, pattern, max_files_per_trigger)
    run_stream(stream, refresh, os.path.join(wh.root, "_checkpoint"))
    return wh.bronze.read()


def stream_silver_append_at(spark: SparkSession, folder: str, warehouse_root: str | None = None,
                            processed_at: dt.datetime | None = None, pattern: str = LANDING_FILES,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing files in ``folder`` into silver; returns the table."""
    wh = _warehouse(spark, warehouse_root, "stream-silver")
    refresh = LandingRefresh(wh, inputs.price_sources(spark, folder), processed_at or utc_now(),
                             bronze=False, gold=False)
    stream = read_landing_stream(spark, folder, pattern, max_files_per_trigger)
    run_stream(stream, refresh, os.path.join(wh.root, "_checkpoint"))
    return wh.silver.read()


def incremental_refresh_at(spark: SparkSession, folder: str, warehouse_root: str | None = None,
                           processed_at: dt.datetime | None = None, pattern: str = LANDING_FILES,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Refresh bronze, silver and gold from the landing files in ``folder``.

    Silver and gold start from the stored history in the same folder.
    Returns the gold rows of every fetch date that received a landed quote.
    """
    wh = _warehouse(spark, warehouse_root, "incremental-refresh")
    sources = inputs.price_sources(spark, folder)
    refresh = LandingRefresh(wh, sources, processed_at or utc_now())
    refresh.seed(inputs.quote_history(spark, folder), inputs.gold_history(spark, folder))
    stream = read_landing_stream(spark, folder, pattern, max_files_per_trigger)
    run_stream(stream, refresh, os.path.join(wh.root, "_checkpoint"))
    return wh.gold.read().join(refresh.touched_days(), "metric_date", "left_semi")


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze kept current from the landing log read as a stream."""
    return stream_bronze_landing_at(spark, data_dir)


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed version's quotes added to silver as the payloads arrive."""
    return stream_silver_append_at(spark, data_dir)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and gold refreshed from the landing stream."""
    return incremental_refresh_at(spark, data_dir)
