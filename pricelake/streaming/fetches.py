"""Bronze landed from fetch attempts arriving as a stream.

Attempts are appended to an attempts table keyed by response_id (so a
replayed batch adds nothing).  After each batch the runs it touched are
judged from all their attempts so far: a run whose planned requests have
all succeeded is stored, keeping per key the run fetched last; a failed
run is reported and never replaces a stored payload.  A run whose
requests straddle batches is stored once its last request arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType

from pricelake import schemas
from pricelake.operators.fetches import assembled_payloads, latest_runs, run_status
from pricelake.session import scratch_path
from pricelake.sources import inputs
from pricelake.sources.warehouse import Table, Warehouse
from pricelake.streaming.landing import read_file_stream, run_stream

RUNS = StructType([
    StructField("run_id", LongType()),
    StructField("logical_date", DateType()),
    StructField("source_name", StringType()),
    StructField("ok", BooleanType()),
    StructField("failed_seq", IntegerType()),
])


class FetchIngest:
    def __init__(self, spark: SparkSession, warehouse: Warehouse, sources: DataFrame):
        self.spark = spark
        self.wh = warehouse
        self.sources = sources
        self.attempts = Table(spark, os.path.join(warehouse.root, "attempts"), schemas.FETCH_LOG,
                              ["response_id"], "logical_date", rows_per_file=warehouse.bronze.rows_per_file)
        self.runs = Table(spark, os.path.join(warehouse.root, "runs"), RUNS, ["run_id"], "logical_date",
                          rows_per_file=warehouse.bronze.rows_per_file)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        days = self.attempts.upsert(batch.select(*self.attempts.columns))
        if not days:
            return
        touched_runs = self.attempts.last_batch.select("run_id").distinct()
        attempts = self.attempts.read(days).join(touched_runs, "run_id", "left_semi")
        status = run_status(attempts, self.sources)
        self.runs.upsert(status.select(*self.runs.columns))
        latest = assembled_payloads(attempts, self.sources, latest_runs(status)).select(
            "logical_date", "source_name", F.col("payload").alias("raw_json_payload"),
            F.col("fetched_at").alias("extracted_at"))
        self.wh.bronze.upsert(latest, how="latest", order="extracted_at")


def read_fetch_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Recorded fetch attempts (files in ``folder``) as a stream."""
    return read_file_stream(spark, folder, schemas.FETCH_LOG, pattern, max_files_per_trigger)


def stream_fetch_ingest_at(spark: SparkSession, folder: str, warehouse_root: str | None = None,
                           pattern: str = "fetch_log*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the fetch-log files in ``folder`` into bronze; returns the table.

    Run outcomes (ok, failed_seq) are kept in the ``runs`` table beside it.
    """
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "stream-fetch"))
    handler = FetchIngest(spark, wh, inputs.price_sources(spark, folder))
    stream = read_fetch_stream(spark, folder, pattern, max_files_per_trigger)
    run_stream(stream, handler, os.path.join(wh.root, "_checkpoint"))
    return wh.bronze.read()


def stream_fetch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze payloads stored from fetch attempts read as a stream."""
    return stream_fetch_ingest_at(spark, data_dir)
