"""Fetch jobs: request every source's payload and store what came back."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.functions.dates import utc_now
from pricelake.operators.catalog import definition_reason
from pricelake.operators.landing import bronze_from_landing
from pricelake.plans import stages
from pricelake.session import materialize, scratch_path
from pricelake.sources import inputs
from pricelake.sources.http import RUNS_AT_ONCE, Transport, fetch, planned_requests, urllib_transport
from pricelake.sources.replay import recorded_requests, replay_transport
from pricelake.sources.warehouse import Warehouse


def rest_fetch(spark: SparkSession, data_dir: str, logical_date: dt.date | None = None,
               transport: Transport = urllib_transport) -> DataFrame:
    """Fetch every planned request with throttling, a 20 s timeout and two
    attempts 10 s apart; every attempt is recorded and written once.

    Returns the recorded attempts as read back from the written table.
    """
    requests = planned_requests(inputs.price_sources(spark, data_dir), logical_date or utc_now().date())
    return materialize(fetch(requests, transport), "fetched")


def fetch_and_store(warehouse: Warehouse, requests: DataFrame, sources: DataFrame, transport: Transport,
                    sleep: Callable[[float], None] = time.sleep, runs_at_once: int = RUNS_AT_ONCE) -> DataFrame:
    """Fetch ``requests`` and upsert the documents of successful runs into bronze.

    Beside the table, ``attempts`` keeps every attempt with its run, and ``failed_fetches``
    the runs that failed, with their source, date, request and reason; these leave bronze as it
    is.  Returns the failed runs.
    """
    spark, part = warehouse.spark, uuid.uuid4().hex
    path = os.path.join(warehouse.root, "attempts", part)
    fetch(requests, transport, sleep=sleep, runs_at_once=runs_at_once).write.parquet(path)
    attempts = spark.read.schema(schemas.FETCH_LOG).parquet(path)
    documents, failed = stages.ingest(attempts, sources)
    warehouse.bronze.upsert(documents)
    # A run ends with the attempt that failed it.
    last = attempts.groupBy("run_id").agg(F.max_by("error", F.struct("request_seq", "attempt")).alias("reason"))
    report = failed.join(last, "run_id").select("run_id", "logical_date", "source_name", "failed_seq", "reason")
    path = os.path.join(warehouse.root, "failed_fetches", part)
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def skipped_runs(fetch_log: DataFrame, sources: DataFrame) -> DataFrame:
    """Recorded runs whose source is unknown or can't be fetched, with the reason."""
    runs = fetch_log.groupBy("run_id").agg(F.min("logical_date").alias("logical_date"), F.min("source_name").alias("source_name"))
    known = definition_reason(sources).select("source_name", F.col("reason"))
    reason = F.coalesce("reason", F.lit("unknown_source"))
    return runs.join(known, "source_name", "left").where(reason != "ok").select(
        "run_id", "logical_date", "source_name", F.lit(None).cast("int").alias("failed_seq"), reason.alias("reason"))


def fetch_to_bronze(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                    transport: Transport | None = None, logical_date: dt.date | None = None,
                    sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every source and store its document in bronze, which starts as the landing log's.

    With a ``transport``, such as :func:`urllib_transport`, one run per source fetches
    ``logical_date`` (default: today).  Without, every recorded run is fetched again from its
    recorded answers, which takes no waiting.  Returns the whole bronze table.
    """
    wh = warehouse or Warehouse(spark, scratch_path(spark, "fetch-to-bronze"))
    sources = inputs.price_sources(spark, data_dir)
    wh.bronze.on_base(bronze_from_landing(inputs.raw_payloads(spark, data_dir)))
    if transport is None:
        log = inputs.fetch_log(spark, data_dir)
        skipped_runs(log, sources).write.parquet(os.path.join(wh.root, "failed_fetches", uuid.uuid4().hex))
        fetch_and_store(wh, recorded_requests(log, sources), sources, replay_transport, sleep=lambda seconds: None,
                        runs_at_once=1)
    else:
        requests = planned_requests(sources, logical_date or utc_now().date())
        fetch_and_store(wh, requests, sources, transport, sleep)
    return wh.bronze.read()
