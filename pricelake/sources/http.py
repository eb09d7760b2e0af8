"""Fetching planned requests inside Spark tasks, over HTTP or any other transport.

A *run* is one fetch of all of a source's requests for one date.  One task owns a run and makes
its requests one after the other, so that the source's throttle holds.  As runs spend nearly all
their time waiting, a task has many under way at once.  Every attempt becomes an output row
(status, body or error), and a run ends at its first request that fails.

The transport is a function of the whole request, so that it can be HTTP, a test's script
or a replay of recorded attempts.  Threads of a task call it at the same time.  Results have side effects, so callers write them once to
a table before reading them again.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import sys
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pricelake import schemas
from pricelake.operators.catalog import request_plan
from pricelake.operators.joins import join_small

#: Recorded attempts hold at most this many characters of bodies before a task passes them on.
FLUSH_CHARS = 4_000_000
MAX_TASKS = 10_000
#: Runs that a task has under way at the same time, each in a thread that mostly sleeps.
RUNS_AT_ONCE = 250


class Request(NamedTuple):
    """One attempt to make.  ``context`` is what the plan's column of that name holds, if it
    has one: for transports that need more than the address."""

    run_id: int
    logical_date: dt.date
    source_name: str
    request_style: str
    request_seq: int
    asset_id: str | None
    url: str
    sleep_seconds: float | None
    context: Any = None
    attempt: int = 1


class Response(NamedTuple):
    """What came back: no status means that nothing did."""

    status_code: int | None
    body: str | None
    error: str | None
    requested_at: dt.datetime | None


Transport = Callable[[Request, float], Response]


def urllib_transport(request: Request, timeout: float) -> Response:
    """GET the request's URL."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        with urllib.request.urlopen(request.url, timeout=timeout) as resp:
            return Response(resp.status, resp.read().decode("utf-8", "replace"), None, started)
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", "replace") if exc.fp else None
        return Response(exc.code, body, f"{exc.code} Error for url: {request.url}", started)
    except Exception as exc:
        return Response(None, None, f"{type(exc).__name__}: {exc}", started)


def _no_constant(name: str):
    raise ValueError(name)


def _fault(request: Request, response: Response) -> tuple[str | None, bool]:
    """Why a response can't be used, if so, and whether another attempt may help."""
    if response.status_code != 200:
        return response.error or f"status {response.status_code} for url: {request.url}", True
    try:
        value = json.loads(response.body or "", parse_constant=_no_constant)
    except ValueError:
        return f"response is not JSON for url: {request.url}", True
    if request.request_style == "per_asset" and not isinstance(value, dict):
        return f"response is not a JSON object for url: {request.url}", False
    return None, False


def _requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Request]:
    for batch in batches:
        columns = [(name, batch.column(name)) for name in Request._fields if name in batch.schema.names]
        for row in range(batch.num_rows):
            yield Request(**{name: column[row].as_py() for name, column in columns})


def _fetch_partition(transport: Transport, attempts: int, retry_wait: float, timeout: float,
                     sleep: Callable[[float], None], runs_at_once: int = 1):
    schema = to_arrow_schema(schemas.FETCH_LOG)

    def attempts_of(request: Request) -> list[tuple[Request, Response, str | None]]:
        made = []
        sleep(1.0 if request.sleep_seconds is None else request.sleep_seconds)
        for attempt in range(1, attempts + 1):
            this = request._replace(attempt=attempt)
            response = transport(this, timeout)
            fault, again = _fault(this, response)
            made.append((this, response, fault))
            if not again:
                break
            if attempt < attempts:
                sleep(retry_wait)
        return made

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, under_way = [], 0, {}
        by_run = (requests for _, requests in itertools.groupby(_requests(batches), lambda request: request.run_id))
        # A single run is read while it is fetched; several need their requests at hand.
        runs = by_run if runs_at_once == 1 else (iter(list(requests)) for requests in by_run)
        with ThreadPoolExecutor(runs_at_once) as pool:
            while True:
                for requests in itertools.islice(runs, runs_at_once - len(under_way)):
                    under_way[pool.submit(attempts_of, next(requests))] = requests
                if not under_way:
                    break
                for done in wait(under_way, return_when=FIRST_COMPLETED).done:
                    requests, fault = under_way.pop(done), None
                    for this, response, fault in done.result():
                        rows.append(dict(
                            zip(schema.names[1:], (this.run_id, this.logical_date, this.source_name, this.request_seq, this.asset_id,
                                                   this.url, this.attempt, response.requested_at, response.status_code,
                                                   response.body, fault), strict=True), response_id=None))
                        size += len(response.body or "")
                    following = None if fault else next(requests, None)
                    if following:
                        under_way[pool.submit(attempts_of, following)] = requests
                    if size > FLUSH_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def deal_out(requests: DataFrame, max_tasks: int = MAX_TASKS, runs_per_task: int = 1) -> DataFrame:
    """Requests partitioned by run, so that all tasks wait about equally long for their throttles.

    Tasks get ``runs_per_task`` runs, or more where that would take over ``max_tasks`` tasks.  For plans made from a
    catalog: runs, but not their requests, are ordered by one task.
    """
    waits = requests.groupBy("run_id").agg(F.sum(F.coalesce("sleep_seconds", F.lit(1.0))).alias("seconds"))
    tasks = max(1, min(max_tasks, math.ceil(waits.count() / runs_per_task)))
    nth = F.row_number().over(Window.orderBy(F.desc("seconds"), "run_id")) - 1
    there, place = (F.floor(nth / tasks) % 2 == 0), nth % tasks  # there and back, as players are picked
    dealt = waits.select("run_id", F.when(there, place).otherwise(tasks - 1 - place).cast("int").alias("task"))
    return join_small(requests, dealt, "run_id", "inner").repartitionById(tasks, F.col("task")).drop("task")


def fetch(requests: DataFrame, transport: Transport = urllib_transport, attempts: int = 2,
          retry_wait: float = 10.0, timeout: float = 20.0, sleep: Callable[[float], None] = time.sleep,
          runs_at_once: int = RUNS_AT_ONCE) -> DataFrame:
    """Fetch planned requests; one output row per attempt, in the columns of recorded ones.

    ``requests`` needs the fields of :class:`Request` up to ``sleep_seconds`` (the throttle
    before every request; NULL means 1 s), with all rows of a run in one partition.  A request
    fails when no attempt brings status 200 and JSON, or at once when a per-asset response is
    JSON but not an object; ``error`` then tells why, and the run ends.  A task works on
    ``runs_at_once`` runs at a time and holds their requests in memory.
    """
    # The task function travels by value, so executors need no installed copy
    # of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    in_order = requests.sortWithinPartitions("run_id", "request_seq")
    fetched = in_order.mapInArrow(_fetch_partition(transport, attempts, retry_wait, timeout, sleep, runs_at_once), schemas.FETCH_LOG)
    return fetched.withColumn("response_id", F.xxhash64("run_id", "request_seq", "attempt"))


def source_requests(sources: DataFrame) -> DataFrame:
    """The request plan of every usable source, with its throttle."""
    return join_small(request_plan(sources), sources.select("source_name", "sleep_seconds"), "source_name", "left")


def planned_requests(sources: DataFrame, logical_date: dt.date) -> DataFrame:
    """The requests of a new run of every usable source for one logical date."""
    run = F.xxhash64("source_name", F.lit(uuid.uuid4().hex))
    requests = source_requests(sources).withColumn("logical_date", F.lit(logical_date)).withColumn("run_id", run)
    return deal_out(requests, runs_per_task=RUNS_AT_ONCE)
