"""Partitioned Parquet tables with keyed upserts.

Parquet has no MERGE, so an upsert reads only the partitions the batch
touches, merges the batch into them by key and rewrites exactly those
partitions with dynamic partition overwrite.  The batch is first written to
a staging folder beside the table, which cuts its lineage (a lost
executor never re-runs the upstream job) and lets the constraint check,
the list of touched partitions and the merge all read the same
materialised rows.

Overwriting a partition deletes it before the new one takes its place, so a job
that stops in between would lose its rows.  Partitions that the table has
written before are therefore written to a pending folder first; whoever opens
the table next puts them in place if the job didn't.

Writes go partition by partition; they are not atomic across partitions.
One writer per table is assumed, as with a daily scheduled job.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from pricelake import schemas
from pricelake.functions.dates import metric_day, on_days
from pricelake.operators.contracts import check_batch
from pricelake.operators.merge import keep_latest, replace_by_key
from pricelake.session import materialize, prepare


class Table:
    """A Parquet table at ``path`` partitioned by a date column.

    ``partition_of`` derives the partition column from the row (for silver,
    the fetch date of ``source_timestamp``); ``contract`` names the
    constraints checked before each write.

    A table can be layered on a read-only ``base`` (stored history, or a
    table derived from the landing log): a partition the table has written
    replaces the base's rows for that partition, other partitions are read
    from the base.  Upserts therefore never copy the base; they rewrite only
    the partitions they touch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[str],
                 partition_col: str, partition_of: Callable[[], Column] | None = None,
                 contract: str | None = None, rows_per_file: int = 1_000_000,
                 range_col: str | None = None):
        self.spark = prepare(spark)
        self.path = path
        self.schema = schema
        self.key = key
        self.partition_col = partition_col
        self.partition_of = partition_of
        self.contract = contract
        self.rows_per_file = rows_per_file
        self.range_col = range_col
        self.base: DataFrame | None = None
        self.last_batch: DataFrame | None = None
        self._finish_pending()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def on_base(self, base: DataFrame) -> "Table":
        """Read partitions not yet written by this table from ``base``."""
        self.base = base.select(*self.columns)
        return self

    @property
    def _name_col(self) -> str:
        return next(name for name in self.key if name != self.partition_col)

    def _stored_schema(self) -> StructType:
        if self.partition_col in self.columns:
            return self.schema
        return StructType(self.schema.fields + [StructField(self.partition_col, DateType())])

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self.partition_of is None:
            return df.select(*self.columns)
        return df.select(*self.columns, self.partition_of().alias(self.partition_col))

    def _own(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self._stored_schema()).parquet(self.path)
        except AnalysisException:
            return None

    def written_partitions(self) -> list:
        """Partition values this table has written: one row per day reaches the driver."""
        own = self._own()
        if own is None:
            return []
        return sorted(r[0] for r in own.select(self.partition_col).distinct().collect() if r[0])

    def _base_rows(self, partitions: list | None, exclude: list) -> DataFrame | None:
        """Base rows with the partition column, for ``partitions`` (all when
        None) minus ``exclude``; the filter is written so it reaches the scan."""
        if self.base is None:
            return None
        rows = self.base
        if partitions is not None:
            wanted = sorted(set(partitions) - set(exclude))
            if not wanted:
                return None
            rows = rows.where(self._partition_filter(wanted))
        rows = self._with_partition(rows)
        if partitions is None and exclude:
            rows = rows.where(~F.col(self.partition_col).isin(list(exclude)))
        return rows

    def _partition_filter(self, days: list) -> Column:
        if self.range_col is None:
            return F.col(self.partition_col).isin(list(days))
        cond = F.lit(False)
        for first, last in _runs(days):
            cond = cond | on_days(F.col(self.range_col), first, last)
        return cond

    def exists(self) -> bool:
        return self.base is not None or self._own() is not None

    def read_stored(self, partitions: list | None = None) -> DataFrame:
        """Stored rows with the partition column (all, or some partitions,
        pruned at the scan); empty when the table is missing."""
        own = self._own()
        written = self.written_partitions() if (own is not None and self.base is not None) else []
        parts = []
        if own is not None:
            own = own.where(F.col(self._name_col).isNotNull())  # see _drop_keys
            parts.append(own if partitions is None else own.where(F.col(self.partition_col).isin(list(partitions))))
        base = self._base_rows(partitions, written)
        if base is not None:
            parts.append(base)
        if not parts:
            return self.spark.createDataFrame([], self._stored_schema())
        out = parts[0]
        for extra in parts[1:]:
            out = out.unionByName(extra)
        return out

    def read(self, partitions: list | None = None) -> DataFrame:
        """Stored rows in the table's columns, optionally only some partitions."""
        return self.read_stored(partitions).select(*self.columns)

    def _write(self, df: DataFrame, replaces: bool) -> None:
        """Rewrite the partitions present in ``df``.

        Rows are dealt by partition, and adaptive execution splits what is
        larger than its advisory size: a large stored day is written by
        several tasks however small the batch, small days by one.  With
        ``replaces``, some of the partitions are the table's own, and go
        through the pending folder.
        """
        dealt = df.hint("rebalance", F.col(self.partition_col))
        if not replaces:
            self._overwrite(dealt)
            return
        pending = f"{self._pending}/{time.time_ns():020d}-{uuid.uuid4().hex}"
        dealt.write.option("maxRecordsPerFile", self.rows_per_file).partitionBy(self.partition_col).parquet(pending)
        self._overwrite(self.spark.read.schema(self._stored_schema()).parquet(pending))
        files, path = self._files(pending)
        files.delete(path, True)

    def _overwrite(self, df: DataFrame) -> None:
        (
            df.write.mode("overwrite")
            .option("maxRecordsPerFile", self.rows_per_file)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_col)
            .parquet(self.path)
        )

    @property
    def _pending(self) -> str:
        return f"{self.path}__pending"

    def _files(self, path: str):
        """The file system that holds ``path``, and the path as it takes it."""
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm_path

    def _finish_pending(self) -> None:
        """Put partitions in place that a stopped job had written completely, oldest first.

        Their folders stay, marked as applied.
        """
        files, root = self._files(self._pending)
        if not files.exists(root):
            return
        for folder in sorted(status.getPath().toString() for status in files.listStatus(root)):
            complete, applied = (self._files(f"{folder}/{name}")[1] for name in ("_SUCCESS", "_APPLIED"))
            if files.exists(complete) and not files.exists(applied):
                self._overwrite(self.spark.read.schema(self._stored_schema()).parquet(folder))
                files.create(applied).close()

    def stage(self, batch: DataFrame) -> DataFrame:
        """Write ``batch`` (with its partition column) to a new staging folder
        beside the table and read it back."""
        path = f"{self.path}__staging/{uuid.uuid4().hex}"
        self._with_partition(batch).write.parquet(path)
        return self.spark.read.schema(self._stored_schema()).parquet(path)

    def upsert(self, batch: DataFrame, how: str = "replace", order: str | None = None,
               staged: bool = False, without: DataFrame | None = None) -> list:
        """Merge ``batch`` by key and rewrite the touched partitions.

        how='replace': a batch row replaces the stored row of its key.
        how='latest': per key the row with the greatest ``order`` wins.
        Rows of other keys are kept, except those with the keys of ``without``,
        which are removed in the same write.  An empty batch alone writes nothing.  A batch breaking the table's constraints raises
        ContractViolation before anything is written.  Returns the touched
        partition values.  ``staged=True`` says the batch is already a
        written table (read straight from files), so it is not staged again.
        """
        staged = self._with_partition(batch) if staged else self.stage(batch)
        self.last_batch = staged.select(*self.columns)
        sizes = check_batch(staged, self.contract, self.key, self.partition_col)
        removed, emptying = None, []
        if without is not None:
            removed = materialize(self._with_partition(without).select(*{*self.key, self.partition_col}), "removed-keys")
            emptying = [row[0] for row in removed.select(self.partition_col).distinct().collect()]
        touched = sorted({*sizes, *emptying})
        if not touched:
            return []
        stored = self.read_stored(touched)
        if how == "replace":
            merged = replace_by_key(stored, staged, self.key)
        elif how == "latest":
            merged = keep_latest(stored, staged, self.key, order or "extracted_at")
        else:
            raise ValueError(f"unknown merge {how!r}")
        if emptying:
            merged = self._drop_keys(merged, removed, emptying)
        folders = (self._files(f"{self.path}/{self.partition_col}={day}") for day in touched)
        self._write(merged, replaces=any(files.exists(folder) for files, folder in folders))
        return touched

    def delete(self, rows: DataFrame) -> list:
        """Remove the stored rows that have the keys of ``rows``; returns the touched partition values."""
        return self.upsert(self.spark.createDataFrame([], self.schema), without=rows)

    def _drop_keys(self, merged: DataFrame, keys: DataFrame, days: list) -> DataFrame:
        """``merged`` less the rows with ``keys``.

        A partition left without rows gets one of nulls, which readers skip: it tells that the
        base's rows no longer count.
        """
        kept = merged.join(keys.select(*self.key).hint("shuffle_hash"), self.key, "left_anti")
        touched = self.spark.createDataFrame([(day,) for day in days], f"{self.partition_col} date")
        emptied = touched.join(kept.select(self.partition_col).distinct(), self.partition_col, "left_anti")
        return kept.unionByName(emptied, allowMissingColumns=True)

    def create_from(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` when it does not exist yet."""
        if not self.exists():
            self.upsert(rows)


def _runs(days: list) -> list:
    """Contiguous runs of sorted dates as (first, last) pairs."""
    runs = []
    for d in sorted(days):
        if runs and (d - runs[-1][1]).days == 1:
            runs[-1][1] = d
        else:
            runs.append([d, d])
    return [(a, b) for a, b in runs]


class Warehouse:
    """The bronze, silver, gold and quarantine tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, rows_per_file: int = 1_000_000):
        self.spark = prepare(spark)
        self.root = root
        n = rows_per_file
        self.bronze = Table(spark, os.path.join(root, "bronze"), schemas.BRONZE, schemas.BRONZE_KEY,
                            "logical_date", rows_per_file=n)
        self.silver = Table(spark, os.path.join(root, "silver"), schemas.SILVER, schemas.SILVER_KEY,
                            "source_date", lambda: metric_day(F.col("source_timestamp")),
                            contract="silver", rows_per_file=n, range_col="source_timestamp")
        self.gold = Table(spark, os.path.join(root, "gold"), schemas.GOLD, schemas.GOLD_KEY,
                          "metric_date", contract="gold", rows_per_file=n)
        self.quarantine = Table(spark, os.path.join(root, "quarantine"), schemas.QUARANTINE,
                                schemas.VERSION_KEY, "logical_date", rows_per_file=n)

    def silver_days(self, first, last) -> DataFrame:
        """Stored quotes fetched on days first..last, read from those partitions."""
        return self.silver.read([first + dt.timedelta(days=i) for i in range((last - first).days + 1)])
