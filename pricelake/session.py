"""Session settings the pipeline relies on and the shared scratch location."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Providers occasionally send objects with a repeated key; like a standard
# JSON decoder, the pipeline keeps the last occurrence instead of failing.
_REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the JSON handling depends on."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it, so that
    they survive the loss of an executor.  When a local session has none, a
    fresh folder is created and registered; on a cluster that is an error,
    since each machine would write to its own disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="pricelake-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, a query's shuffle files go as soon as it has ended.

    For writes whose result is read from the written files afterwards: the
    shuffles behind them would otherwise fill local disks until the driver
    collects garbage.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint root and read it
    back: later branches reuse the rows instead of recomputing them, and the
    lineage is cut, so a lost executor never re-runs the upstream work."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with short_lived_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_by_key(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """As :func:`materialize`, in buckets by ``keys``: joins and groups by all of
    them read the rows where they are instead of shuffling them again."""
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}".replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with short_lived_shuffles(spark):
        df.write.bucketBy(buckets, *keys).option("path", scratch_path(spark, name)).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalog's entry; the files stay
    return rows
