"""Rows dealt out by key, for grouping by keys that hardly repeat.

Grouping first combines rows where they are read, which holds every key of a task's input in
memory; where nearly every row has a key of its own, that saves nothing and grows with the input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 200_000
#: Up to here, Spark writes shuffled rows straight to files; for more partitions it first gathers them in memory.
MAX_PARTITIONS = 200


def dealt_by_key(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """``rows``, about ``count`` of them, with those of a key in one partition, so that grouping by
    ``keys`` holds only a small share of them at a time."""
    return rows.repartition(min(MAX_PARTITIONS, max(1, math.ceil(count / ROWS_PER_TASK))), *keys)
