"""Keyed merges of a batch into the rows of a table, each with one row per key.

Only keys are gathered to look rows up; the rows themselves, which may carry whole payloads,
pass by without being sorted.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_by_key(existing: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Batch rows replace existing rows with the same key; others are kept."""
    kept = existing.join(batch.select(*key).hint("shuffle_hash"), key, "left_anti")
    return kept.unionByName(batch.select(*existing.columns))


def keep_latest(existing: DataFrame, batch: DataFrame, key: list[str], order: str) -> DataFrame:
    """Per key, the row with the greatest ``order`` among existing and batch; the existing one when equal.

    An older version arriving late never replaces a newer stored one, and
    replaying a batch changes nothing.
    """
    def without(rows: DataFrame, others: DataFrame, beaten) -> DataFrame:
        marks = others.select(*(F.col(name).alias(f"other_{name}") for name in (*key, order))).hint("shuffle_hash")
        same = reduce(and_, (F.col(name) == F.col(f"other_{name}") for name in key))
        return rows.join(marks, same & beaten(F.col(order), F.col(f"other_{order}")), "left_anti")

    kept = without(existing, batch, lambda own, other: own < other)
    return kept.unionByName(without(batch, existing, lambda own, other: own <= other).select(*existing.columns))


__all__ = ["keep_latest", "replace_by_key"]
