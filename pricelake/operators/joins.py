"""Joins against small dimension tables, broadcast only when provably small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this many rows are broadcast.  The catalog-derived
# sides joined here hold a few short columns per source, so this bound keeps
# a broadcast well under typical executor memory.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is measured (one cheap job on a dimension table).  A
    larger side is left to the planner, which shuffles both sides and, with
    adaptive execution, splits skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return big.join(small_side(small, max_rows), on, how)
