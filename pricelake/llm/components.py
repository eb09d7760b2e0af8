"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.session import materialize


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) with ``least``, the smallest of ``a`` and all its neighbours."""
    least = pairs.groupBy("a").agg(F.min("b").alias("other"))
    return pairs.join(least, "a").select("a", "b", F.least("a", "other").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) of every node in ``edges``.

    ``edges`` has two long columns, ``a`` and ``b``.  Each round links every node's larger
    neighbours, then its smaller ones, to the smallest node it knows, until only stars are
    left; rounds grow with the logarithm of the component size, squared at worst.  Each
    round is written to the shared checkpoint folder, so a lost executor repeats one round.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        pairs = materialize(pairs, "components")
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
        both = pairs.union(pairs.select("b", "a"))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_least(large)
        pairs = (
            small.select("b", "least").union(small.select("a", "least")).toDF("a", "b").where("a <> b").distinct()
        )
    roots = pairs.select("b").distinct()
    return pairs.union(roots.select("b", "b")).toDF("node", "root")
