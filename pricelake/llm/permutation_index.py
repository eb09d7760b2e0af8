"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots, nearest
first: close vectors see them in nearly the same order.  Every block of the table keeps
an inverted file, which lists under each pivot the vectors that have it among their
nearest.  A query reads the lists of its own nearest pivots, ranks what it finds there by
the footrule distance (the sum of differences in pivot ranks), and computes the exact
inner product for the best ``rerank`` share.

Pivots are a bounded sample; everything else covers all rows.  More lists, a longer
prefix or a larger share raise recall and cost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.vector_blocks import nearest, prepared
from pricelake.session import materialize

PIVOTS = 128


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The rank of every pivot by its nearness to each vector, 0 for the nearest."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(order.shape, np.int16)
    np.put_along_axis(ranks, order, np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
    return ranks


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding", pivots: int = PIVOTS, lists: int = 8,
                       prefix: int = 16, rerank: float = 0.1) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``is_query`` holds, itself excluded.

    ``is_query`` is a condition on ``id``.  Nearness is the inner product in double
    precision.  Vectors that are null, zero or hold null or non-finite components take no
    part.  Returns ``query_id``, ``rank`` (from 1), the id column and ``score``; ties go to
    the smaller id.  An empty table gives no rows.
    """
    vectors = materialize(
        prepared(table, id_column, vector_column, F.exists("vector", lambda x: x != 0)), "vectors"
    )
    drawn = vectors.orderBy(F.xxhash64("id")).limit(4 * pivots).select("vector").collect()
    chosen = list(dict.fromkeys(tuple(row["vector"]) for row in drawn))[:pivots]
    reference = np.array(chosen, np.float64)

    def search(query_ids, queries, ids, rows):
        asked, held = pivot_ranks(queries, reference), pivot_ranks(rows, reference)
        listed = held < prefix  # column p is the inverted file's list of pivot p
        number = np.arange(len(ids))
        found = []
        for query, own in enumerate(asked):
            reached = np.flatnonzero(listed[:, own < lists].any(axis=1) & (ids != query_ids[query]))
            footrule = np.abs(held[reached] - own).sum(axis=1, dtype=np.int64)
            wanted = max(30 * k, int(rerank * len(ids)))
            if len(reached) > wanted:
                by_distance = footrule * len(ids) + number[: len(reached)]  # ties to the smaller id
                reached = np.sort(reached[np.argpartition(by_distance, wanted)[:wanted]])
            score = (rows[reached] * queries[query]).sum(axis=1)
            best = np.argsort(-score, kind="stable")[:k]
            found.append((np.full(len(best), query), reached[best], score[best]))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    hits = nearest(vectors, is_query, search, k, "double")
    return hits.withColumnRenamed("id", id_column)
