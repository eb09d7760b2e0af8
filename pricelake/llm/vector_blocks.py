"""Comparing a set of query vectors with all vectors of a table, block by block."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 512

#: Gets the queries' ids and vectors and a block's, ids rising; returns the row of the
#: query, the row of the block and the score of each hit.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components, not null ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, search: Search, k: int, score_type: str,
            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best hits of every row of ``vectors`` for which ``is_query`` holds.

    ``vectors`` has columns ``id`` (long) and ``vector``, no id twice and usable vectors of
    one length.  Rows are dealt to blocks by a hash, queries go to every block, and each
    block answers by ``search``; the best hits of all blocks are ranked.  Returns
    ``query_id``, ``rank``, ``id`` and ``score``, ties to the smaller id.
    """
    counts = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = max(1, ceil(counts[0] / block_rows)), max(1, ceil(counts[1] / BLOCK_QUERIES))
    dealt = F.xxhash64("id")

    def each(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))

    rows = vectors.select(
        "id", "vector", F.pmod(dealt, F.lit(blocks)).alias("block"),
        each(query_blocks).alias("queries"),
    )
    queries = vectors.where(is_query).select(
        "id", "vector", each(blocks).alias("block"), F.pmod(dealt, F.lit(query_blocks)).alias("queries")
    )

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["id"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        order = np.argsort(ids, kind="stable")
        return ids[order], flat.reshape(len(ids), -1)[order].astype(np.float64)

    def answer(asked: pa.Table, block: pa.Table) -> pa.Table:
        if not asked.num_rows or not block.num_rows:
            return schema.empty_table()
        (query_ids, wanted), (ids, held) = matrix(asked), matrix(block)
        query, row, score = search(query_ids, wanted, ids, held)
        return pa.table([query_ids[query], ids[row], score], schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()),
                        ("score", pa.int64() if score_type == "long" else pa.float64())])
    keys = ["block", "queries"]
    hits = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        answer, f"query_id long, id long, score {score_type}"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )


def prepared(table: DataFrame, id_column: str, vector_column: str, condition: Column | None = None) -> DataFrame:
    """``id`` and ``vector`` of the rows that can take part in a search.

    Rows without an id or a usable vector are left out, and so are vectors of another
    length than most.  Of rows with the same id, the smallest vector counts.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    if condition is not None:
        rows = rows.where(condition)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (lengths["length"] if lengths else 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))
