"""Exact top-k search by a bit-sliced index.

Vector components become whole numbers, and bit b of component d over all rows of a block
is one bitmap, a *slice*.  A query's score, the inner product of whole numbers, is a sum
of such slices at shifted places, so it is added up for all rows at once with bitmap
arithmetic: three bitmaps of the same place become one of that place and a carry.

The sum's own slices then select the best rows from the most significant downward.  As
soon as the rows ahead and those still tied are few enough the search ends; rows tied to
the last slice have equal scores, and the smaller id wins.  No row's score is ever
estimated, so results are exact.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.vector_blocks import nearest, prepared
from pricelake.session import materialize

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def bitmap(rows: np.ndarray) -> np.ndarray:
    """Booleans along the last axis as 64-bit words; places beyond the end are 0."""
    octets = np.packbits(rows, axis=-1, bitorder="little")
    missing = -octets.shape[-1] % 8
    padded = np.pad(octets, [(0, 0)] * (rows.ndim - 1) + [(0, missing)])
    return np.ascontiguousarray(padded).view(np.uint64)


def members(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))


def add_up(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """The slices, lowest first, of a sum of bitmaps given by the place of their bit."""
    total, place = [], 0
    while place <= max(columns):
        stack = np.concatenate(columns.pop(place)) if place in columns else None
        while stack is not None and len(stack) > 1:
            if len(stack) == 2:
                carry, stack = stack[:1] & stack[1:], stack[:1] ^ stack[1:]
            else:
                whole = len(stack) // 3
                a, b, c = stack[:whole], stack[whole : 2 * whole], stack[2 * whole : 3 * whole]
                half = a ^ b
                carry = a & b | half & c
                stack = np.concatenate([half ^ c, stack[3 * whole :]])
            columns[place + 1].append(carry)
        total.append(stack)
        place += 1
        if not columns:
            break
    return total


def select_top(slices: list[np.ndarray], candidates: np.ndarray, k: int) -> np.ndarray:
    """Rows (places in the bitmaps) with the ``k`` highest sums; ties to the first rows."""
    ahead, tied = np.zeros_like(candidates), candidates
    for words in reversed(slices):
        if words is None:
            continue
        with_bit = tied & words[0]
        count = int(np.bitwise_count(ahead | with_bit).sum())
        if count > k:
            tied = with_bit
        else:
            ahead, tied = ahead | with_bit, tied & ~words[0]
            if count == k:
                return members(ahead)
    sure = members(ahead)
    return np.concatenate([sure, members(tied)[: k - len(sure)]])


def top_scores(table: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
               id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest scores for each row where ``is_query`` holds, itself excluded.

    ``is_query`` is a condition on ``id``.  Each component x counts as floor(``scale`` * x),
    and the score is the inner product of these whole numbers.  Vectors that are null or
    hold null or non-finite components take no part.  Returns ``query_id``, ``rank`` (from 1),
    the id column and ``score``; ties go to the smaller id.
    """
    vectors = materialize(prepared(table, id_column, vector_column), "vectors")

    def search(query_ids, queries, ids, rows):
        weights = np.floor(queries * scale).astype(np.int64)
        values = np.floor(rows * scale).astype(np.int64)
        shifted = values - values.min(axis=0)
        bits = max(1, int(shifted.max()).bit_length())
        slices = np.stack([bitmap((shifted.T >> bit & 1).astype(bool)) for bit in range(bits)], axis=1)
        everyone = bitmap(np.ones(len(ids), bool))
        found = []
        for query, weight in enumerate(weights):
            # A negative weight adds the complement instead, which changes all sums alike.
            own = slices ^ np.where(weight < 0, _ALL, np.uint64(0))[:, None, None]
            columns = defaultdict(list)
            for bit in range(int(np.abs(weight).max()).bit_length()):
                used = own[(np.abs(weight) >> bit & 1).astype(bool)]
                for place in range(bits if len(used) else 0):
                    columns[bit + place].append(used[:, place])
            candidates = everyone & ~bitmap(ids == query_ids[query])
            row = select_top(add_up(columns) if columns else [], candidates, k)
            found.append((np.full(len(row), query), row, values[row] @ weight))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    return nearest(vectors, is_query, search, k, "long").withColumnRenamed("id", id_column)
