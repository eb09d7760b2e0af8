"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of all word
shingles, so similar texts differ in few bits.  Texts link when their fingerprints differ
in at most ``max_bits`` bits, and linked texts form a component.

Equal fingerprints are merged first, so copies cost nothing further.  For the others:

- A fingerprint is cut into ``max_bits + 2`` blocks.  Two that link agree in at least two
  blocks, so each fingerprint is dealt to one group for every pair of blocks.
- Every fingerprint gets a row of Hamming distances to fixed reference fingerprints
  (pivots).  By the triangle inequality, a pair links only if none of these coordinates
  differ by more than ``max_bits``: all other pairs of a group are discarded.
- Survivors are verified bit by bit.

Distances to pivots gather around 32, so by themselves they can't say where to look;
that is why blocks propose the pairs.  Groups above ``group_rows`` are cut into parts,
and each pair of parts is compared in a task of its own, so no group is held in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.components import connected_components
from pricelake.session import materialize

BITS = 64
PIVOTS = 24
GROUP_ROWS = 4096
_SLICE = 65_536


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """The SimHash of each text as a long that holds its 64 bits.

    Words are separated by ASCII white space, with A-Z in lower case.  Shingles are hashed
    with XXH64 (seed 42), repeats included.  A text with fewer words is one shingle; a null
    text or one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        digest = partial(xxhash.xxh64_intdigest, seed=42)
        for texts in batches:
            yield pa.array((simhash(t.as_py() or "", shingle_words, digest) for t in texts), pa.int64())

    return prints(text)


def simhash(text: str, shingle_words: int, digest) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(digest, shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for begin in range(0, len(hashes), _SLICE):
        octets = hashes[begin : begin + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _block_pairs(max_bits: int) -> list[int]:
    """Masks of every two of the ``max_bits + 2`` blocks, as signed 64-bit numbers."""
    blocks = max_bits + 2
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [x - (1 << BITS) if (x := a | b) >> (BITS - 1) else x for a, b in combinations(masks, 2)]


def close_pairs(prints: DataFrame, max_bits: int = 3, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct longs in column ``print`` within ``max_bits`` bits."""
    keyed = prints.select(
        "print",
        F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(mask)) for mask in _block_pairs(max_bits)))).alias(
            "blocks", "bits"
        ),
    )
    parts = (
        keyed.groupBy("blocks", "bits").agg(F.count("*").alias("n")).where("n > 1")
        .select("blocks", "bits", F.ceil(F.col("n") / group_rows).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    groups = (
        keyed.join(parts, ["blocks", "bits"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("blocks", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    )
    keys = ["blocks", "bits", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        pivots = rng.integers(0, 1 << 64, PIVOTS, np.uint64)
        kept: np.ndarray | None = None

        def pairs(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            values = rows[:, -1].copy().view(np.uint64)
            table = np.stack([np.bitwise_count(values ^ pivot) for pivot in pivots], axis=1).astype(np.int8)
            ends = np.append(np.flatnonzero((rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)) + 1, len(rows))
            end = np.repeat(ends, np.diff(ends, prepend=0))
            first, step = np.arange(len(rows)), 1
            while len(first := first[first + step < end[first]]):
                near = first[np.abs(table[first] - table[first + step]).max(axis=1) <= max_bits]
                near = near[np.bitwise_count(values[near] ^ values[near + step]) <= max_bits]
                if len(near):
                    yield pa.record_batch([values[near].view(np.int64), values[near + step].view(np.int64)], ["a", "b"])
                step += 1

        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch], axis=1)
            rows = rows if kept is None else np.concatenate([kept, rows])
            last = np.flatnonzero((rows[:, :-1] != rows[-1, :-1]).any(axis=1))  # its group may go on
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield from pairs(rows[:cut])
            kept = rows[cut:]
        if kept is not None and len(kept):
            yield from pairs(kept)

    return groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def _components(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` (fingerprints in column ``print``) with the ``root`` of each one's component."""
    linked = connected_components(close_pairs(distinct, max_bits))
    return distinct.join(linked, distinct["print"] == linked["node"], "left").select(
        *(distinct[name] for name in distinct.columns), F.coalesce("root", "print").alias("root")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``print``, ``root`` and ``component_id``.

    ``component_id`` is the smallest id in the text's component, ``root`` the component's
    smallest fingerprint.  Texts without words link to one another.  Rows may repeat.
    """
    prints = materialize(
        docs.select(F.col(id_column).alias("id"), fingerprint(text_column, shingle_words).alias("print")), "simhash"
    )
    rooted = _components(prints.groupBy("print").agg(F.min("id").alias("first")), max_bits)
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.select("print", "root").join(components, "root")
    return prints.join(named, "print").select(F.col("id").alias(id_column), "print", "root", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each component: one with the smallest id (or no id at all).

    Rows are known by two hashes of their id and text, so texts are read but not stored
    again; the columns of ``docs`` may have any names.
    """
    id_, text = F.col(id_column), F.col(text_column)
    key = F.struct(F.xxhash64(id_, text).alias("one"), F.xxhash64(F.lit(1), text, id_).alias("two"))
    prints = materialize(
        docs.select(F.struct(id_.isNull().alias("no_id"), id_.alias("id"), key.alias("key")).alias("row"),
                    fingerprint(text_column, shingle_words).alias("print")),
        "simhash",
    )
    rooted = _components(prints.groupBy("print").agg(F.min("row").alias("first")), max_bits)
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.key.one", "first.key.two")
    rows = docs.select(F.struct(*docs.columns).alias("row"), key["one"].alias("one"), key["two"].alias("two"))
    # Rows that repeat another's id and text are the same document.
    chosen = rows.join(materialize(kept, "simhash-kept"), ["one", "two"], "left_semi").dropDuplicates(["one", "two"])
    return chosen.select("row.*")
