"""Removing passages that occur more than once in a corpus, to the byte.

Every byte that lies in a string of ``length`` bytes which also starts anywhere else, in
the same text or another, is removed.  The method is a radix sort of all suffixes that
looks no deeper than ``length`` bytes: passes deal the suffixes by one digit after the
other, most significant first, and a suffix left alone leaves the sort.  Suffixes that are
still together after the last digit are exactly the repeated strings.  Their order isn't
needed, only who stays together, so a pass groups by a digit's hash.

Digits are chosen so that almost all suffixes leave without being shuffled one by one:

1. *The anchor.*  Of all substrings of ``gram`` bytes within a suffix's ``length`` bytes,
   the one with the smallest hash.  Equal strings have equal anchors, and neighbouring
   suffixes mostly share one, so a whole run of them travels as one row.
2. *The run*: all bytes that a run's suffixes cover.  If the same run occurs elsewhere,
   all its suffixes are repeated.
3. *The string itself*, only for suffixes whose anchor occurs in different runs; that is
   where a repeated passage begins or ends.

Copies of a text are set aside first: they are repeated as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.session import materialize, materialize_by_key

LENGTH = 200
GRAM = 100
_SLICE = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * _MIX
    return hashes ^ hashes >> np.uint64(29)


class Roller:
    """Hashes of all substrings of a byte array, from prefix sums modulo 2**64."""

    def __init__(self, size: int):
        rng = np.random.default_rng(20)
        self.values = rng.integers(0, 1 << 64, 256, np.uint64)
        base = int(rng.integers(0, 1 << 62)) * 8 + 5
        self.up, self.down = self._powers(base, size), self._powers(pow(base, -1, 1 << 64), size)

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        factors = np.full(size + 1, base % (1 << 64), np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    def sums(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def hashes(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Of the substrings of ``length`` bytes at every place."""
        if len(sums) <= length:
            return np.zeros(0, np.uint64)
        return (sums[length:] - sums[:-length]) * self.down[: len(sums) - length]


def runs(sums: np.ndarray, roller: Roller, ends: np.ndarray, length: int, gram: int):
    """Runs of neighbouring suffixes with one anchor: first places, sizes, and both digits.

    ``ends`` has the end of each byte's text; no suffix reaches into the next one.
    """
    grams = mix(roller.hashes(sums, gram))
    span = length - gram + 1
    least = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)  # ties to the first place
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: -(span - width)], least[span - width :])
    anchors = (least & _PLACE).astype(np.int64)
    fits = np.arange(len(anchors)) + length <= ends[: len(anchors)]
    begins = fits.copy()
    begins[1:] &= (anchors[1:] != anchors[:-1]) | ~fits[:-1]
    stops = fits.copy()
    stops[:-1] &= (anchors[1:] != anchors[:-1]) | ~fits[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    covered = (sums[last + length] - sums[first]) * roller.down[first]
    return first, last - first + 1, grams[anchors[first]], mix(covered + (last - first).astype(np.uint64))


def slices(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts (number, offset, bytes) in lists of about a megabyte; parts of a long one overlap."""
    part, size = [], 0
    for number, text in enumerate(texts):
        for begin in range(0, max(1, len(text) - length + 1), _SLICE):
            piece = text[begin : begin + _SLICE + length - 1]
            if part and size + len(piece) > _SLICE:
                yield part
                part, size = [], 0
            part.append((number, begin, piece))
            size += len(piece)
    if part:
        yield part


def merged(ranges: np.ndarray) -> np.ndarray:
    """Byte ranges (begin, end) in order, with those that touch or overlap made one."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    ends = np.maximum.accumulate(ranges[:, 1])
    new = np.append(True, ranges[1:, 0] > ends[:-1])
    return np.stack([ranges[new, 0], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ranges) - 1)]], axis=1)


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: what is removed and a digest of what stays.

    Columns: the id, ``n_bytes``, ``removed`` (array of ``begin`` and ``end``, byte places of
    the maximal removed ranges) and ``kept_sha256``.  A null text counts as empty; texts
    shorter than ``length`` keep everything.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size"), "text"
    )
    key = ["hash", "size"]
    texts = materialize_by_key(
        keyed.groupBy(*key).agg(F.count("*").alias("copies"), F.any_value("text").alias("text")), key, "distinct-texts"
    )

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = Roller(_SLICE + 2 * length)
        for batch in batches:
            column = [t.as_py().encode() for t in batch.column("text")]
            for part in slices(column, length):
                sizes = np.array([len(piece) for *_, piece in part])
                if sizes.sum() < length:
                    continue
                sums = roller.sums(np.frombuffer(b"".join(piece for *_, piece in part), np.uint8))
                ends = np.cumsum(sizes)
                first, size, anchor, run = runs(sums, roller, np.repeat(ends, sizes), length, gram)
                of = np.searchsorted(ends, first, "right")
                number, offset = (np.array([p[k] for p in part])[of] for k in (0, 1))
                rows = pa.array(number)
                yield pa.record_batch(
                    [batch.column("hash").take(rows), batch.column("size").take(rows),
                     pa.array((first - (ends - sizes)[of] + offset).astype(np.int32)), pa.array(size.astype(np.int32)),
                     anchor.view(np.int64), run.view(np.int64)],
                    ["hash", "size", "first", "n", "anchor", "run"],
                )

    # Runs and strings are found twice rather than stored: that is cheaper than their space.
    found = (
        texts.select(*key, "text").where(F.col("size") >= length)
        .mapInArrow(find_runs, "hash long, size int, first int, n int, anchor long, run long")
    )
    place = F.xxhash64("hash", "size", "first")
    alike = found.groupBy("anchor", "run").agg(F.count("*").alias("times"), F.min(place).alias("chosen"))
    together = alike.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("times").alias("all")).where("all > 1")
    digits = materialize(
        alike.join(together, "anchor").select("anchor", "run", "times", "chosen", "kinds"), "repeated-anchors"
    )
    # One run of each kind goes on to the last digit, where an anchor has several kinds.
    marks = (
        found.join(digits, ["anchor", "run"])
        .select(*key, F.struct(
            "first", "n", (F.col("times") > 1).alias("repeated"),
            ((F.col("kinds") > 1) & (place == F.col("chosen"))).alias("open"), "anchor",
        ).alias("mark"))
        .where("mark.repeated or mark.open")
    )
    marks = materialize(marks, "marks")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = Roller(_SLICE + 2 * length)
        for batch in batches:
            for row, (text, open_runs) in enumerate(zip(batch.column("text"), batch.column("marks"), strict=True)):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                first, n, anchor = (np.array([m[k] for m in open_runs.as_py()], np.int64) for k in ("first", "n", "anchor"))
                for begin in range(0, len(data) - length + 1, _SLICE):
                    inside = (first >= begin) & (first < begin + _SLICE)
                    if not inside.any():
                        continue
                    hashes = roller.hashes(roller.sums(data[begin : begin + _SLICE + length - 1]), length)
                    sizes = n[inside]
                    at = np.repeat(first[inside] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    rows = pa.array(np.full(len(at), row))
                    yield pa.record_batch(
                        [batch.column("hash").take(rows), batch.column("size").take(rows), pa.array(at.astype(np.int32)),
                         np.repeat(anchor[inside], sizes), hashes[at - begin].view(np.int64)],
                        ["hash", "size", "at", "anchor", "string"],
                    )

    opened = marks.where("mark.open").groupBy(*key).agg(F.collect_list("mark").alias("marks"))
    last = (
        texts.join(opened.hint("shuffle_hash"), key).select(*key, "text", "marks")
        .mapInArrow(strings, "hash long, size int, at int, anchor long, string long")
    )
    digit = ["anchor", "string"]
    repeated = materialize(
        last.groupBy(*digit).agg(F.count("*").alias("times")).where("times > 1").drop("times"), "repeated-strings"
    )
    shared = last.join(repeated, digit, "left_semi")
    covered = (
        marks.where("mark.repeated").select(*key, F.struct("mark.first", "mark.n").alias("range"))
        .union(shared.select(*key, F.struct(F.col("at").alias("first"), F.lit(1).alias("n"))))
        .groupBy(*key).agg(F.collect_list("range").alias("ranges"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for text, copies, ranges in zip(*(batch.column(c) for c in ("text", "copies", "ranges")), strict=True):
                data = text.as_py().encode()
                if copies.as_py() > 1 and len(data) >= length:
                    spans = [(0, len(data))]
                elif ranges.is_valid:
                    starts = ranges.values.field("first").to_numpy().astype(np.int64)
                    sizes = ranges.values.field("n").to_numpy().astype(np.int64)
                    spans = merged(np.stack([starts, starts + sizes - 1 + length], axis=1)).tolist()
                else:
                    spans = []
                digest, at = hashlib.sha256(), 0
                for begin, end in [*spans, (len(data), len(data))]:
                    digest.update(data[at:begin])
                    at = end
                removed.append([{"begin": begin, "end": end} for begin, end in spans])
                digests.append(digest.hexdigest())
            spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch(
                [batch.column("hash"), batch.column("size"), pa.array(removed, spans_type), pa.array(digests)],
                ["hash", "size", "removed", "kept_sha256"],
            )

    results = (
        texts.join(covered.hint("shuffle_hash"), key, "left").select(*key, "text", "copies", "ranges")
        .mapInArrow(cut, "hash long, size int, removed array<struct<begin:long,end:long>>, kept_sha256 string")
    )
    return keyed.select("id", *key).join(results, key).select(
        F.col("id").alias(id_column), F.col("size").cast("long").alias("n_bytes"), "removed", "kept_sha256"
    )
