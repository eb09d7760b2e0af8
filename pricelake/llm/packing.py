"""Packing documents into fixed-length training sequences with little padding.

Every document becomes token ids and an end id, cut into whole windows and one
shorter remainder.  Whole windows are sequences of their own; remainders are
packed by *minimum bin slack*: again and again, a subset-sum search over the
remaining lengths finds the set that fills a window closest to its capacity.

The search needs only how many remainders of each length there are: fewer numbers
than a window has tokens, however large the corpus.  A set that was found is used
as often as its lengths allow, so the plan stays short as well.  It then deals
the remainders to sequences by their rank among those of the same length, and
ranks are counted in slices, so a length that a third of all documents share is
spread over all tasks.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Collection, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm.byte_bpe import Encoder
from pricelake.session import materialize

POWERS_OF_TWO = tuple(1 << k for k in range(31))
BATCH_BYTES = 4 << 20  # of ids that a task holds before it passes them on


class TokenizerFile:
    """Encodes texts as the tokenizers library does with the JSON file ``config``.

    For the common byte-level BPE files, whose ids rise in the order of their
    merges, the tiktoken library finds the same ids about three times as fast.
    Texts that hold the string of a special token, and all other files, go
    through the tokenizers library itself.  Both take much memory, so each is made
    where it is first needed: in a task, and the latter seldom.
    """

    def __init__(self, config: str):
        settings = json.loads(config)
        self.config = config
        self.special = [token["content"] for token in settings.get("added_tokens", [])]
        self.ranks = self._ranks(settings)

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.config)

    @cached_property
    def fast(self) -> Encoder:
        return Encoder(self.ranks)

    @staticmethod
    def _ranks(settings: dict) -> dict[bytes, int] | None:
        model, split = settings["model"], settings.get("pre_tokenizer") or {}
        plain = (
            model.get("type") == "BPE" and not settings.get("normalizer") and not model.get("dropout")
            and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
            and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
            and split.get("use_regex", True)
        )
        if not plain:
            return None
        vocabulary = model["vocab"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        order = [vocabulary[left + right] for left, right in pairs]
        if order != sorted(order):
            return None
        # Byte-level files write printable bytes as themselves, others as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {token["content"] for token in settings.get("added_tokens", [])}
        return {
            bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items() if token not in special
        }

    def encode(self, text: str) -> np.ndarray:
        if self.ranks and not any(token in text for token in self.special):
            return self.fast.encode(text)
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")


class Fill(NamedTuple):
    """``repeats`` sequences that each hold ``counts[length]`` pieces of every length."""

    counts: dict[int, int]
    repeats: int


def best_fill(available: dict[int, int], window: int, unpadded: Collection[int]) -> dict[int, int]:
    """How many pieces of each length to put beside one another for the least padding.

    The longest piece is always among them.  Bit s of ``reached`` tells whether some
    of the lengths seen so far add up to s; the states before each step lead back
    from the chosen sum to the pieces behind it.
    """
    longest = max(available)
    room = window - longest
    mask = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted(available, reverse=True):
        left, unit = available[length] - (length == longest), 1
        while left > 0 and length * min(unit, left) <= room:
            take = min(unit, left)
            steps.append((length, take, reached))
            reached |= reached << (length * take) & mask
            left, unit = left - take, unit * 2
        if reached >> room & 1:
            break
    free = [total - longest for total in (window, *sorted(unpadded, reverse=True)) if longest <= total <= window]
    total = next((s for s in free if reached >> s & 1), reached.bit_length() - 1)
    counts = {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            counts[length] = counts.get(length, 0) + take
            total -= length * take
    return counts


def plan_fills(available: dict[int, int], window: int, unpadded: Collection[int]) -> list[Fill]:
    """Fills that use up all of ``available`` (length to number of pieces)."""
    available, fills = {k: n for k, n in available.items() if n}, []
    while available:
        counts = best_fill(available, window, unpadded)
        repeats = min(available[length] // n for length, n in counts.items())
        for length, n in counts.items():
            available[length] -= n * repeats
            if not available[length]:
                del available[length]
        fills.append(Fill(counts, repeats))
    return fills


def cut(docs: DataFrame, tokenizer_path: str, window: int, end_id: int,
        id_column: str, text_column: str, keep_ids: bool) -> DataFrame:
    """One row per piece: whole windows and a remainder of each document."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = TokenizerFile(file.read())
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for row, text in enumerate(batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id))
                for start in range(0, len(ids), window):
                    part = ids[start : start + window].tobytes()
                    rows.append((row, start, len(part) // 4, zlib.crc32(part), len(ids), *[part] * keep_ids))
                    size += len(part)
                    if size > BATCH_BYTES:
                        yield in_columns(batch, rows)
                        rows, size = [], 0
            if rows:
                yield in_columns(batch, rows)

    def in_columns(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row, *numbers = zip(*rows, strict=True)
        kinds = [pa.int64()] * 4 + [pa.binary()] * keep_ids
        columns = [pa.array(values, kind) for values, kind in zip(numbers, kinds, strict=True)]
        return pa.record_batch([batch.column(0).take(pa.array(row, pa.int64())), *columns], names)

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids
    return docs.select(id_column, text_column).mapInArrow(pieces, schema)


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
         unpadded: Collection[int] = POWERS_OF_TWO, id_column: str = "doc_id",
         text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Deal all ``docs`` into sequences of at most ``window`` tokens.

    Sequences are padded to ``window`` unless their length is in ``unpadded``.
    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` (unique, not gapless), ``offset`` in the sequence
    and, with ``keep_ids``, the ids themselves.  A null or empty text is one piece
    that holds the end id alone.  Rows that repeat a document are packed each.
    """
    spark = docs.sparkSession
    pieces = materialize(
        cut(docs, tokenizer_path, window, end_id, id_column, text_column, keep_ids)
        .withColumn("piece", F.monotonically_increasing_id()),
        "pieces",
    )
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rest = pieces.where(F.col("length") < window).withColumn("slice", F.pmod(F.xxhash64("piece"), F.lit(slices)))
    sizes = rest.groupBy("length", "slice").agg(F.count("*").alias("n"))
    available = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    fills = plan_fills(available, window, unpadded)

    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = (
        rest.withColumn("nth", F.row_number().over(Window.partitionBy("length", "slice").orderBy("piece")) - 1)
        .join(firsts, ["length", "slice"])
        .withColumn("place", _places(fills)("length", F.col("first") + F.col("nth")))
    )
    whole = pieces.where(F.col("length") == window).select(
        *pieces.columns,
        (F.col("piece") + sum(fill.repeats for fill in fills)).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    packed = ranked.select(*pieces.columns, "place.sequence_id", "place.offset")
    return whole.unionByName(packed).drop("piece").withColumnRenamed("doc_id", id_column)


def _places(fills: list[Fill]):
    """A function of a piece's length and rank that gives its sequence and offset.

    Each row of the lookup table says where the pieces of one length go from one rank on.
    """
    table, used, sequence = [], {}, 0
    for fill in fills:
        offset = 0
        for length, n in fill.counts.items():
            rank = used.get(length, 0)
            table.append((length, rank, n, sequence, offset))
            used[length] = rank + n * fill.repeats
            offset += n * length
        sequence += fill.repeats
    lengths, ranks, counts, sequences, offsets = np.array(sorted(table), np.int64).reshape(-1, 5).T
    keys = lengths << 44 | ranks

    @F.arrow_udf("sequence_id long, offset long")
    def places(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (length, rank))
        row = np.searchsorted(keys, length << 44 | rank, "right") - 1
        nth = rank - ranks[row]
        return pa.StructArray.from_arrays(
            [pa.array(sequences[row] + nth // counts[row]), pa.array(offsets[row] + nth % counts[row] * length)],
            ["sequence_id", "offset"],
        )

    return places
