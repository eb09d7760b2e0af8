"""Drawing documents that resemble a target corpus, by importance resampling.

Texts are bags of hashed features: all runs of one to three words.  How much more frequent
a feature's bucket is in the target than in the documents gives its gain, and a document's
weight is the sum of its gains.  Adding Gumbel noise to the weights and taking the highest
draws documents without replacement, each with a probability in proportion to e to its
weight.

Features are counted a batch at a time: the texts are joined by a separator, one regular
expression finds the words of all of them, and a search for each word among the separators
tells its text, so that runs of words across two texts don't count.

Only the numbers per bucket are gathered: as many as there are buckets, whatever the size of
the corpus.  Ranks come from a range partitioning by score, where each task numbers its own
part, so no task or driver holds the ranking.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.fill_in_middle import random_numbers
from pricelake.session import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
SCALE = 1000  # weights and scores are whole thousandths
_ROW_BITS = 33  # of a generated id, below the number of its partition
_BATCH_BYTES = 1 << 20

# A-Z become a-z.  The separator is a character that no word has; in texts it becomes a blank.
_SEPARATOR = b"\0"
_fold = bytes.maketrans(bytes(range(65, 91)) + _SEPARATOR, bytes(range(97, 123)) + b" ")
_word_bytes = rb"0-9a-z\x80-\xff"
_tokens = re.compile(rb"[%s]+|\x00" % _word_bytes)
_gap = re.compile(rb"[^%s]" % _word_bytes)


class Piece(NamedTuple):
    """A text, or a part of a long one, led by ``context`` words of the part before."""

    text: int
    context: int
    data: bytes


def _pieces(texts: Iterable[bytes]) -> Iterator[Piece]:
    """All texts, long ones cut between words so that no batch grows with them."""
    for number, data in enumerate(texts):
        data, begin, context = data.translate(_fold), 0, []
        while len(data) - begin > _BATCH_BYTES and (cut := _gap.search(data, begin + _BATCH_BYTES)):
            part = data[begin : cut.start()]
            yield Piece(number, len(context), b" ".join([*context, part]))
            context = (context + _tokens.findall(part))[1 - LONGEST_RUN :]
            begin = cut.start()
        yield Piece(number, len(context), b" ".join([*context, data[begin:]]))


class Features(NamedTuple):
    """For every feature of a batch, the text that has it and its bucket; and each word's text."""

    text: np.ndarray
    bucket: np.ndarray
    words: np.ndarray


def _features(pieces: list[Piece]) -> Features:
    tokens = _tokens.findall(_SEPARATOR.join(piece.data for piece in pieces))
    separates = np.fromiter((token == _SEPARATOR for token in tokens), bool, len(tokens))
    words = [token for token in tokens if token != _SEPARATOR]
    piece = np.searchsorted(np.flatnonzero(separates), np.flatnonzero(~separates))
    context = np.array([p.context for p in pieces], np.int64)
    text = np.array([p.text for p in pieces], np.int64)[piece]
    own = np.arange(len(words)) - np.searchsorted(piece, piece) >= context[piece]

    found, sums = [], list(map(zlib.crc32, words))
    following = [b" " + word for word in words]
    for size in range(1, LONGEST_RUN + 1):
        if size > 1:  # a run's checksum goes on from that of the run without its last word
            sums = list(map(zlib.crc32, following[size - 1 :], sums))
        last = slice(size - 1, None)
        inside = own[last] & (piece[last] == piece[: max(len(piece) - size + 1, 0)])
        buckets = np.fromiter(sums, np.int64, len(sums)) % BUCKETS
        found.append((text[last][inside], buckets[inside]))
    return Features(*map(np.concatenate, zip(*found)), text[own])


def features(texts: Iterable[bytes]) -> Iterator[Features]:
    """The features of all texts, in batches of a bounded size."""
    batch, size = [], 0
    for piece in _pieces(texts):
        batch.append(piece)
        size += len(piece.data)
        if size >= _BATCH_BYTES:
            yield _features(batch)
            batch, size = [], 0
    if batch:
        yield _features(batch)


def _as_bytes(column: pa.Array) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in column)


def bucket_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for found in features(_as_bytes(batch.column(0))):
                total += np.bincount(found.bucket, minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.record_batch([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    rows = docs.select(F.col(text_column).cast("binary")).mapInArrow(count, "bucket long, n long")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain: the logarithm of its share in the target by that in the source, in thousandths."""
    in_source, in_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([
        math.floor(SCALE * math.log((t + 1.0) * in_source / ((s + 1.0) * in_target)))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ], np.int64)


def _weigh(gain: np.ndarray):
    @F.arrow_udf("words long, features long, weight long")
    def weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums = np.zeros((3, len(texts)), np.int64)
            for found in features(_as_bytes(texts)):
                sums[0] += np.bincount(found.words, minlength=len(texts))
                sums[1] += np.bincount(found.text, minlength=len(texts))
                sums[2] += np.bincount(found.text, gain[found.bucket], len(texts)).astype(np.int64)
            yield pa.StructArray.from_arrays([pa.array(x) for x in sums], ["words", "features", "weight"])

    return weights


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             id_column: str = "doc_id", text_column: str = "text", target_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, the ``percent`` with the highest scores
    are drawn and ranked from 1; ties go to the smaller id.  All others have a null rank.  Null
    texts have no words and weight 0.  Rows of one id get the same noise.
    """
    gain = gains(bucket_counts(docs, text_column), bucket_counts(target, target_column))
    noise, = random_numbers(F.col(id_column), seed, 1)
    gumbel = F.floor(-SCALE * F.log(-F.log((noise + 0.5) / float(1 << 32))))
    scored = materialize(
        docs.select(F.col(id_column).alias("id"), _weigh(gain)(F.col(text_column).cast("binary")).alias("own"), gumbel.alias("noise"))
        .select("id", "own.*", (F.col("own.weight") + F.col("noise")).alias("score")),
        "resampling-scores",
    )
    fit = scored.where(F.col("words") >= min_words)
    order = [F.desc("score"), F.asc_nulls_last("id")]
    dealt = materialize(
        fit.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "resampling-order",
    )
    part, row = F.shiftright("place", _ROW_BITS), F.col("place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = sorted(dealt.groupBy(part.alias("part")).count().collect())
    total, firsts = 0, {}
    for number, size in sizes:
        firsts[number], total = total, total + size
    first = F.create_map(*(F.lit(x) for pair in firsts.items() for x in pair))[part] if firsts else F.lit(0)
    rank = (first + row + 1).cast("long")
    others = scored.where(F.col("words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return dealt.withColumn("rank", F.when(rank <= total * percent // 100, rank)).drop("place").unionByName(others).select(
        F.col("id").alias(id_column), F.col("features").alias("n_features"), "weight", "score", "rank")
