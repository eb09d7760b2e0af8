"""Fill-in-the-middle samples: texts cut in three, with the middle moved to the end.

A model that is trained on them learns to fill gaps.  Cuts lie between words (a word
includes the white space before it) at two random places, so the words of every text must
be counted and two of their ends found.

Corpora repeat themselves, so texts are cut into *content-defined chunks* first: a chunk
ends where a rolling hash of the last bytes says so, and passages that texts share fall
into the same chunks wherever they stand.  Each task keeps a summary of the chunks it has
seen, found again by their whole content: how many words end inside, and whether there is
white space at either end.  Adding up summaries gives a text's words, and only the chunks
that hold a cut are looked into.

The rest is built-in functions: choosing a form, writing it and restoring the text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
WHITE = b" \t\n\v\f\r"

WINDOW = 16  # bytes behind each hash
HASH_BITS = 9  # chunks end after 512 bytes on average
SHORTEST, LONGEST = 64, 4096
KEPT_CHUNKS = 50_000
_FACTOR, _SPREAD = 0x01000193, 0x9E3779B1
_SLICE = 1 << 20


class Markers(NamedTuple):
    """What stands before each part; no text that holds one of them is cut."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Chunk(NamedTuple):
    """Words that end inside a chunk, and whether its first and last bytes are white space."""

    ends: int
    opens_white: bool
    closes_white: bool


def _marks(data: bytes) -> list[int]:
    """Places where the hash of the ``WINDOW`` bytes before them asks for a chunk's end."""
    octets, marks = np.frombuffer(data, np.uint8), []
    for begin in range(0, len(data), _SLICE):
        first = max(0, begin - WINDOW + 1)
        hashes = octets[first : begin + _SLICE].astype(np.uint32) * np.uint32(_SPREAD)
        factor, step = _FACTOR, 1
        while step < WINDOW:  # from hashes of ``step`` bytes to those of twice as many
            hashes[step:] += hashes[:-step] * np.uint32(factor)
            factor, step = factor * factor % (1 << 32), step * 2
        marks += (np.flatnonzero(hashes[begin - first :] >> np.uint32(32 - HASH_BITS) == 0) + begin + 1).tolist()
    return marks


def chunk_ends(data: bytes) -> list[int]:
    """Where the content-defined chunks of ``data`` end."""
    marks, ends, begin = _marks(data), [], 0
    while begin < len(data):
        at = bisect_left(marks, begin + SHORTEST)
        begin = min(marks[at] if at < len(marks) else len(data), begin + LONGEST, len(data))
        ends.append(begin)
    return ends


class WordCutter:
    """Finds places between the words of texts, with a memory of chunks."""

    def __init__(self):
        self.seen: dict[bytes, Chunk] = {}

    def summary(self, chunk: bytes) -> Chunk:
        found = self.seen.get(chunk)
        if found is None:
            if len(self.seen) >= KEPT_CHUNKS:
                self.seen.clear()
            opens, closes = chunk[0] in WHITE, chunk[-1] in WHITE
            found = self.seen[chunk] = Chunk(len(chunk.split()) - (not closes), opens, closes)
        return found

    def cut(self, data: bytes, randoms: tuple[int, int]) -> tuple[int, int, int]:
        """The number of words n, and the bytes before each cut, the smaller first.

        Cuts come after ``random % (n + 1)`` words.  White space at a text's end counts
        as a word of its own.
        """
        begins, before, n, word_open = [], [], 0, False
        begin = 0
        for end in chunk_ends(data):
            chunk = self.summary(data[begin:end])
            begins.append(begin)
            before.append(n)
            n += (word_open and chunk.opens_white) + chunk.ends
            begin, word_open = end, not chunk.closes_white
        n += bool(data)
        first, second = sorted(self._end_of(data, random % (n + 1), n, begins, before) for random in randoms)
        return n, first, second

    def _end_of(self, data: bytes, word: int, n: int, begins: list[int], before: list[int]) -> int:
        """Where the ``word``th word ends, from the words that end before each chunk."""
        if word in (0, n):
            return len(data) if word else 0
        at = bisect_left(before, word) - 1
        begin, end = begins[at], begins[at + 1] if at + 1 < len(begins) else len(data)
        white = np.isin(np.frombuffer(data[max(begin - 1, 0) : end], np.uint8), np.frombuffer(WHITE, np.uint8))
        ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
        return max(begin - 1, 0) + int(ends[word - before[at] - 1])


def _cuts(text: Column, *randoms: Column) -> Column:
    """Words of each text and the characters before its two cuts."""

    @F.arrow_udf("words long, first long, second long")
    def places(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        cutter = WordCutter()
        for texts, *numbers in batches:
            rows = []
            for data, *pair in zip(texts, *(column.to_pylist() for column in numbers), strict=True):
                data = data.as_py()
                n, first, second = cutter.cut(data, pair)
                begin = len(data[:first].decode())
                rows.append((n, begin, begin + len(data[first:second].decode())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(x) for x in columns], ["words", "first", "second"])

    return places(text.cast("binary"), *randoms)


def random_numbers(key: Column, seed: int, count: int) -> list[Column]:
    """``count`` (at most 8) unsigned 32-bit numbers per key, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(count)]


def rearrange(docs: DataFrame, share: int = 50, suffix_first_share: int = 80, seed: int = 42,
              markers: Markers = Markers(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``share`` percent of the texts are cut; of these, ``suffix_first_share`` percent begin
    with the suffix (``spm``), the others with the prefix (``psm``).  All other texts, empty
    ones and those that hold a marker stay as they are (``plain``), with null lengths.  ``n``
    is the number of words.  Null texts count as empty.  Rows of one id get the same random
    numbers, rows without an id as well.
    """
    one, two, chosen, order = random_numbers(F.col(id_column), seed, 4)
    text = F.coalesce(F.col(text_column), F.lit(""))
    marked = text.contains(markers.prefix) | text.contains(markers.suffix) | text.contains(markers.middle)
    form = (
        F.when((text == "") | marked | (chosen % 100 >= share), PLAIN)
        .when(order % 100 < suffix_first_share, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    )
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), form.alias("form"), _cuts(text, one, two).alias("cut"))
    first, second, text = F.col("cut.first").cast("int"), F.col("cut.second").cast("int"), F.col("text")
    prefix = F.concat(F.lit(markers.prefix), F.substring(text, F.lit(1), first))
    suffix = F.concat(F.lit(markers.suffix), F.substring(text, second + 1, F.length(text)))
    middle = F.concat(F.lit(markers.middle), F.substring(text, first + 1, second - first))
    cut = F.col("form") != PLAIN
    return rows.select(
        F.col("id").alias(id_column), F.col("cut.words").alias("n"), "form",
        F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(suffix, prefix, middle)).otherwise(text).alias("output"),
    )


def restore(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text behind an output of :func:`rearrange`."""
    parts = F.split(output, "|".join(rf"\Q{marker}\E" for marker in markers))
    return (
        F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output)
    )
