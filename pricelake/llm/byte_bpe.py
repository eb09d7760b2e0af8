"""Byte-level BPE encoding and decoding with the tiktoken library.

The rank file is read once where the job is planned and travels with the tasks,
so executors need no copy of it.  Ids are kept as a binary column of
little-endian unsigned 32-bit integers: half the size of an array of longs, and
what most training loaders read.

Long texts are cut before they reach the library.  Every match of the split
pattern ends before a run of white space, so a cut at the start of such a run
changes no id.  Very long runs of white space overflow the library's regular
expression stack; the pattern makes one match of all but a run's last
character, so that part is merged as a single piece.

A null text encodes like an empty one, to no ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: The characters that \s stands for in the split pattern.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_TEXT = 50_000
_run_start = re.compile(f"(?<=[^{WHITE}])[{WHITE}]")
_long_run = re.compile(f"[{WHITE}]{{4096,}}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts of any length by ``ranks``, as the library encodes short ones."""

    def __init__(self, ranks: dict[bytes, int]):
        self.library = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        """All ids of ``text``, as unsigned 32-bit integers."""
        return np.concatenate([np.zeros(0, "<u4"), *(np.array(ids, "<u4") for ids in self._parts(text))])

    def _parts(self, text: str) -> Iterator[list[int]]:
        """The ids part by part, so that those of a long text never are Python numbers all at once."""
        if len(text) <= LONG_TEXT:
            yield self.library.encode_ordinary(text)
            return
        begin = 0
        for run in _long_run.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            yield from self._short_parts(text[begin : run.start()])
            yield self.library._encode_single_piece(text[run.start() : end])
            begin = end
        yield from self._short_parts(text[begin:])

    def _short_parts(self, text: str) -> Iterator[list[int]]:
        begin = 0
        while begin < len(text):
            cut = _run_start.search(text, begin + LONG_TEXT)
            end = cut.start() if cut else len(text)
            yield self.library.encode_ordinary(text[begin:end])
            begin = end


def encode(text: Column | str, ranks_path: str) -> Column:
    """The ids of ``text`` as binary: little-endian unsigned 32-bit integers."""
    ranks = read_ranks(ranks_path)

    @F.arrow_udf("binary")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        for texts in batches:
            yield pa.array(
                (encoder.encode(t.as_py() or "").tobytes() for t in texts),
                pa.binary(),
            )

    return ids_of(text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that ``ids`` (as from :func:`encode`) stand for; null for null.

    Any sequence of known ids decodes, also one cut inside a character.
    """
    ranks = read_ranks(ranks_path)

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = Encoder(ranks).library
        for column in batches:
            yield pa.array(
                (
                    None if not x.is_valid
                    else library.decode_bytes(np.frombuffer(x.as_py(), "<u4").tolist())
                    for x in column
                ),
                pa.binary(),
            )

    return bytes_of(ids)
