"""Token counts by a SentencePiece BPE model, without encoding whole documents.

The model never joins pieces across the start of a run of spaces, so a document's
count is the sum over its *pre-tokens*, the parts between such places.  Most
pre-tokens repeat many times over a corpus:

1. gather the distinct pre-tokens with their number of occurrences;
2. let the library count the pieces of each distinct pre-token, once;
3. join those counts to every document's pre-token frequencies and sum.

The join has two halves.  Pre-tokens with at least one ``common_share`` of all
occurrences are at most ``common_share`` many, whatever the corpus holds, so
their counts go to every task and are added up where the text is read.  Only a
document's rarer pre-tokens are shuffled to meet their counts; no rare pre-token
can make a hot key.

A null or empty text has no tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.session import materialize

COMMON_SHARE = 2_000_000
#: Longer pre-tokens are never treated as common, which bounds what tasks receive.
COMMON_CHARS = 40
_FLUSH_WORDS = 300_000
_parts = re.compile(" +[^ ]*")


def pre_tokens(text: str) -> list[str]:
    """The parts of ``text`` whose piece counts add up, each without its first space.

    The library puts one space before a text and writes spaces as U+2581, so that
    character acts as a space too.
    """
    if "▁" in text:
        text = text.replace("▁", " ")
    words = text.split(" ")
    if "" in words:
        return [part[1:] for part in _parts.findall(" " + text)] if text else []
    return words


class PieceCounter:
    """Pieces per pre-token by the model ``proto``."""

    def __init__(self, proto: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the model has pieces that span words; its counts don't add up by word")
        # A lone space at the end of a text can't be encoded by itself.
        self.space = len(self.model.encode("a ")) - len(self.model.encode("a"))

    def count(self, parts: list[str]) -> list[int]:
        return [
            len(ids) if part else self.space
            for part, ids in zip(parts, self.model.encode(parts, num_threads=1), strict=True)
        ]


def token_counts(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                 text_column: str = "text", common_share: int = COMMON_SHARE) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` (UTF-8) and ``n_tokens``."""
    with open(model_path, "rb") as file:
        proto = file.read()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(pre_tokens(text.as_py()))
                if len(seen) > _FLUSH_WORDS:
                    yield pa.record_batch([list(seen), list(seen.values())], ["part", "n"])
                    seen.clear()
        if seen:
            yield pa.record_batch([list(seen), list(seen.values())], ["part", "n"])

    @F.arrow_udf("int")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(proto)
        for parts in batches:
            yield pa.array(counter.count(parts.to_pylist()), pa.int32())

    vocabulary = materialize(
        texts.where("text is not null").select("text")
        .mapInArrow(occurrences, "part string, n long")
        .groupBy("part").agg(F.sum("n").alias("n"))
        .withColumn("pieces", pieces("part")),
        "pre-tokens",
    )
    total = vocabulary.agg(F.sum("n")).first()[0] or 0
    common_rows = vocabulary.where(
        (F.col("n") * common_share >= total) & (F.length("part") <= COMMON_CHARS)
    ).select("part", "pieces").toArrow()
    common = dict(zip(common_rows["part"].to_pylist(), common_rows["pieces"].to_pylist(), strict=True))

    def per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.get
        for batch in batches:
            sums, rare = [], []
            for text in batch.column("text"):
                total, rest = 0, []
                for part, n in Counter(pre_tokens(text.as_py() or "")).items():
                    count = known(part)
                    if count is None:
                        rest.append((part, n))
                    else:
                        total += n * count
                sums.append(total)
                rare.append(rest)
            yield pa.record_batch(
                [batch.column("row"), batch.column("id"), batch.column("n_bytes"), pa.array(sums, pa.int64()),
                 pa.array(rare, pa.list_(pa.struct([("part", pa.string()), ("n", pa.int64())])))],
                ["row", "id", "n_bytes", "known", "rare"],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    read = texts.select(
        F.monotonically_increasing_id().alias("row"), "id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text",
    ).mapInArrow(
        per_document,
        f"row long, id {id_type}, n_bytes long, known long, rare array<struct<part:string,n:long>>",
    )
    # The first row of a document carries what is known of it; a document without rare
    # pre-tokens has its own row number as key, so that such rows spread.
    first = F.coalesce("pos", F.lit(0)) == 0
    parts = read.select("row", "id", "n_bytes", "known", F.posexplode_outer("rare").alias("pos", "rare")).select(
        "row", *(F.when(first, F.col(name)).alias(name) for name in ("id", "n_bytes", "known")),
        F.coalesce(F.col("rare.part"), F.concat(F.lit(" row "), "row")).alias("part"),
        F.coalesce(F.col("rare.n"), F.lit(0)).alias("n"),
    )
    return (
        parts.join(vocabulary.select("part", "pieces"), "part", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias("id"), F.max("n_bytes").alias("n_bytes"),
            F.sum(F.coalesce("known", F.lit(0)) + F.col("n") * F.coalesce("pieces", F.lit(0))).alias("n_tokens"),
        )
        .select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
    )
