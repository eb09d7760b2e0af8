"""The operators applied to whole tables, with digests in place of long results.

Each function takes the session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``benchmark.parquet``, or the rows themselves.  Tokenizer files are read from ``tokenizers``, by default the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import (
    bit_sliced_index,
    byte_bpe,
    chat_format,
    fill_in_middle,
    importance_resampling,
    language,
    line_dedup,
    packing,
    permutation_index,
    personal_data,
    repeated_passages,
    simhash,
    token_counts,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one, approximately."""
    return permutation_index.nearest_neighbours(_embeddings(spark, folder), F.col("id") % 20 == 0, k=20)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return simhash.near_duplicates(_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models that never saw the held-out third."""
    docs = _documents(spark, folder).withColumn("held_out", is_held_out(F.col("doc_id")))
    model = language.fit(docs.where(~F.col("held_out")))
    return language.predict(docs, model, ["doc_id", "held_out"])


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = token_counts.token_counts(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest quantised inner products of every 100th vector, exactly."""
    return bit_sliced_index.top_scores(_embeddings(spark, folder), F.col("id") % 100 == 0, k=10)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has already."""
    return line_dedup.remove_repeated_lines(_documents(spark, folder), counted=True).select("doc_id", "n_lines", "n_kept", "text")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json", tokenizers))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and scores of personal data in every document."""
    found = _documents(spark, folder).select("doc_id", personal_data.find(F.col("text")).alias("found"))
    basic = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(_number_of(kind) for kind in basic),
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.transform("found", lambda s: F.round(s["score"], 2)).alias("scores"),
    )


def _number_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def encoded_texts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = _documents(spark, folder).select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    return encoded.withColumn("decoded", byte_bpe.decode("ids", ranks)).select(
        "doc_id", F.shiftright(F.octet_length("ids"), 2).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 200 bytes that occur elsewhere."""
    cut = repeated_passages.remove_repeats(_documents(spark, folder), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def middle_filled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle sample: where it is cut, and what restoring it gives."""
    samples = fill_in_middle.rearrange(_documents(spark, folder))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return samples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                          F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def formatted_chats(messages: DataFrame) -> DataFrame:
    """Conversations of plain ``text`` by ``conv_id`` and ``turn``, as read back from their formatted form."""
    content = messages.withColumn("content", chat_format.text_content(F.col("text")))
    chats = chat_format.format_conversations(content).select("conv_id", "segments", chat_format.whole_text(F.col("segments")).alias("whole"))
    turns = chat_format.read_messages(F.col("whole"))
    lines = F.transform(turns, lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = chat_format.learned_text(F.col("segments"))
    return chats.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of all documents that resembles the benchmark's texts most, with some chance."""
    return importance_resampling.resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
