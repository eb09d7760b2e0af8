"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the session, the documents its
predecessor kept and the input folder, and returns a DataFrame; all but the last return
the columns of ``documents``.  ``run`` writes each result as Parquet to the shared
checkpoint folder and reads it again for the next step, so a failure repeats one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import language, line_dedup, packing, personal_data, simhash
from pricelake.llm.queries import tokenizer_file
from pricelake.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones have; others, noise and empty texts go.

    When no document is labelled, all that have letters stay.
    """
    model = language.fit(docs)
    if model is None:
        return docs.where(language.has_letter(F.col("text")))
    return docs.where(language.judge("text", model)["accepted"])


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with nothing left go."""
    return line_dedup.remove_repeated_lines(docs).where(F.col("text").rlike(r"\S"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents with their token ids and places in training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near-duplicates", distinct_texts),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages on the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
