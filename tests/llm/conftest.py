import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Made-up rows with what real tables sometimes hold: nulls, repeats, odd spacing, long runs."""
    rows = [(1, ""), (2, None), (3, " "), (4, "a "), (5, " a  b▁c "), (None, "Grüße, été!\n\tx"), (1, ""),
            (7, "<s> </s><|endoftext|>"), (8, "x" * 70_000), (9, "é " * 40_000), (10, " " * 60_000 + "end")]
    return spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_tokens int").repartition(3)
