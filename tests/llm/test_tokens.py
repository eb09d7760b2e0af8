"""Token ids, counts and packed sequences against the tokenizer libraries themselves."""

import os
import zlib
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm import byte_bpe, packing, token_counts


def test_encoding_round_trip(spark, odd_texts, tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    rows = odd_texts.withColumn("ids", byte_bpe.encode("text", ranks)).withColumn("back", byte_bpe.decode("ids", ranks))
    library = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    for row in rows.collect():
        text = row["text"] or ""
        assert bytes(row["back"]) == text.encode()
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_counts_equal_whole_encoding(spark, odd_texts, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = Counter((r["doc_id"], len((r["text"] or "").encode()), len(library.encode(r["text"] or "")))
                   for r in odd_texts.collect())
    for share in (token_counts.COMMON_SHARE, 1):  # also with every pre-token joined
        assert Counter(map(tuple, token_counts.token_counts(odd_texts, path, common_share=share).collect())) == want
    assert token_counts.token_counts(odd_texts.limit(0), path).count() == 0


def test_packing_places_every_id_once(spark, odd_texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(odd_texts, path, window=64, keep_ids=True).toPandas()
    texts = Counter(tuple(library.encode(r["text"] or "", add_special_tokens=False).ids + [1]) for r in odd_texts.collect())
    assert pieces["length"].sum() == sum(len(ids) * n for ids, n in texts.items())
    assert all(zlib.crc32(ids) == crc for ids, crc in zip(pieces["ids"], pieces["ids_crc32"]))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 64
    assert packing.pack(odd_texts.limit(0), path).count() == 0


def test_fills_use_every_piece_with_little_padding():
    rng = np.random.default_rng(1)
    available = dict(Counter(rng.integers(1, 100, 5000).tolist()))
    fills = packing.plan_fills(available, 100, packing.POWERS_OF_TWO)
    used = Counter()
    for fill in fills:
        used.update({length: n * fill.repeats for length, n in fill.counts.items()})
    assert used == available
    tokens = sum(length * n for length, n in available.items())
    assert sum(100 * fill.repeats for fill in fills) < 1.01 * tokens + 100


def test_encoder_ids_are_compact(spark, tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    row = spark.createDataFrame([("one two",)], "text string").select(F.octet_length(byte_bpe.encode("text", ranks))).first()
    assert row[0] % 4 == 0
