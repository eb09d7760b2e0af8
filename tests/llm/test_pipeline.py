"""Stages of the pipeline on small made-up documents."""

import corpus_pipeline


def test_documents_stay_when_none_has_a_language(spark):
    docs = spark.createDataFrame([(1, None, "été"), (2, None, "12 !"), (3, None, None), (4, None, "some words")],
                                 "doc_id long, lang string, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_copies_with_blank_lines_go(spark):
    text = "A first line of text\n\n\nand another one"
    docs = spark.createDataFrame([(1, text), (2, text), (3, None)], "doc_id long, text string")
    assert [tuple(r) for r in corpus_pipeline.new_lines(spark, docs, "").collect()] == [(1, text)]


def test_all_stages_with_columns_of_any_name(spark, scratch):
    names = ["score", "accepted", "entropy", "lang_pred", "judged", "n_lines", "n_kept", "_text", "_doc", "row", "doc", "print", "one", "root"]
    texts = ["The first text\nhas a second line and a@b.org", "The first text\nhas a second line and a@b.org", "Another text, longer than that",
             "", None, "12 34"]
    rows = [(i, "en" if i % 2 else None, text, *range(len(names))) for i, text in enumerate(texts)]
    columns = "".join(f", `{name}` int" for name in names)
    spark.createDataFrame(rows, f"doc_id long, lang string, text string{columns}").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "lang", "text", *names]
    assert sorted((r["doc_id"], r["text"]) for r in docs.collect()) == [
        (0, "The first text\nhas a second line and [EMAIL]"), (2, "Another text, longer than that")]
    pieces = corpus_pipeline.run(spark, scratch)
    assert sorted(r["doc_id"] for r in pieces.collect()) == [0, 2]
