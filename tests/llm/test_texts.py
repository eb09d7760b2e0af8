"""Personal data and language."""

import random
import re

from pyspark.sql import functions as F

from pricelake.llm import language, personal_data


def test_personal_data_equals_plain_patterns(spark):
    random.seed(5)  # made-up characters, no one's data
    rows = [(i, "".join(random.choices("aZ0 1234567890..--++@@()_%é\n ", k=random.randint(0, 300)))) for i in range(1500)]
    rows += [(-1, None), (-2, "x@y.z_a@b.c"), (-3, "4111 1111 1111 1111 1.2.3.4.5.6.7.256")]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("text", personal_data.find(F.col("text")).alias("f"))

    def digits(match):
        return re.sub("[^0-9]", "", match)

    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    for row in found.collect():
        want = [(kind, *m.span()) for kind, (pattern, fits) in rules.items()
                for m in re.finditer(pattern, row["text"] or "") if fits(m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in row["f"] if s["kind"] in rules] == want


def test_redaction_keeps_other_text(spark):
    # Published test numbers, not real accounts.
    text = "Mail a@b.org, IBAN DE89 3704 0044 0532 0130 00, card 4111-1111-1111-1111, tel +49 30 1234567. Order 1234."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "clean")], "doc_id long, text string")
    assert [r["text"] for r in personal_data.redact(docs).orderBy("doc_id").collect()] == [
        "Mail [EMAIL], IBAN [IBAN], card [CARD], tel [PHONE]. Order 1234.", None, "clean"]


def test_language_of_held_out_texts(spark):
    random.seed(8)
    words = {"en": "the and of with that from".split(), "de": "der und von mit dass über".split()}
    rows = [(i, lang, " ".join(random.choices(words[lang], k=30))) for i, lang in enumerate(["en", "de"] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit(docs.where("doc_id < 200"))
    new = docs.where("doc_id >= 200").union(spark.createDataFrame([(-1, None, None), (-2, None, "12 !")], docs.schema))
    got = language.predict(new, model, ["doc_id", "lang"]).collect()
    assert all(r["lang_pred"] == (r["lang"] or "und") and 0 <= r["score"] <= 1 for r in got)
    assert all(r["accepted"] == (r["doc_id"] >= 0) for r in got)
    assert language.fit(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language.predict(new, None, ["doc_id"]).collect()} == {"und"}


def test_texts_full_of_matches(spark):
    text = "1.2.3.4 " * 30_000
    found = spark.createDataFrame([(text,)], "text string").select(F.explode(personal_data.find(F.col("text"))).alias("s"))
    spans = found.where("s.kind = 'ip'").select("s.start", "s.end").collect()
    assert [tuple(s) for s in spans] == [(8 * k, 8 * k + 7) for k in range(30_000)]


def test_redaction_above_a_score(spark):
    docs = spark.createDataFrame([("1.2.3.4, then a rather long sentence before the server 1.2.3.5",)], "text string")
    assert personal_data.redact(docs, least_score=0.65).first()[0] == (
        "1.2.3.4, then a rather long sentence before the server [IP]")


def test_labelled_texts_without_letters(spark):
    docs = spark.createDataFrame([("en", "123 !"), (None, "some words")], "lang string, text string")
    assert language.fit(docs) is None
