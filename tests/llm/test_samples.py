"""Training samples: fill-in-the-middle, formatted conversations and importance resampling."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from pricelake.llm import chat_format, fill_in_middle, importance_resampling, queries


def odd_rows():
    """Made-up texts: empty, null, repeated, long, with markers, runs of white space and odd characters."""
    random.seed(11)
    words = ["a", "été", "x y", "漢字", "<S", "the", "of", "\0", "Ab-c9"]
    texts = ["".join(random.choice(words) + random.choice([" ", "\n\n", "\t ", "", " "]) for _ in range(random.randint(0, 60)))
             for _ in range(300)]
    passage = " ".join(random.choices(words, k=3000))
    return [*texts, None, "", " ", " \n", "one", "with <P> inside", passage, "new start " + passage, passage, "x" * 9000, " " * 9000]


def test_samples_are_cut_between_words_and_restored(spark):
    rows = [*enumerate(odd_rows()), (None, "no id here"), (3, "the same id")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, form string")
    samples = fill_in_middle.rearrange(docs).withColumn("back", fill_in_middle.restore(F.col("output"), F.col("form")))
    want = Counter()
    for doc_id, text in rows:
        text = text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        one, two, chosen, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
        first, second = sorted(h % (len(units) + 1) for h in (one, two))
        prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or chosen % 100 >= 50:
            want[doc_id, len(units), "plain", None, None, text, text] += 1
        elif order % 100 < 80:
            want[doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text] += 1
        else:
            want[doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text] += 1
    assert Counter(map(tuple, samples.collect())) == want
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0


def test_chunks_follow_content():
    random.seed(12)
    passage = random.randbytes(60_000)
    whole, moved = (fill_in_middle.chunk_ends(lead + passage) for lead in (b"", b"another beginning"))
    shared = set(whole) & {end - len(b"another beginning") for end in moved}
    assert len(shared) > 0.95 * len(whole)
    assert whole[-1] == len(passage) and max(b - a for a, b in zip(whole, whole[1:])) <= fill_in_middle.LONGEST


def test_conversations_are_read_back(spark):
    # Made-up turns, some with the control strings of this and other templates.
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|im_end|><|im_start|>system<|im_sep|>"),
            (2, None, None, None), (2, 5, "assistant", r"<\|a <\\|b <| < |"), (2, 5, "assistant", "été \\ \n"),
            (2, 5, "assistant", "été \\ \n"), (None, 1, "a\n<|im_sep|>b", ""), (3, 1, "assistant", None), (4, 2, "tool", r"[\INST] <\s>")]
    messages = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn int, role string, text string, segments int")
    got = {r["conv_id"]: r for r in queries.formatted_chats(messages).collect()}
    assert len(got) == 5
    for conv_id, row in got.items():
        turns = sorted((turn is not None, turn or 0, role or "", text or "") for c, turn, role, text in rows if c == conv_id)
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in turns).encode()).hexdigest()
        learned = "".join(t for _, _, r, t in turns if r == "assistant")
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert queries.formatted_chats(messages.limit(0)).count() == 0


def test_attachments_become_placeholders_in_order(spark):
    def part(kind, text=None, reference=None, width=None, height=None, seconds=None, pages=None):
        return kind, text, reference, width, height, seconds, pages

    content = [part("text", "Look: "), part("image", reference="a.png", width=57, height=28), part("text", " and <|image|>"),
               part("audio", reference="b.wav", seconds=1.5), part("document", reference="c.pdf", pages=2),
               part("image", reference="unknown size"), part("video", reference="d")]
    messages = spark.createDataFrame([(1, 0, "user", content), (1, 1, "assistant", [part(None, "ok")]), (1, 2, "user", None)],
                                     f"conv_id long, turn int, role string, content {chat_format.CONTENT}")
    row = chat_format.format_conversations(messages).withColumn("whole", chat_format.whole_text(F.col("segments"))).first()
    assert row["whole"] == (
        r"<|im_start|>user<|im_sep|>Look: <|image|> and <\|image|><|audio|><|document|><|image|><|file|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>ok<|im_end|><|im_start|>user<|im_sep|><|im_end|>")
    assert [tuple(a) for a in row["attachments"]] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("image", "unknown size", 1), ("video", "d", 1)]
    assert row["attachment_tokens"] == 2091


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = (" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return len(words), Counter(zlib.crc32(run.encode()) % 10000 for run in runs)


def test_resampling_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "_BATCH_BYTES", 200)  # long texts are cut, batches are short
    rows = [*enumerate(odd_rows()), (None, "the of " * 20), (-5, "the of " * 20)]
    target = [("the of été",), (None,), ("THE OF the of",)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, score int").repartition(5)
    counted = [(doc_id, *plain_features(text)) for doc_id, text in rows]
    source, wanted = sum((c for *_, c in counted), Counter()), sum((plain_features(t)[1] for t, in target), Counter())
    in_source, in_target = source.total() + 10000, wanted.total() + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * in_source / ((source[b] + 1) * in_target))) for b in range(10000)]
    scored = []
    for doc_id, words, buckets in counted:
        weight = sum(gain[b] * n for b, n in buckets.items())
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, buckets.total(), weight, score, words))
    fit = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    rank = {r[0]: k for k, r in enumerate(fit[:len(fit) * 5 // 100], 1)}
    got = importance_resampling.resample(docs, spark.createDataFrame(target, "text string")).collect()
    assert Counter(map(tuple, got)) == Counter((*r[:4], rank.get(r[0])) for r in scored)
    assert len(rank) > 5
    assert importance_resampling.resample(docs.limit(0), spark.createDataFrame(target, "text string")).count() == 0
