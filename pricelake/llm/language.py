"""Language identification with character language models.

One interpolated Kneser-Ney model per language gives each text a cross-entropy per
character; the language with the lowest one is predicted.  A prediction is rejected
when even that is far above what texts of the language had in calibration: such texts
are code, noise or a language that nobody labelled.

Models are fitted on a bounded sample of labelled texts (``per_language`` distinct
texts at most, on average, drawn by a hash of the text).  N-grams are counted by
Spark; only counts of the highest order are gathered, since Kneser-Ney estimates the
lower orders from the number of distinct n-grams above them.  Everything else covers
all rows and whole texts.

Texts become symbols first: letters in lower case, and one gap for any run of other
characters.  N-grams are 64-bit hashes in sorted arrays, each with its probability in
every language, so one binary search serves all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDER = 4
PER_LANGUAGE = 600
FOR_LIMITS = 10  # texts that it takes to calibrate a language's rejection
_GAP, _OTHER_LETTER = 0, 1
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that different n-grams have different hashes
_SLICE = 400_000
#: Texts are rejected this far beyond the calibration's mean: standard deviations, and a
#: nat more, which lets texts pass that mix two of the languages.
LIMIT_SPREADS = 8


def symbol_table() -> np.ndarray:
    """The symbol of every code point."""
    table = np.zeros(0x110000, np.uint16)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = ord(char.lower()[0])
            table[code] = lower if 1 < lower < 0x10000 else _OTHER_LETTER
    return table


def symbols(text: str, table: np.ndarray) -> np.ndarray:
    """The symbols of ``text`` after ``ORDER - 1`` gaps; runs of gaps count once."""
    found = table[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    keep = found != _GAP
    keep[1:] |= found[:-1] != _GAP
    return np.concatenate([np.zeros(ORDER - 1, np.uint16), found[keep]])


def grams(codes: np.ndarray, order: int) -> np.ndarray:
    """For each symbol from the ``ORDER``th on, it and the ``order - 1`` before it in 16 bits each."""
    end = len(codes)
    keys = np.zeros(max(0, end - ORDER + 1), np.uint64)
    for back in range(order - 1, -1, -1):
        keys = keys << np.uint64(16) | codes[ORDER - 1 - back : end - back]
    return keys


class Level(NamedTuple):
    """N-grams of one order: hashes in order, and log-probabilities by language.

    ``contexts`` and ``weights`` say by how much to scale the next lower order after
    a context that was seen, when the n-gram itself wasn't.
    """

    hashes: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def _lookup(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    wanted = keys * _MIX
    at = np.searchsorted(hashes, wanted)
    at[at == len(hashes)] = 0
    return at, hashes[at] == wanted


class Model:
    """Kneser-Ney models of several languages behind shared arrays."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        """``counts``: distinct n-grams of the highest order and their numbers, by language."""
        self.languages = languages
        self.limits = np.full((len(languages), 2), np.inf)
        alphabet = np.unique(np.concatenate([keys & np.uint64(0xFFFF) for keys, _ in counts]))
        self.floor = -np.log(len(alphabet) + 1)
        self.levels: list[Level] = []
        tables = [counts]
        for order in range(ORDER, 1, -1):  # how many different symbols come before each shorter n-gram
            mask = np.uint64((1 << 16 * (order - 1)) - 1)
            tables.append([np.unique(keys & mask, return_counts=True) for keys, _ in tables[-1]])
        for order, table in enumerate(reversed(tables), 1):
            self.levels.append(self._level(order, table))

    def _level(self, order: int, table: list[tuple[np.ndarray, np.ndarray]]) -> Level:
        keys = np.unique(np.concatenate([k for k, _ in table]))
        contexts = np.unique(keys >> np.uint64(16))
        lower = self.log_p(keys, order - 1)
        log_p, weights = np.empty((len(keys), len(table))), np.zeros((len(contexts), len(table)))
        of = np.searchsorted(contexts, keys >> np.uint64(16))
        for language, (own, n) in enumerate(table):
            ones, twos = np.sum(n == 1), np.sum(n == 2)
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            place = np.searchsorted(keys, own)
            count = np.zeros(len(keys))
            count[place] = n
            total = np.bincount(of, count, len(contexts))
            kinds = np.bincount(of, count > 0, len(contexts))
            seen = total > 0
            weight = np.where(seen, discount * kinds / np.where(seen, total, 1), 1)
            own_part = np.maximum(count - discount, 0) / np.where(seen, total, 1)[of]
            log_p[:, language] = np.log(own_part + weight[of] * np.exp(lower[:, language]))
            weights[:, language] = np.log(weight)
        by_hash, by_context = np.argsort(keys * _MIX), np.argsort(contexts * _MIX)
        return Level((keys * _MIX)[by_hash], log_p[by_hash].astype(np.float32),
                     (contexts * _MIX)[by_context], weights[by_context].astype(np.float32))

    def log_p(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Log-probability of each n-gram's last symbol after the others, by language."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), self.floor, np.float32)
        keys = keys & np.uint64((1 << 16 * order) - 1)
        level = self.levels[order - 1]
        at, found = _lookup(level.hashes, keys)
        result = level.log_p[at]
        missing = np.flatnonzero(~found)
        if len(missing):
            at, found = _lookup(level.contexts, keys[missing] >> np.uint64(16))
            result[missing] = self.log_p(keys[missing], order - 1) + level.weights[at] * found[:, None]
        return result

    def cross_entropy(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per symbol of each text by language, and the number of symbols."""
        sizes = np.array([len(t) - ORDER + 1 for t in texts], np.int64)
        sums = np.zeros((len(texts), len(self.languages)))
        keys = np.concatenate([grams(t, ORDER) for t in texts])
        text = np.repeat(np.arange(len(texts)), sizes)
        for begin in range(0, len(keys), _SLICE):
            part = slice(begin, begin + _SLICE)
            log_p = self.log_p(keys[part], ORDER)
            for language in range(len(self.languages)):
                sums[:, language] += np.bincount(text[part], log_p[:, language], len(texts))
        return -sums / np.maximum(sizes, 1)[:, None], sizes

    def accepts(self, language: np.ndarray, entropy: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether cross-entropies are usual for their language; short texts vary more."""
        level, spread = self.limits[language].T
        return entropy <= level + spread / np.sqrt(np.maximum(size, 1))


def _texts_in_parts(column: pa.Array, table: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Symbols of the texts, in lists of a bounded size (or of one long text)."""
    part, size = [], 0
    for text in column:
        part.append(symbols(text.as_py() or "", table))
        size += len(part[-1])
        if size > _SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
        per_language: int = PER_LANGUAGE) -> Model | None:
    """Models of all languages in ``labelled``; rows without a label or any letter take no part.

    A fifth of the sample calibrates the rejection.  None when no row is left.
    """
    table = symbol_table()
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where(
        F.col("lang").isNotNull() & has_letter(F.col("text"))
    ).withColumn("hash", F.xxhash64("text"))
    sizes = dict(rows.groupBy("lang").agg(F.approx_count_distinct("hash")).collect())
    if not sizes:
        return None
    places = 1_000_000
    drawn = F.create_map(
        *(F.lit(x) for lang, n in sizes.items() for x in (lang, int(places * per_language / max(n, 1)) + 1))
    )
    sample = rows.where(F.pmod("hash", F.lit(places)) < drawn[F.col("lang")]).dropDuplicates(["lang", "hash"])
    few = F.col("lang").isin([lang for lang, n in sizes.items() if n < 5 * FOR_LIMITS])
    for_limits = ~few & (F.pmod(F.shiftright("hash", 32), F.lit(5)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text"), strict=True):
                keys, n = np.unique(grams(symbols(text.as_py(), table), ORDER), return_counts=True)
                yield pa.record_batch([pa.array([lang.as_py()] * len(keys), pa.string()), keys.view(np.int64), n],
                                      ["lang", "gram", "n"])

    found = (
        sample.where(~for_limits)
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    languages, counts = sorted(set(found["lang"])), []
    if not languages:
        return None
    for lang in languages:
        own = found[found["lang"] == lang].sort_values("gram")
        keys, n = own["gram"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy(np.int64)
        order = np.argsort(keys)
        counts.append((keys[order], n[order]))
    model = Model(languages, counts)

    usual = predict(sample.where(for_limits), model, ["lang"]).where("lang_pred = lang").groupBy("lang").agg(
        F.avg("entropy").alias("level"), F.stddev_pop("entropy").alias("spread"), F.count("*").alias("n")
    )
    for row in usual.collect():
        if row["n"] >= FOR_LIMITS:
            model.limits[languages.index(row["lang"])] = row["level"] + LIMIT_SPREADS * row["spread"] + 1.0, 6.0
    return model


def has_letter(text: Column) -> Column:
    """Whether a text has anything to tell a language by; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def judge(text: Column | str, model: Model | None) -> Column:
    """The language of each text: a struct of ``lang_pred``, ``score``, ``entropy`` and ``accepted``.

    ``score`` is the predicted language's probability among the model's, given the text.
    Texts that are null or have no letter get ``und``, score 0, and are not accepted;
    so does every text when there is no model.
    """
    table = symbol_table()

    @F.arrow_udf("lang_pred string, score double, entropy double, accepted boolean")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            names, scores, entropies, accepted = [], [], [], []
            for texts in _texts_in_parts(column, table):
                letters = np.array([bool(t.any()) for t in texts]) & (model is not None)
                if model is None:
                    best, least, share, fine = (np.zeros(len(texts)) for _ in range(4))
                else:
                    entropy, size = model.cross_entropy(texts)
                    best = entropy.argmin(axis=1)
                    least = entropy.min(axis=1)
                    share = 1 / np.exp(np.maximum((least[:, None] - entropy) * size[:, None], -700)).sum(axis=1)
                    fine = model.accepts(best, least, size)
                names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)]
                scores.append(np.where(letters, share, 0.0))
                entropies.append(np.where(letters, least, 0.0))
                accepted.append(letters & (fine != 0))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), *(pa.array(np.concatenate(x) if x else [], kind) for x, kind in
                 ((scores, pa.float64()), (entropies, pa.float64()), (accepted, pa.bool_())))],
                ["lang_pred", "score", "entropy", "accepted"],
            )

    return judged(text)


def predict(docs: DataFrame, model: Model | None, keep: list[str], text_column: str = "text") -> DataFrame:
    """``keep`` of every row with the fields of :func:`judge`."""
    rows = docs.select(F.struct(*keep).alias("row"), judge(text_column, model).alias("judged"))
    return rows.select("row.*", "judged.*")
