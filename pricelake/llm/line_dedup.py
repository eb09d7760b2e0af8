"""Removing lines that an earlier line of the corpus repeats, exactly or within one edit.

Lines within one edit (a character put in, left out or replaced) are found by a
deletion-neighbourhood join: each line emits hashed variants of itself with characters
left out, and lines that share a variant are neighbours.  Taking out every single
character would make as many variants as a corpus has characters, so it goes in two steps:

1. Leave out one of ``BLOCKS`` blocks at a time.  The edit lies in one of them, so two
   neighbours agree in that variant; most lines share none with another line and are done.
2. Within a shared block, leave out one character at a time.  Blocks of very long lines are
   cut again first, since leaving out each character takes the square of their length.

Variants keep the place of what was left out, so all lines behind a variant are one edit
apart, and the earliest of them decides for all: no pairs are formed, however many lines
share a variant.  The edit distance of each line to be removed is then verified.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.session import materialize, materialize_by_key

BLOCKS = 4
LONGEST_BLOCK = 1024  # characters; longer ones are cut again before single characters are left out


def _parts(text: Column, longer: Column) -> list[Column]:
    """Each of ``BLOCKS`` parts of a text, with a hash of what lies around it.

    A text of n characters is cut at shares of n, to meet texts as long as itself, or, as the
    ``longer`` one, at shares of n - 1, to meet texts that lack one character.
    """
    size = F.length(text)
    shared = size - longer.cast("int")

    def part(number: int) -> Column:
        begin = F.floor(shared * number / BLOCKS).cast("int")
        after = shared - F.floor(shared * (number + 1) / BLOCKS).cast("int")
        around = F.xxhash64(F.lit(number), shared, F.substring(text, F.lit(1), begin), F.right(text, after))
        return F.struct(around.alias("around"), F.substring(text, begin + 1, size - begin - after).alias("block"),
                        longer.alias("longer"))

    return [part(number) for number in range(BLOCKS)]


def _blocks(line: Column) -> Column:
    """The parts of a line, both as the longer one of two lines and otherwise.

    One plain array, so that Spark makes only those fields that a query uses.
    """
    return F.array(*_parts(line, F.lit(False)), *_parts(line, F.lit(True)))


def _shared(blocks: DataFrame) -> DataFrame:
    """``around`` where more than one line has it."""
    lines = blocks.groupBy("around").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"))
    return lines.where("low <> high").select("around")


def _is_short() -> Column:
    return F.length("block") - F.col("longer").cast("int") <= LONGEST_BLOCK


def _cut_again(blocks: DataFrame) -> DataFrame:
    """Long blocks cut into parts, again and again, until those that lines share are short."""
    short = []
    while not blocks.isEmpty():
        finer = blocks.select("line_id", "place", "around", F.explode(F.array(*_parts(F.col("block"), F.col("longer")))).alias("b")).select(
            "line_id", "place", F.xxhash64("around", "b.around").alias("around"), "b.block", "b.longer")
        finer = materialize(finer, "block-parts")
        kept = finer.join(_shared(finer), "around", "left_semi").select(finer.columns)
        short.append(kept.where(_is_short()))
        blocks = materialize(kept.where(~_is_short()), "long-blocks")
    return reduce(DataFrame.unionByName, short) if short else blocks


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether putting in, leaving out or replacing one character, or nothing, makes ``a`` of ``b``.

    Halving finds how far they agree; what follows the next character must be equal.  That
    takes time in proportion to their length.
    """
    shorter = F.least(F.length(a), F.length(b))

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"] + 1) / 2).cast("int")
        same = F.substring(a, F.lit(1), middle) == F.substring(b, F.lit(1), middle)
        return F.struct(F.when(same, middle).otherwise(span["low"]).alias("low"),
                        F.when(same, span["high"]).otherwise(middle - 1).alias("high"))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(shorter + 1)).cast("int"))
    common = F.aggregate(steps, F.struct(F.lit(0).alias("low"), shorter.alias("high")), halve, lambda span: span["low"])

    def rest(text: Column, other: Column, agree: Column) -> Column:
        return F.substring(text, agree + 1 + (F.length(text) >= F.length(other)).cast("int"), F.length(text))

    return F.transform(F.array(common), lambda agree: rest(a, b, agree) == rest(b, a, agree))[0]


def _variants(block: Column, longer: Column) -> Column:
    """The block without each of its characters in turn, and for the shorter line as it is.

    Lines of the same length differ in the character at one place, which the variant
    names.  A longer line's variant equals the shorter line's whole block.
    """
    def without(place: Column) -> Column:
        rest = F.concat(F.substring(block, F.lit(1), place - 1), F.substring(block, place + 1, F.length(block)))
        return F.xxhash64(F.when(longer, 0).otherwise(place), rest)

    places = F.when(F.length(block) > 0, F.sequence(F.lit(1), F.length(block))).otherwise(F.array().cast("array<int>"))
    whole = F.when(longer, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(F.lit(0), block)))
    return F.concat(whole, F.transform(places, without))


def _near_repeats(lines: DataFrame) -> DataFrame:
    """``line_id`` of the lines within one edit of an earlier one."""
    # Written once, as the hashes take most of the time and are read twice.
    hashes = materialize(lines.select("line_id", F.length("line").alias("size"), _blocks(F.col("line"))["around"].alias("around")), "block-hashes")
    blocks = hashes.select("line_id", F.explode("around").alias("around"))
    left = materialize(blocks.join(_shared(blocks), "around", "left_semi").groupBy("line_id").agg(
        F.collect_set("around").alias("shared")), "shared-blocks")

    def shared_blocks(lines: DataFrame) -> DataFrame:
        return (
            lines.join(left.hint("shuffle_hash"), "line_id")
            .select("line_id", "place", "shared", F.explode(_blocks(F.col("line"))).alias("b"))
            .where(F.array_contains("shared", F.col("b.around"))).select("line_id", "place", "b.*")
        )

    short = shared_blocks(lines).where(_is_short())
    long_ids = left.join(hashes.where(F.col("size") > BLOCKS * LONGEST_BLOCK).select("line_id"), "line_id", "left_semi")
    if not long_ids.isEmpty():
        long = materialize(shared_blocks(lines.where(F.length("line") > BLOCKS * LONGEST_BLOCK)).where(~_is_short()), "long-blocks")
        short = short.unionByName(_cut_again(long))
    variants = materialize(
        short.select("line_id", "place", "longer", "around", F.explode(_variants(F.col("block"), F.col("longer"))).alias("v"))
        .select("line_id", "place", "longer", F.xxhash64("around", "v").alias("variant")),
        "variants",
    )
    own = F.struct("place", "line_id")
    earliest = (
        variants.groupBy("variant").agg(F.min(own).alias("first"), F.count("*").alias("n"),
                                        F.min(F.when(~F.col("longer"), own)).alias("shorter"))
        .where("n > 1").drop("n")
    )
    # Two longer lines may be two edits apart: each is held only against the shorter one.
    other = F.when(F.col("longer"), F.col("shorter")).otherwise(F.col("first"))
    pairs = (
        variants.join(earliest, "variant").withColumn("other", other).where("other.place < place")
        .select("line_id", F.col("other.line_id").alias("other_id")).distinct()
    )
    texts = lines.select("line_id", "line")
    return (
        pairs.join(texts, "line_id")
        .join(texts.toDF("other_id", "other"), "other_id")
        .where(within_one_edit(F.col("line"), F.col("other")))
        .select("line_id").distinct()
    )


def remove_repeated_lines(docs: DataFrame, min_chars: int = 10, id_column: str = "doc_id",
                          text_column: str = "text", counted: bool = False) -> DataFrame:
    """``docs`` with each line kept only where it comes first.

    With ``counted``, the columns ``n_lines`` and ``n_kept`` are added, in the place of any
    that have these names.
    Lines are ordered by their document's id (nulls last), then by place.  White space
    around a line doesn't count, and blank lines always stay.  A line goes if any earlier line
    is equal, or if both have at least ``min_chars`` characters and are one edit apart, even
    if the earlier one goes as well.  Null texts stay null; a text whose lines all go becomes
    empty.  A row that repeats another's id and text is the same document and gets its lines.
    """
    row = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"),
                   F.xxhash64(text_column).alias("text"))
    lines = docs.where(F.col(text_column).isNotNull()).select(
        row.alias("doc"), F.posexplode(F.split(text_column, "\n")).alias("at", "whole")
    ).withColumn("line", F.trim("whole"))
    filled = F.col("line").rlike(r"\S")
    place = F.struct("doc", "at")
    distinct = materialize_by_key(
        lines.where(filled).groupBy(F.xxhash64("line").alias("line_id"))
        .agg(F.min(F.struct(place.alias("place"), "whole")).alias("first"))
        .select("line_id", "first.place", "first.whole"),
        ["line_id"], "distinct-lines",
    )
    long = distinct.withColumn("line", F.trim("whole")).where(F.length("line") >= min_chars)
    gone = materialize(_near_repeats(long), "near-lines")
    kept = distinct.join(gone.hint("shuffle_hash"), "line_id", "left_anti").select("place.doc", "place.at", "whole").union(
        lines.where(~filled).select("doc", "at", "whole"))
    rebuilt = (
        kept.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("at", "whole"))).alias("kept"))
        .select("doc", F.array_join(F.transform("kept", lambda x: x["whole"]), "\n").alias("text"),
                F.size("kept").alias("n_kept"))
    )
    # The original row travels in one column, so its names can't clash with those made here.
    others = (F.lit(None).alias(name) if name == text_column else F.col(name) for name in docs.columns)
    narrow = docs.select(F.struct(*others).alias("row"), row.alias("doc"),
                         F.size(F.split(text_column, "\n")).alias("lines"))
    joined = narrow.join(rebuilt, "doc", "left")
    text = F.when(F.col("lines") > 0, F.coalesce("text", F.lit(""))).alias(text_column)
    counts = {"n_lines": F.greatest("lines", F.lit(0)), "n_kept": F.coalesce("n_kept", F.lit(0))} if counted else {}
    return joined.select(
        *(text if name == text_column else F.col("row")[name].alias(name) for name in docs.columns if name not in counts),
        *(count.alias(name) for name, count in counts.items()),
    )
