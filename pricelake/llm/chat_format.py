"""Conversations written as training text, with the spans that a model learns from.

A message's content is a list of typed parts: text, images, audio and documents.  A
*visitor* for each type flattens a part into text: texts are escaped, attachments become a
placeholder, and their references and the number of tokens that a model puts in the
placeholder's stead are recorded in the same order.

Every message is written as ``<|im_start|>role<|im_sep|>content<|im_end|>``.  The output is a
list of segments, each learned or not; joined, they are the whole conversation.  Only the
content of assistants is learned.

Control strings inside a text (these and those of other common templates, which tokenizers
may know as well) get a backslash after their first character, as in ``<\\|im_end|>``.
One that has backslashes there already gets one more, so removing one restores every text.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

#: Patterns of control strings: their first character and what follows it.
CONTROL = ((r"<", r"\|"), (r"<", r"/?s>"), (r"\[", r"/?INST\]"))
_PLAIN = "|".join(rf"(?<={first})(?=\\*+{rest})" for first, rest in CONTROL)
_ESCAPED = "|".join(rf"(?<={first})\\(?=\\*+{rest})" for first, rest in CONTROL)

#: What a message holds.  Every part has a type; other fields depend on it and may be null.
CONTENT = (
    "array<struct<type: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>>"
)


class Rates(NamedTuple):
    """How many tokens a model makes of an attachment."""

    image_patch: int = 28  # pixels on each side of what becomes one token
    audio_per_second: float = 25.0
    document_page: int = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "")


def _image_tokens(part: Column, rates: Rates) -> Column:
    return F.ceil(part["width"] / rates.image_patch) * F.ceil(part["height"] / rates.image_patch)


def _audio_tokens(part: Column, rates: Rates) -> Column:
    return F.ceil(part["seconds"] * rates.audio_per_second)


def _document_tokens(part: Column, rates: Rates) -> Column:
    return part["pages"] * rates.document_page


ATTACHMENTS: dict[str, Callable[[Column, Rates], Column]] = {
    "image": _image_tokens, "audio": _audio_tokens, "document": _document_tokens,
}


def _written(part: Column) -> Column:
    """A part as text; one of an unknown type is a placeholder for a file."""
    placeholder = F.when(part["type"].isin(*ATTACHMENTS), part["type"]).otherwise("file")
    return F.when(_is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), placeholder, F.lit("|>")))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _attachment(part: Column, rates: Rates) -> Column:
    tokens = F.coalesce(*(F.when(part["type"] == kind, count(part, rates)) for kind, count in ATTACHMENTS.items()), F.lit(1))
    return F.struct(part["type"].alias("type"), part["reference"].alias("reference"), tokens.cast("long").alias("tokens"))


def text_content(text: Column) -> Column:
    """A plain text as a message's content."""
    fields = {"type": F.lit("text"), "text": text}
    names = [field.split(":")[0].strip() for field in CONTENT[len("array<struct<"):-2].split(", ")]
    return F.array(F.struct(*(fields.get(name, F.lit(None)).alias(name) for name in names))).cast(CONTENT)


def format_conversations(messages: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", content_column: str = "content",
                         rates: Rates = Rates()) -> DataFrame:
    """One row per conversation: its id, ``segments``, ``attachments`` and ``attachment_tokens``.

    ``segments`` are structs of ``text`` and ``learned``.  ``attachments`` lists ``type``,
    ``reference`` and ``tokens`` in the order of the placeholders; one whose size is unknown
    counts as a single token.  Messages come by turn, those without one first; messages of the
    same turn by role and text, repeated ones each.  A null role, content or text counts as an
    empty one.
    """
    role, content = F.coalesce(F.col(role_column), F.lit("")), F.col(content_column)
    written = F.coalesce(F.array_join(F.transform(content, _written), ""), F.lit(""))
    attached = F.coalesce(
        F.transform(F.filter(content, lambda part: ~_is_text(part)), lambda part: _attachment(part, rates)),
        F.array().cast("array<struct<type: string, reference: string, tokens: bigint>>"),
    )
    message = F.struct(F.col(turn_column).alias("turn"), role.alias("role"), written.alias("text"), attached.alias("attached"))
    chats = messages.select(F.col(id_column).alias("id"), message.alias("message")).groupBy("id").agg(
        F.array_sort(F.collect_list("message")).alias("messages"))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def segments(message: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(START), escape(message["role"]), F.lit(SEPARATOR)), F.lit(False)),
            segment(message["text"], message["role"] == LEARNED_ROLE),
            segment(F.lit(END), F.lit(False)),
        )

    attachments = F.flatten(F.col("messages.attached"))
    return chats.select(
        F.col("id").alias(id_column), F.flatten(F.transform("messages", segments)).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, found: n + found["tokens"]).alias("attachment_tokens"),
    )


def whole_text(segments: Column) -> Column:
    """The conversation as one text."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """What a model learns to write, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def read_messages(text: Column) -> Column:
    """The messages behind a conversation's text: structs of ``role`` and ``text``.

    Placeholders of attachments stay as they are.
    """
    def message(written: Column) -> Column:
        parts = F.split(F.substring(written, F.lit(len(START) + 1), F.length(written)), rf"\Q{SEPARATOR}\E")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    # The last end leaves an empty rest.
    return F.transform(F.filter(F.split(text, rf"\Q{END}\E"), lambda written: written != ""), message)
