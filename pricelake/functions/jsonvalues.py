"""JSON decoding of payloads with Spark's variant type.

Payloads are parsed once into a ``VARIANT``; objects are then viewed as
``map<string, variant>`` so that members can be exploded and looked up by
exact key, with no JSON-path escaping.  Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_MAP = "map<string,variant>"
STRING_START = r'^[ \t\r\n]*"'

# Only documents beyond this size can be too large for one variant.
LARGE_BYTES = 16 * 1024 * 1024

# With these, from_json accepts what parsing to a variant does.
AS_VARIANT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}

# Payload kinds reported by the decoder.
INVALID = "invalid"
OBJECT = "object"
ENCODED_OBJECT = "encoded_object"
OTHER = "other"


def as_object(v: Column) -> Column:
    """The members of a JSON object as a map; NULL for any other value."""
    return F.try_variant_get(v, "$", OBJECT_MAP)


def members_one_by_one(text: Column) -> Column:
    """The members of a JSON object, each parsed by itself; NULL for other text.

    For documents that exceed what one variant can hold.  A member that exceeds it
    even so raises an error that names it.
    """
    parsed = F.from_json(text, OBJECT_MAP, AS_VARIANT)
    sizes = F.transform(F.map_entries(F.from_json(text, "map<string,string>", AS_VARIANT)), lambda member: F.struct(
        F.octet_length(member["value"]).alias("size"), member["key"].alias("key")))
    largest = F.array_max(sizes)["key"]
    too_large = F.raise_error(F.concat(F.lit("payload member is too large to parse: "), largest)).cast(OBJECT_MAP)
    # Sorted by name and place, the last of each run of equal names counts.
    members = F.transform(F.map_entries(parsed), lambda member, at: F.struct(
        member["key"].alias("key"), at.alias("at"), member["value"].alias("value")))
    places = F.array_sort(F.transform(members, lambda member: F.struct(member["key"].alias("key"), member["at"].alias("at"))))
    last = F.transform(F.array(places), lambda all_: F.filter(
        all_, lambda member, at: ~member["key"].eqNullSafe(F.get(all_, at + 1)["key"])))
    found = F.transform(F.array(members), lambda all_: F.map_from_entries(F.transform(
        F.get(last, F.lit(0)), lambda member: F.struct(member["key"], F.get(all_, member["at"])["value"]))))
    return F.when(parsed.isNotNull(), F.get(found, F.lit(0))).when(largest.isNotNull(), too_large)


def _large_text(text: Column) -> Column:
    """A valid document too large for one variant as text, a JSON string decoded; else NULL."""
    whole = F.concat(F.lit('{"whole":'), text, F.lit("}"))
    return F.when((F.octet_length(text) > LARGE_BYTES) & F.try_parse_json(text).isNull(),
                  F.from_json(whole, "struct<whole:string>", AS_VARIANT)["whole"])


def is_json(text: Column) -> Column:
    """Whether text is valid JSON, of any size."""
    return F.try_parse_json(text).isNotNull() | _large_text(text).isNotNull()


def object_members(text: Column) -> Column:
    """The members of a JSON object of any size as a map; NULL for other text."""
    large = (F.octet_length(text) > LARGE_BYTES) & F.try_parse_json(text).isNull()
    return F.when(large, members_one_by_one(text)).otherwise(as_object(F.try_parse_json(text)))


def is_object(text: Column) -> Column:
    """Whether text is a JSON object, of any size."""
    large = _large_text(text).isNotNull() & text.rlike(r"^[ \t\r\n]*\{")
    return as_object(F.try_parse_json(text)).isNotNull() | large


def oversized_member(text: Column, name: str) -> Column:
    """The JSON text of a member that is an object, when the document is too large for one variant; else NULL."""
    large = (F.octet_length(text) > LARGE_BYTES) & F.try_parse_json(text).isNull()
    return F.when(large, F.to_json(F.from_json(text, f"struct<`{name}`:{OBJECT_MAP}>", AS_VARIANT)[name]))


def document_text(text: Column) -> Column:
    """The payload's text, or the text inside it when it is a JSON string."""
    inner = F.coalesce(F.try_variant_get(F.try_parse_json(text), "$", "string"), _large_text(text))
    return F.when(text.rlike(STRING_START), inner).otherwise(text)


def numbers_as_strings(text: Column) -> Column:
    """JSON text in which members that are numbers have become strings.

    Parsing a number loses how it was written (``0.0``, ``1e-06``); a string keeps it.
    """
    # With escaped backslashes and quotes as code points, a string ends at the next quote.
    plain = F.replace(text, F.lit("\\\\"), F.lit("\\u005c"))
    plain = F.replace(plain, F.lit('\\"'), F.lit("\\u0022"))
    number_member = r'((")[^"]*+"\s*+:\s*+)(-?[0-9][0-9.eE+-]*+)'
    return F.regexp_replace(plain, number_member + r'|("[^"]*+")', "$1$2$3$2$4")


def decode_payload(text: Column) -> tuple[Column, Column]:
    """Decode payload text, decoding once more when it is a JSON string.

    Returns ``(kind, members)``: kind is one of invalid, object,
    encoded_object or other; members is the decoded object as a map, or
    NULL unless the payload decodes to an object.
    """
    first = F.try_parse_json(text)
    # A valid JSON document whose first token is a quote is a JSON string.
    is_string = text.rlike(STRING_START)
    value = F.when(is_string, F.try_parse_json(F.try_variant_get(first, "$", "string"))).otherwise(first)
    # Small documents, nearly all, are parsed without the steps that large ones need.
    large = F.octet_length(text) > LARGE_BYTES
    document = document_text(text)
    members = F.when(large, object_members(document)).otherwise(as_object(value))
    valid = F.when(large, is_json(document)).otherwise(value.isNotNull())
    kind = (
        F.when(members.isNotNull(), F.when(is_string, F.lit(ENCODED_OBJECT)).otherwise(F.lit(OBJECT)))
        .when(valid, F.lit(OTHER))
        .otherwise(F.lit(INVALID))
    )
    return kind, members
