"""Price values inside payloads: type tests, provider filters and decimal cast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.jsonvalues import as_object
from pricelake.schemas import PRICE

# A numeric string: optional sign, digits with an optional point, optional
# exponent, surrounding white space allowed.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Prices must stay below this magnitude to fit decimal(20,10).
PRICE_LIMIT = 1e10

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def as_double(p: Column) -> Column:
    """The nearest double of a numeric price (number or numeric string)."""
    return F.try_variant_get(p, "$", "double")


def describe(p: Column, t: Column) -> Column:
    """The facts about a price value that the filters need, computed once
    from its value ``p`` and its already computed type name ``t``:
    struct<t, num: double (numbers and strings), txt: string (strings and
    booleans), size: int (arrays and objects)>."""
    return F.struct(
        t.alias("t"),
        F.when(is_number_type(t) | (t == "STRING"), F.try_variant_get(p, "$", "double")).alias("num"),
        F.when((t == "STRING") | (t == "BOOLEAN"), F.try_variant_get(p, "$", "string")).alias("txt"),
        F.when(t.startswith("ARRAY"), F.size(F.try_variant_get(p, "$", "array<variant>")))
        .when(t.startswith("OBJECT"), F.size(as_object(p))).alias("size"),
    )


def is_number_type(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def described_falsy(p: Column, info: Column) -> Column:
    """is_falsy from a ``describe`` struct."""
    t = info["t"]
    return (
        p.isNull()
        | (t == "VOID")
        | ((t == "BOOLEAN") & (info["txt"] == "false"))
        | (is_number_type(t) & (info["num"] == 0))
        | ((t == "STRING") & (info["txt"] == ""))
        | ((t.startswith("ARRAY") | t.startswith("OBJECT")) & (info["size"] == 0))
    )


def described_numeric(info: Column) -> Column:
    """is_numeric from a ``describe`` struct."""
    t = info["t"]
    return is_number_type(t) | ((t == "STRING") & F.coalesce(info["txt"].rlike(NUMERIC_TEXT), F.lit(False)))


def described_overflow(info: Column) -> Column:
    return ~(F.abs(info["num"]) < F.lit(PRICE_LIMIT))


def described_price(info: Column) -> Column:
    d = info["num"]
    return F.when(F.abs(d) < F.lit(PRICE_LIMIT), d.cast(PRICE))


def to_price(p: Column) -> Column:
    """Numeric price -> nearest double -> decimal(20,10), half away from zero."""
    d = as_double(p)
    return F.when(F.abs(d) < F.lit(PRICE_LIMIT), d.cast(PRICE))
