"""The fields and value types that payloads consist of."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.operators.catalog import KNOWN_SHAPES
from pricelake.operators.joins import join_small
from pricelake.schemas import VERSION_KEY

INVALID = "invalid"
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def _no_constant(name: str):
    raise ValueError(name)


def fields(text: str, by_coin: bool) -> set[tuple[str, str]]:
    """All (path, type) pairs of a document; with ``by_coin``, its outermost names count as one."""
    try:
        value = json.loads(text, parse_constant=_no_constant)
        if isinstance(value, str):
            value = json.loads(value, parse_constant=_no_constant)
    except ValueError:
        return {("$", INVALID)}
    found, open_values = set(), [("$", value)]
    while open_values:
        path, value = open_values.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            open_values += ((f"{path}.*" if by_coin and path == "$" else f"{path}.{name}", inner) for name, inner in value.items())
        elif isinstance(value, list):
            open_values += ((f"{path}[]", inner) for inner in value)
    return found


def _fields(text: Column, by_coin: Column) -> Column:
    """Paths can be of any depth, which column functions can't follow."""
    @F.arrow_udf("array<struct<path: string, type: string>>")
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))
        for texts, flags in batches:
            rows = ([{"path": path, "type": name} for path, name in fields(text.as_py(), flag.as_py())]
                    for text, flag in zip(texts, flags, strict=True))
            yield pa.array(rows, kind)

    return found(text, by_coin)


def field_spans(landing: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source, path and type: how many versions have it, and when they were first and last fetched."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    other = ~F.coalesce(F.col("shape").isin(*KNOWN_SHAPES), F.lit(False))
    rows = join_small(landing, sources.select("source_name", other.alias("other_shape")), "source_name", "left")
    by_coin = ~F.coalesce("other_shape", F.lit(False))
    found = rows.select(*VERSION_KEY, F.explode(_fields(F.col("raw_json_payload"), by_coin)).alias("field")).select(*VERSION_KEY, "field.*")
    return found.distinct().groupBy("source_name", "path", "type").agg(
        F.count("*").alias("versions"), F.min("extracted_at").alias("first_seen"), F.max("extracted_at").alias("last_seen"))
