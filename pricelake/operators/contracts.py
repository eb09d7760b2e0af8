"""Table constraints of silver and gold, checked before every write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.groups import dealt_by_key
from pricelake.schemas import GOLD_KEY, SILVER_KEY

RULES = ["null_required", "currency_too_long", "price_out_of_range", "pct_out_of_range", "duplicate_key"]

PRICE_LIMIT = 10 ** 10
PCT_LIMIT = 10 ** 6
CURRENCY_MAX_LEN = 10


class ContractViolation(ValueError):
    """A batch breaks a table constraint; nothing was written."""


def _flag_count(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _too_big(cols, limit) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.abs(F.col(c)) >= F.lit(limit), F.lit(False))
    return cond


def _any_null(cols) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


TABLES = {
    "silver": {
        "key": SILVER_KEY,
        "required": SILVER_KEY + ["price"],
        "prices": ["price"],
        "pcts": [],
    },
    "gold": {
        "key": GOLD_KEY,
        "required": GOLD_KEY,
        "prices": ["avg_price", "min_price", "max_price"],
        "pcts": ["volatility_pct", "daily_change_pct"],
    },
}


def _row_level(spec: dict) -> list:
    return [
        _flag_count(_any_null(spec["required"])).alias("null_required"),
        _flag_count(F.coalesce(F.length("vs_currency") > CURRENCY_MAX_LEN, F.lit(False))).alias("currency_too_long"),
        _flag_count(_too_big(spec["prices"], PRICE_LIMIT)).alias("price_out_of_range"),
        _flag_count(_too_big(spec["pcts"], PCT_LIMIT)).alias("pct_out_of_range"),
    ]


def _per_partition(df: DataFrame, table: str | None, key: list[str], partition_col: str | None) -> DataFrame:
    """Rule counts per partition value, from a count per key.

    Rows are first combined per key, which counts repeated keys as rows
    beyond the first; every key lies in exactly one partition, so the
    second aggregate has one row per partition value.
    """
    rules = _row_level(TABLES[table]) if table else []
    part = [F.first(partition_col).alias("_part")] if partition_col else [F.lit(None).alias("_part")]
    per_key = dealt_by_key(df, key, df.count()).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), *rules, *part)
    names = RULES[:4] if table else []
    return per_key.groupBy("_part").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        *[F.sum(n).cast("bigint").alias(n) for n in names],
        F.sum(F.col("_rows") - 1).cast("bigint").alias("duplicate_key"),
    )


def _totals(parts: list, table: str | None) -> dict:
    names = RULES if table else ["duplicate_key"]
    return {n: sum((p[n] or 0) for p in parts) for n in names}


def _raise_if_broken(totals: dict, table: str) -> None:
    broken = [(r, totals[r]) for r in RULES if totals.get(r)]
    if broken:
        detail = ", ".join(f"{rule}={n}" for rule, n in broken)
        raise ContractViolation(f"{table} batch refused: {detail}")


def violations(df: DataFrame, table: str) -> DataFrame:
    """One row per rule: (rule, violations), every rule listed."""
    spec = TABLES[table]
    per_key = dealt_by_key(df, spec["key"], df.count()).groupBy(*spec["key"]).agg(F.count(F.lit(1)).alias("_rows"), *_row_level(spec))
    summed = per_key.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in RULES[:4]],
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("bigint").alias("duplicate_key"),
    )
    stack = "stack(5, " + ", ".join(f"'{r}', {r}" for r in RULES) + ") as (rule, violations)"
    return summed.selectExpr(stack)


def check_batch(df: DataFrame, table: str | None, key: list[str], partition_col: str) -> dict:
    """Check ``df`` against the constraints of ``table`` (if any) and return
    its row count per partition value, from a written table.

    Raises ContractViolation before anything is written when a rule is
    broken.
    """
    parts = _per_partition(df, table, key, partition_col).collect()
    if table:
        _raise_if_broken(_totals(parts, table), table)
    return {p["_part"]: p["rows"] for p in parts}
