"""Exact decimal arithmetic for the gold metrics.

Averages and percentages are computed on integer units (prices in units of
1e-10) and rounded once, half away from zero, with an integer correction
step.  The result is exact for any group size, unlike a decimal division
whose intermediate scale shrinks as operands grow.

Each step is its own projection, so every intermediate is computed once
and the generated code stays small enough for whole-stage codegen.
"""

from __future__ import annotations

import itertools
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricelake.schemas import PCT, PRICE

WIDE = "decimal(38,0)"
FULL_PCT = DecimalType(30, 4)
PCT_LIMIT_UNITS = Decimal(10) ** 10  # 10^6 percent in units of 1e-4

_names = itertools.count()


def price_units(price: Column) -> Column:
    """decimal(20,10) price as an integer count of 1e-10 units."""
    return (price * F.lit(Decimal("1E10"))).cast("decimal(21,0)")


def with_round_div(df: DataFrame, out: str, num: Column, den: Column) -> DataFrame:
    """Add ``out`` = num / den rounded to an integer, half away from zero.

    NULL where den is 0 or NULL.
    """
    p = f"_rd{next(_names)}_"
    df = df.withColumn(p + "n", num.cast(WIDE)).withColumn(p + "d", den.cast(WIDE))
    n, d = F.col(p + "n"), F.col(p + "d")
    df = df.withColumn(p + "t", (F.abs(n) * F.lit(2) + F.abs(d)).cast(WIDE)).withColumn(
        p + "b", F.when(d != 0, (F.abs(d) * F.lit(2)).cast(WIDE)))
    t, b = F.col(p + "t"), F.col(p + "b")
    df = df.withColumn(p + "g", F.floor(F.try_divide(t, b)).cast(WIDE))
    g = F.col(p + "g")
    df = df.withColumn(p + "r", (t - g * b).cast(WIDE))
    r = F.col(p + "r")
    q = F.when(r < 0, g - F.lit(1)).when(r >= b, g + F.lit(1)).otherwise(g)
    signed = F.when((F.signum(n) * F.signum(d)) < 0, -q).otherwise(q).cast(WIDE)
    df = df.withColumn(out, signed)
    return df.drop(*[p + s for s in "ndtbgr"])


def units_to_price(units: Column) -> Column:
    return (units.cast("decimal(21,0)") * F.lit(Decimal("1E-10"))).cast(PRICE)


def units_to_pct(units: Column, what: str, in_full: bool = False) -> Column:
    """Percent units (1e-4) to decimal(10,4), where out-of-range values fail, or
    to decimal(30,4), which holds any change between two prices."""
    if in_full:
        return (units.cast("decimal(30,0)") * F.lit(Decimal("1E-4"))).cast(FULL_PCT)
    checked = F.when(
        F.abs(units) >= F.lit(PCT_LIMIT_UNITS),
        F.raise_error(F.concat(F.lit(f"{what} out of range for decimal(10,4): "), units.cast("string"))),
    ).otherwise(units)
    return (checked.cast("decimal(21,0)") * F.lit(Decimal("1E-4"))).cast(PCT)


def with_mean(df: DataFrame, out: str, sum_units: str = "sum_units", n: str = "quotes") -> DataFrame:
    """Exact mean price (rounded half away from zero to 10 places)."""
    tmp = f"_mean{next(_names)}"
    df = with_round_div(df, tmp, F.col(sum_units), F.col(n))
    return df.withColumn(out, units_to_price(F.col(tmp))).drop(tmp)


def with_volatility(df: DataFrame, out: str, lo: str = "min_price", hi: str = "max_price",
                    in_full: bool = False) -> DataFrame:
    """(max - min) * 100 / min to 4 places; NULL when the minimum is 0."""
    tmp = f"_vol{next(_names)}"
    lo_u, hi_u = price_units(F.col(lo)), price_units(F.col(hi))
    df = with_round_div(df, tmp, (hi_u - lo_u).cast(WIDE) * F.lit(1000000), lo_u)
    value = F.when(F.col(lo) != 0, units_to_pct(F.col(tmp), "volatility_pct", in_full))
    return df.withColumn(out, value).drop(tmp)


def with_change(df: DataFrame, out: str, prev: str = "prev_avg_price", sum_units: Column | None = None,
                n: Column | None = None, unstorable: str = "fail") -> DataFrame:
    """(exact mean - prev) * 100 / prev to 4 places; 0 when prev is NULL or 0.

    A change of magnitude 10^6 or more cannot be stored: it fails the query
    (``unstorable='fail'``), becomes NULL (``'null'``), or is given in a wider
    type for results that nothing stores (``'full'``).
    """
    tmp, pu = f"_chg{next(_names)}", f"_pu{next(_names)}"
    s = F.col("sum_units") if sum_units is None else sum_units
    cnt = F.col("quotes") if n is None else n
    df = df.withColumn(pu, (cnt.cast(WIDE) * price_units(F.col(prev))).cast(WIDE))
    df = with_round_div(df, tmp, (s.cast(WIDE) - F.col(pu)).cast(WIDE) * F.lit(1000000), F.col(pu))
    in_full = unstorable == "full"
    pct = units_to_pct(F.col(tmp), "daily_change_pct", in_full)
    if unstorable == "null":
        pct = F.when(F.abs(F.col(tmp)) < F.lit(PCT_LIMIT_UNITS), pct)
    value = F.when(F.col(prev).isNull() | (F.col(prev) == 0), F.lit(0).cast(FULL_PCT if in_full else PCT)).otherwise(pct)
    return df.withColumn(out, value).drop(tmp, pu)
