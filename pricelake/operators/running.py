"""Running totals over long sequences, split into even blocks.

A window hands all rows of a key to one task.  Here rows are dealt by range of key and order
together, so a key with very many rows spreads over blocks of even size.  Windows run within
the blocks and over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import materialize


def in_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` written once, with the number of their ``block`` in the given order."""
    return materialize(rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id()), "blocks")


def with_running(blocks: DataFrame, key: list[str], order: list[str], how: Callable[[Column], Column],
                 merge: Callable[[Column, Column], Column], **columns: Column) -> DataFrame:
    """Adds ``how`` (such as F.sum) of each of ``columns`` over the key's rows so far, this one included.

    ``blocks`` come from :func:`in_blocks`, by ``key`` and then ``order``.  ``merge`` combines the
    results of two neighbouring stretches, of which neither is null.
    """
    within = Window.partitionBy(*key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summaries = blocks.groupBy(*key, "block").agg(*(how(column).alias(name) for name, column in columns.items())).select(
        *key, "block", *(how(F.col(name)).over(earlier).alias(f"earlier_{name}") for name in columns))
    own = blocks.select("*", *(how(column).over(within).alias(name) for name, column in columns.items()))

    def total(name: str) -> Column:
        here, before = F.col(name), F.col(f"earlier_{name}")
        return F.when(here.isNull(), before).when(before.isNull(), here).otherwise(merge(here, before)).alias(name)

    return own.join(summaries, [*key, "block"]).select(*blocks.columns, *map(total, columns))
