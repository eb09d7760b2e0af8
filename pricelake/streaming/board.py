"""A board of current prices and their change over 24 hours, kept up to date while payloads land.

Only quotes that can still matter are kept: those of the 24 hours before each coin's newest
quote, and the latest one before them.  Newer quotes only move that span forward, so what was
dropped is never needed again, and the result doesn't depend on the order of arrival.

Every micro-batch writes the kept quotes anew as one version, whose size depends on the
coins and not on the history.  Readers use the latest complete version.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.exact import price_units, units_to_pct, with_round_div
from pricelake.plans.stages import normalize
from pricelake.session import scratch_path
from pricelake.sources import inputs
from pricelake.streaming.landing import LANDING_FILES, read_landing_stream, run_stream

COIN = ["coin_id", "vs_currency"]
QUOTES = "coin_id string, vs_currency string, quoted_at timestamp_ntz, source_name string, price decimal(20,10)"


def _day_before(moment: Column) -> Column:
    return moment - F.expr("INTERVAL 24 HOURS")


def recent_quotes(quotes: DataFrame) -> DataFrame:
    """The quotes that the board needs, one per coin, currency and instant: the first source's."""
    instants = quotes.groupBy(*COIN, "quoted_at").agg(F.min(F.struct("source_name", "price")).alias("quote"))
    newest = instants.groupBy(*COIN).agg(F.max("quoted_at").alias("newest"))
    aged = instants.join(newest, COIN).withColumn("old", F.col("quoted_at") <= _day_before(F.col("newest")))
    before = aged.where("old").groupBy(*COIN).agg(F.max(F.struct("quoted_at", "quote")).alias("last")).select(*COIN, "last.*")
    return aged.where("not old").select(*COIN, "quoted_at", "quote").unionByName(before).select(*COIN, "quoted_at", "quote.*")


def price_board(recent: DataFrame) -> DataFrame:
    """Current price, price 24 hours before and change in percent, from :func:`recent_quotes`."""
    quote = F.struct("quoted_at", "source_name", "price")
    rows = recent.groupBy(*COIN).agg(F.max(quote).alias("now"), F.min(quote).alias("first"))
    before = F.when(F.col("first.quoted_at") <= _day_before(F.col("now.quoted_at")), F.col("first"))
    rows = rows.select(*COIN, "now.price", "now.source_name", "now.quoted_at", before["price"].alias("price_before"), before["quoted_at"].alias("before_at"))
    now, then = price_units(F.col("price")), price_units(F.col("price_before"))
    changed = with_round_div(rows, "change", (now - then).cast("decimal(30,0)") * F.lit(1000000), then)
    return changed.withColumn("change_pct", units_to_pct(F.col("change"), "change_pct", in_full=True)).drop("change")


class PriceBoard:
    """Keeps the board under ``root`` current from landing micro-batches.

    A batch that is replayed after a failure adds the quotes that it added before, which
    changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, sources: DataFrame):
        self.spark = spark
        self.sources = sources
        self.path = os.path.join(root, "recent_quotes")
        self._written: list[str] = []

    def recent(self) -> DataFrame:
        """Quotes of the latest complete version."""
        files, root = self._files(self.path)
        found = [status.getPath().getName() for status in files.listStatus(root)] if files.exists(root) else []
        complete = [name for name in found if files.exists(self._files(f"{self.path}/{name}/_SUCCESS")[1])]
        if not complete:
            return self.spark.createDataFrame([], QUOTES)
        return self.spark.read.schema(QUOTES).parquet(f"{self.path}/{max(complete)}")

    def read(self) -> DataFrame:
        """The board as of the last finished batch."""
        return price_board(self.recent())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        quotes, _ = normalize(batch, self.sources)
        new = quotes.where("price > 0").withColumnRenamed("source_timestamp", "quoted_at")
        kept = recent_quotes(self.recent().unionByName(new.select(*COIN, "quoted_at", "source_name", "price")))
        version = f"{self.path}/{batch_id:012d}"
        files, path = self._files(version)
        if not files.exists(path):  # else a stopped run has begun it
            self._written.append(version)
        kept.write.mode("append").parquet(version)
        if len(self._written) > 2:  # whoever reads the version before this one can finish
            files.delete(self._files(self._written.pop(0))[1], True)

    def _files(self, path: str):
        """The file system that holds ``path``, and the path as it takes it."""
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm_path


def live_price_board_at(spark: SparkSession, folder: str, root: str | None = None, pattern: str = LANDING_FILES,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing files in ``folder`` into the board under ``root``, resuming where it stopped."""
    root = root or scratch_path(spark, "price-board")
    board = PriceBoard(spark, root, inputs.price_sources(spark, folder))
    run_stream(read_landing_stream(spark, folder, pattern, max_files_per_trigger), board, os.path.join(root, "_checkpoint"))
    return board.read()


def live_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prices and their change over 24 hours, from the landing log read as a stream."""
    return live_price_board_at(spark, data_dir)
