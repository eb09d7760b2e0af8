"""Keyed upserts: idempotent, keep unrelated rows, rewrite only touched partitions."""

import datetime as dt
import os
import shutil
from decimal import Decimal as D

import pytest

from pricelake import schemas
from pricelake.sources.warehouse import Table, Warehouse

T = dt.datetime


# Quote rows in these tests are made up.
def silver_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.SILVER)


def files_under(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.path.getmtime(p)
    return out


def test_upsert_replaces_keys_and_keeps_others(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.silver.upsert(silver_rows(spark, [
        ("a", "USD", D("1"), "s", T(2024, 1, 1, 1), T(2024, 1, 2)),
        ("b", "USD", D("2"), "s", T(2024, 1, 1, 2), T(2024, 1, 2)),
        ("c", "USD", D("3"), "s", T(2024, 1, 5, 2), T(2024, 1, 6)),
    ]))
    untouched_before = files_under(os.path.join(scratch, "silver", "source_date=2024-01-05"))
    batch = silver_rows(spark, [("a", "USD", D("9"), "s", T(2024, 1, 1, 1), T(2024, 1, 3))])
    assert wh.silver.upsert(batch) == [dt.date(2024, 1, 1)]
    wh.silver.upsert(batch)
    got = sorted((r.coin_id, r.price + 0, r.processed_timestamp) for r in wh.silver.read().collect())
    assert got == [("a", D(9), T(2024, 1, 3)), ("b", D(2), T(2024, 1, 2)), ("c", D(3), T(2024, 1, 6))]
    assert files_under(os.path.join(scratch, "silver", "source_date=2024-01-05")) == untouched_before


def test_empty_batch_writes_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.silver.upsert(silver_rows(spark, [])) == []
    assert not wh.silver.exists()


def test_latest_version_wins_regardless_of_arrival(spark, scratch):
    wh = Warehouse(spark, scratch)
    new = spark.createDataFrame([(dt.date(2024, 1, 1), "s", "{\"v\":2}", T(2024, 1, 2, 5))], schemas.BRONZE)
    old = spark.createDataFrame([(dt.date(2024, 1, 1), "s", "{\"v\":1}", T(2024, 1, 2, 1))], schemas.BRONZE)
    wh.bronze.upsert(new, how="latest", order="extracted_at")
    wh.bronze.upsert(old, how="latest", order="extracted_at")
    rows = wh.bronze.read().collect()
    assert [(r.raw_json_payload, r.extracted_at) for r in rows] == [("{\"v\":2}", T(2024, 1, 2, 5))]


def test_missing_table_reads_empty(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.gold.read().count() == 0
    assert wh.gold.read().columns == [f.name for f in schemas.GOLD.fields]


def test_a_stopped_write_loses_no_row(spark, scratch, monkeypatch):
    def bronze(source, day):
        return spark.createDataFrame([(dt.date(2024, 1, day), source, "{}", dt.datetime(2024, 1, 9))], schemas.BRONZE)

    Warehouse(spark, scratch).bronze.upsert(bronze("old", 1).union(bronze("old", 2)))

    def stopped(table, rows):
        shutil.rmtree(f"{scratch}/bronze/logical_date=2024-01-01")  # as when the new day hasn't taken the old one's place
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        wh = Warehouse(spark, scratch)
        patched.setattr(Table, "_overwrite", stopped)
        wh.bronze.upsert(bronze("new", 1))
    for _ in range(2):
        stored = Warehouse(spark, scratch).bronze.read().collect()
        assert sorted((r.source_name, r.logical_date.day) for r in stored) == [("new", 1), ("old", 1), ("old", 2)]
    Warehouse(spark, scratch).bronze.upsert(bronze("newer", 1))
    assert Warehouse(spark, scratch).bronze.read().count() == 4
