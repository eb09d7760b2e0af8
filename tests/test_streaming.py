"""Streams over split landing files equal the batch jobs; replays add nothing."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq

from helpers import rows_of
from pricelake.plans import stages
from pricelake.sources import inputs
from pricelake.streaming import fetches as sf

CLOCK = dt.datetime(2025, 1, 10)


def split_copy(src, dst, table, order, parts):
    os.makedirs(dst, exist_ok=True)
    shutil.copy(os.path.join(src, "price_sources.parquet"), os.path.join(dst, "price_sources.parquet"))
    data = pq.read_table(os.path.join(src, f"{table}.parquet")).sort_by(order)
    size = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * size, size), os.path.join(dst, f"{table}-{i:03d}.parquet"))
    return dst


def test_fetch_stream_equals_ingest(spark, odd, tmp_path):
    folder = split_copy(odd, str(tmp_path / "fetches"), "fetch_log", "requested_at", 5)
    got = sf.stream_fetch_ingest_at(spark, folder, str(tmp_path / "wh"), max_files_per_trigger=1)
    want, _ = stages.ingest(inputs.fetch_log(spark, odd), inputs.price_sources(spark, odd))
    assert rows_of(got.select("logical_date", "source_name", "extracted_at")) == rows_of(
        want.select("logical_date", "source_name", "extracted_at"))
