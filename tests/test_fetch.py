"""The fetcher with scripted transports and a fake sleep, and the replay of recorded runs."""

import datetime as dt
import json
import threading

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import model
from pricelake import schemas
from pricelake.plans.fetch_jobs import fetch_and_store, fetch_to_bronze
from pricelake.sources.http import Response, _fetch_partition, deal_out, fetch, planned_requests
from pricelake.sources.warehouse import Warehouse

BATCH_URL = "https://example.invalid/simple/price?ids=bitcoin,ethereum&vs_currencies=usd,eur"
COIN_URL = "https://example.invalid/assets/"
THEN = dt.datetime(2024, 1, 2)


# The URLs and response bodies in this file are made up for the test.
def script(responses):
    """A transport that answers from a fixed list of (status, body) per URL."""
    def transport(request, timeout):
        answers = responses[request.url]
        status, body = answers[min(request.attempt, len(answers)) - 1]
        return Response(status, body, None if status == 200 else f"{status} Error for url: {request.url}", THEN)

    return transport


def requests():
    per_asset = [dict(run_id=1, source_name="ar", request_style="per_asset", request_seq=seq, asset_id=coin, url=COIN_URL + coin,
                      sleep_seconds=wait) for seq, (coin, wait) in enumerate([("bitcoin", 0.7), ("ethereum", 0.7), ("solana", None)])]
    batch = dict(run_id=2, source_name="pm", request_style="batch", request_seq=0, asset_id=None, url=BATCH_URL, sleep_seconds=1.2)
    return [r | dict(logical_date=dt.date(2024, 1, 1)) for r in [*per_asset, batch]]


def run_partition(responses):
    """Attempts as (source, request, attempt, error), and the waits."""
    sleeps = []
    run = _fetch_partition(script(responses), attempts=2, retry_wait=10.0, timeout=20.0, sleep=sleeps.append)
    rows = [row for batch in run(iter([pa.RecordBatch.from_pylist(requests())])) for row in batch.to_pylist()]
    return [(r["source_name"], r["request_seq"], r["attempt"], r["error"]) for r in rows], sleeps


def test_a_run_ends_at_its_first_failure_after_a_retry():
    rows, sleeps = run_partition({
        BATCH_URL: [(429, '{"status":{"error_code":429}}'), (200, '{"bitcoin":{"usd":1}}')],
        COIN_URL + "bitcoin": [(200, '{"data":{"priceUsd":"1"}}')],
        COIN_URL + "ethereum": [(503, "<html>down</html>")],
    })
    assert [r[:3] for r in rows] == [("ar", 0, 1), ("ar", 1, 1), ("ar", 1, 2), ("pm", 0, 1), ("pm", 0, 2)]
    assert sleeps == [0.7, 0.7, 10.0, 1.2, 10.0]


def test_a_record_that_is_no_object_ends_the_run_at_once():
    rows, sleeps = run_partition({COIN_URL + "bitcoin": [(200, "[1]")], BATCH_URL: [(200, "[1]")]})
    assert [r[:3] for r in rows] == [("ar", 0, 1), ("pm", 0, 1)]
    assert "not a JSON object" in rows[0][3] and rows[1][3] is None and sleeps == [0.7, 1.2]


@pytest.mark.parametrize("body", ["<html>wait</html>", "", None, '{"bitcoin":{"usd":NaN}}'])
def test_response_that_is_not_json_is_retried(body):
    rows, _ = run_partition({BATCH_URL: [(200, body), (200, '{"bitcoin":{"usd":1}}')], COIN_URL + "bitcoin": [(503, None)]})
    assert [r[2] for r in rows if r[0] == "pm"] == [1, 2]
    assert "not JSON" in rows[-2][3] and rows[-1][3] is None


def test_runs_wait_at_the_same_time_but_their_requests_in_turn():
    together = threading.Barrier(8, timeout=20)  # passed only while 8 runs wait
    plan = [dict(requests()[0], run_id=run, request_seq=seq, sleep_seconds=0.0) for run in range(8) for seq in (0, 1)]
    run = _fetch_partition(script({COIN_URL + "bitcoin": [(200, "{}")]}), attempts=2, retry_wait=10.0, timeout=20.0,
                           sleep=lambda seconds: together.wait(), runs_at_once=8)
    rows = [row for batch in run(iter([pa.RecordBatch.from_pylist(plan)])) for row in batch.to_pylist()]
    assert [[r["request_seq"] for r in rows if r["run_id"] == run] for run in range(8)] == [[0, 1]] * 8


def test_a_task_gets_many_runs(spark):
    plan = planned_requests(batch_sources(spark, *"abcdefgh"), dt.date(2024, 1, 1))
    assert plan.select(F.spark_partition_id()).distinct().count() == 1


def batch_sources(spark, *names):
    return spark.createDataFrame([
        (name, "batch", "price_map", "https://example.invalid", "/simple/price",
         [("bitcoin", "BTC"), ("ethereum", "ETH")], ["usd", "eur"], float(wait), 50) for wait, name in enumerate(names)
    ], schemas.SOURCES)


def test_fetched_payloads_reach_bronze_and_bad_ones_leave_it(spark, scratch):
    wh = Warehouse(spark, scratch)
    sources = batch_sources(spark, "pm")
    for body in ['{"bitcoin":{"usd":1}}', "<html>down</html>", None]:
        failed = fetch_and_store(wh, planned_requests(sources, dt.date(2024, 1, 1)), sources, script({BATCH_URL: [(200, body)]}),
                                 sleep=lambda s: None)
        assert [json.loads(r.raw_json_payload) for r in wh.bronze.read().collect()] == [{"bitcoin": {"usd": 1}}]
    assert [(r.source_name, r.logical_date, "not JSON" in r.reason) for r in failed.collect()] == [("pm", dt.date(2024, 1, 1), True)]
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/attempts").count() == 5


def test_tasks_wait_about_equally_long(spark):
    sources = batch_sources(spark, *"abcdefgh")
    for most, waits in ((100, {0, 1, 2, 3, 4, 5, 6, 7}), (4, {7})):
        plan = deal_out(planned_requests(sources, dt.date(2024, 1, 1)), most)
        by_task = plan.groupBy(F.spark_partition_id()).agg(F.sum("sleep_seconds")).collect()
        assert {r[1] for r in by_task} == waits and len(by_task) == min(most, 8)


def test_fetch_job_runs_in_spark(spark):
    rows = fetch(planned_requests(batch_sources(spark, "pm"), dt.date(2024, 1, 1)), sleep=lambda s: None,
                 transport=script({BATCH_URL: [(200, '{"bitcoin":{"usd":1}}')]})).collect()
    assert [(r.source_name, r.url, r.attempt, r.status_code, r.requested_at) for r in rows] == [("pm", BATCH_URL, 1, 200, THEN)]


def replayed(folder):
    """Per successful run: date, source, document and latest request time, following each request in turn."""
    catalog = model.catalog(folder)
    plan = model.request_plan(catalog)
    log = model.load(folder, "fetch_log").sort_values("response_id")
    recorded = {(r.run_id, r.request_seq, r.attempt): r for r in log.itertuples(index=False)}
    for run_id, first in log.groupby("run_id").first().iterrows():
        document, latest, steps = {}, [], plan.get(first.source_name, [])
        per_asset = steps and catalog[first.source_name]["style"] == "per_asset"
        for seq, coin in steps:
            for attempt in (1, 2):
                answer, value = recorded.get((run_id, seq, attempt)), ValueError
                if answer is not None:
                    latest.append(answer.requested_at.to_pydatetime())
                    try:
                        value = model._strict(answer.body) if answer.status_code == 200 else ValueError
                    except (ValueError, TypeError):
                        pass
                if value is not ValueError:
                    break
            if value is ValueError or per_asset and not isinstance(value, dict):
                break
            document = {**document, coin: value.get("data", {})} if per_asset else value
        else:
            if steps:
                yield run_id, first.logical_date, first.source_name, document, max(latest)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recorded_runs_fetched_again(spark, request, scratch, folder):
    folder = request.getfixturevalue(folder)
    landed = model.load(folder, "raw_payloads").sort_values("extracted_at")
    want = {(r.logical_date, r.source_name): (model.decode(r.raw_json_payload), r.extracted_at.to_pydatetime())
            for r in landed.itertuples(index=False)}
    runs = list(replayed(folder))
    for _, day, source, document, at in sorted(runs, key=lambda r: (r[4], r[0])):
        want[day, source] = (model.decode(json.dumps(document)), at)
    wh = Warehouse(spark, scratch)
    got = fetch_to_bronze(spark, folder, wh).collect()
    assert len(got) == len(want)
    assert {(r.logical_date, r.source_name): (model.decode(r.raw_json_payload), r.extracted_at) for r in got} == want
    failed = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/failed_fetches").collect()
    assert {r.run_id for r in failed} | {r[0] for r in runs} == set(model.load(folder, "fetch_log")["run_id"])
    assert len(failed) + len(runs) == len({r.run_id for r in failed} | {r[0] for r in runs}) and all(r.reason for r in failed)
