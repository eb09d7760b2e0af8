"""Physical plans: filters reach the scan, partitions are pruned, no Python rows."""

import datetime as dt
from decimal import Decimal

from pricelake import schemas
from pricelake.operators import payloads
from pricelake.operators.contracts import violations
from pricelake.plans import quote_queries, stages
from pricelake.sources import inputs
from pricelake.sources.warehouse import Warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_scan_pushes_timestamp_range(spark, sf001):
    text = plan_text(quote_queries.silver_scan_day(spark, sf001, dt.date(2024, 5, 1)))
    assert "PushedFilters" in text and "source_timestamp" in text.split("PushedFilters")[1][:400]


def test_warehouse_days_prune_partitions(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    wh.silver.create_from(inputs.quote_history(spark, sf001).where("source_timestamp < '2023-01-10'"))
    text = plan_text(wh.silver_days(dt.date(2023, 1, 2), dt.date(2023, 1, 3)))
    assert "source_date" in text.split("PartitionFilters: [")[1][:200]


def test_normalize_runs_without_python(spark, sf001):
    parse = payloads.parsed(payloads.examine(inputs.raw_payloads(spark, sf001), inputs.price_sources(spark, sf001)))
    quotes, _ = stages.normalize(inputs.raw_payloads(spark, sf001), inputs.price_sources(spark, sf001),
                                 dt.datetime(2025, 1, 1))
    for text in (plan_text(parse), plan_text(quotes)):
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in text
    assert "BroadcastHashJoin" in plan_text(parse)


def test_daily_stats_aggregate_map_side(spark, sf001):
    text = plan_text(quote_queries.daily_price_stats(spark, sf001))
    assert text.count("HashAggregate") >= 2 and "partial_sum" in text


def below_last_shuffle(df):
    return plan_text(df).rsplit("Exchange", 1)[1]


# The quotes and the payload in the next three tests are made up.
def made_up_quotes(spark):
    fetched = dt.datetime(2024, 1, 1, 5)
    return spark.createDataFrame([("orvane", "USD", Decimal(price), "pm", fetched, None) for price in (1, 2)], schemas.SILVER)


def test_table_constraints_gather_no_keys_before_the_shuffle(spark):
    assert "HashAggregate" not in below_last_shuffle(violations(made_up_quotes(spark), "silver"))


def test_normalized_quotes_gather_no_keys_before_the_shuffle(spark):
    landed = [(dt.date(2024, 1, 1), "pm", '{"orvane":{"usd":1}}', dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2))]
    source = ("pm", "batch", "price_map", "https://example.invalid", "/quotes", [("orvane", "ORV")], ["usd"], 0.5, 30)
    quotes, _ = stages.normalize(spark.createDataFrame(landed, schemas.LANDING), spark.createDataFrame([source], schemas.SOURCES))
    assert quotes.count() == 1
    assert "HashAggregate" not in below_last_shuffle(quotes)


def test_emptied_days_are_found_without_sorting_all_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = wh.silver._with_partition(made_up_quotes(spark))
    assert "HashAggregate" in plan_text(wh.silver._drop_keys(rows, rows.limit(1), [dt.date(2023, 1, 2)]))


def test_examine_projects_only_needed_columns(spark, sf001):
    ex = payloads.examine(inputs.raw_payloads(spark, sf001), inputs.price_sources(spark, sf001))
    text = plan_text(payloads.refused_versions(ex))
    assert "landed_at" not in text.split("ReadSchema")[1][:300]


def test_bronze_date_filter_reaches_landing_scan(spark, sf001):
    from pricelake.plans import landing_queries

    text = plan_text(landing_queries.bronze_scan_date(spark, sf001, dt.date(2024, 7, 1)))
    assert "logical_date" in text.split("PushedFilters")[1][:300]


def test_layered_table_reads_base_with_pushdown(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    wh.silver.on_base(inputs.quote_history(spark, sf001))
    text = plan_text(wh.silver_days(dt.date(2023, 3, 1), dt.date(2023, 3, 2)))
    assert "source_timestamp" in text.split("PushedFilters")[1][:400]


def sorted_columns(plan) -> set[str]:
    """Names of the columns that some sort of the plan carries."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return sorted_columns(plan.initialPlan())
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    own = {plan.output().apply(i).name() for i in range(plan.output().size())} if plan.nodeName() == "Sort" else set()
    return own.union(*map(sorted_columns, children))
