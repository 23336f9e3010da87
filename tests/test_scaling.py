"""Tests for the query plan properties that let jobs scale to large or skewed tables."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lpad,
    signum,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tests.builders import (
    STORES,
    time_ago,
    row_multiset,
    make_event,
    collect_by_key,
    make_order,
    make_post,
    table,
)
from tillhouse import Warehouse
from tillhouse.catalog import JOBS
from tillhouse.operators import (
    customer_merge,
    customers,
    events,
    joins,
    order_merge,
    redelivery,
)
from tillhouse.plans.defaults import CLOCK
from tillhouse.plans.loading import ALL_ORDER_PARTS
from tillhouse.sources import files

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if not {"target", "landing"} & inspect.signature(job).parameters.keys()
    and name != "compact_tables"
]
ROWS, TASKS = 6_000, 4


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture(scope="module")
def plans(spark, sample):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                READ_ONLY_JOBS,
                pool.map(
                    lambda name: explain_plan(JOBS[name](spark, sample)), READ_ONLY_JOBS
                ),
                strict=True,
            )
        )


@pytest.fixture
def written(monkeypatch):
    """Capture the query plan of every DataFrame written or staged during a test."""
    captured_plans = []
    add_parquet = files.add_parquet
    monkeypatch.setattr(
        files,
        "add_parquet",
        lambda df, *args: captured_plans.append(explain_plan(df))
        or add_parquet(df, *args),
    )
    return captured_plans


def test_read_only_jobs_avoid_cartesian_and_nested_loop_joins(plans):
    assert [
        name
        for name, plan in plans.items()
        if re.search("CartesianProduct|NestedLoopJoin", plan)
    ] == []


def test_read_only_jobs_avoid_python_udfs(plans):
    assert [
        name
        for name, plan in plans.items()
        if re.search("EvalPython|InPandas|InArrow", plan)
    ] == []


@pytest.mark.parametrize(
    "name",
    [
        "nightly_refresh",
        "stream_back_office",
        "cost_history_restatement",
        "order_lookup",
    ],
)
def test_job_writes_avoid_python_udfs_and_cartesian_joins(spark, source, written, name):
    # The payloads are synthetic, and two are deliberately truncated.
    raw_events = [
        make_event("polling", {"id": 1}),
        make_event("polling", '{"id": 2, "customer": {}'),
    ]
    folder = source(
        food_orders=[make_order()],
        feed_events=raw_events,
        api_posts=[make_post("stock", "{"), make_post("invoice", {})],
    )
    JOBS[name](spark, folder)
    assert any("from_json(" in plan for plan in written)
    assert not any(
        re.search("EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan)
        for plan in written
    )


def test_heartbeat_scans_old_events_only_for_inactive_stores(spark, source):
    received_times = {
        "A1": [time_ago(minutes=5), time_ago(days=200)],
        "B2": [time_ago(days=100), time_ago(days=300)],
        None: [time_ago(minutes=1)],
    }
    raw_events = [
        make_event("ping", "", store_code=code, received_at=ts)
        for code, times in received_times.items()
        for ts in times
    ]
    folder = source(
        feed_events=raw_events,
        stores=[*STORES, STORES[0] | {"store_id": 3, "store_code": "C3"}],
    )
    heartbeat_df = JOBS["feed_heartbeat"](spark, folder)
    assert re.search(
        r"PushedFilters: .*LessThan\(received_at,2024-06-18.*In\(store_code, \[B2,C3\]",
        explain_plan(heartbeat_df),
    )
    assert collect_by_key(heartbeat_df, "store_id", "silent_minutes") == {
        None: 1,
        1: 5,
        2: 144_000,
        3: None,
    }


def test_scans_use_predicate_pushdown_and_column_pruning(plans):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at.*LessThan\(created_at",
        plans["weekly_trend"],
    )
    assert (
        "ReadSchema: struct<status:string,total:decimal(12,2),created_at:timestamp>"
        in plans["weekly_trend"]
    )
    assert "payload" not in plans["feed_heartbeat"]


@pytest.mark.parametrize(
    "name", ["combo_tree_flatten", "order_addons_extract", "route_questions"]
)
def test_payload_is_parsed_once_in_jvm_regardless_of_filters(
    spark, sample, written, name
):
    combined_plans = explain_plan(JOBS[name](spark, sample)) + "".join(written)
    assert combined_plans.count("from_json(") == 1
    assert "EvalPython" not in combined_plans


def test_rewritten_orders_are_partition_pruned_by_month(spark, target):
    Warehouse(spark, target).publish(
        food_orders=table(
            "food_orders", [make_order(), make_order(created_at=time_ago(days=200))]
        )
    )
    plan = explain_plan(JOBS["weekly_trend"](spark, target))
    assert re.search(r"PartitionFilters: .*created_month#\d+ >= 2024-04-01", plan)


def test_join_keys_are_broadcast_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)

    def has_broadcast_hint(key_width):
        keys_df = joins.select_join_keys(
            spark.range(10).select(lpad("id", key_width, "0").alias("key")), ["key"]
        )
        return "broadcast" in keys_df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(5) and not has_broadcast_hint(5_000)


def test_join_is_salted_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    remainder = col("id") % 3
    skewed_df = session.range(30_000).withColumn(
        "key", when(remainder == 0, 1).when(remainder == 1, col("id"))
    )
    skewed_df = skewed_df.withColumns(
        dict.fromkeys(["salt", "_salt"], lit("the caller's"))
    )
    lookup_df = (
        session.range(20_000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    joined_df = joins.skew_aware_join(skewed_df, lookup_df, ["key"], spread_by="id")
    assert row_multiset(joined_df) == row_multiset(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            collect_by_key(
                joined_df.groupBy(spark_partition_id().alias("task")).count(),
                "task",
                "count",
            ).values()
        )
        < 3_000
    )


def max_shuffle_records(spark, df) -> int:
    """Execute ``df`` and return the maximum number of shuffle records written by any stage."""
    context = spark.sparkContext._jsc.sc()
    job_group = f"shuffle-{id(df)}"
    spark.sparkContext.setJobGroup(job_group, "")
    df.write.save(format="noop", mode="append")
    context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stages = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    # Skipped stages write nothing and may already have been evicted from the status store.
    retained_stages = filter(tracker.getStageInfo, stages)
    return max(
        context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in retained_stages
    )


def make_repeated_table(spark, name, row, **overrides):
    """Build a table of ``ROWS`` copies of ``row``, with the column expressions in ``overrides`` applied."""
    constants = {
        field.name: lit(row.get(field.name)).cast(field.dataType)
        for field in table(name).schema
    }
    return spark.range(0, ROWS, 1, TASKS).withColumns(constants | overrides).drop("id")


@pytest.mark.parametrize(
    "analysis",
    [customers.profiles, customers.reorder_cycles, customers.cohort_retention],
    ids=lambda f: f.__name__,
)
def test_skewed_customer_key_is_partially_aggregated_before_shuffle(spark, analysis):
    created_at = timestamp_seconds(time_ago(days=2).timestamp() + col("id"))
    orders_df = make_repeated_table(
        spark,
        "food_orders",
        make_order(),
        customer_id=signum(col("id") + 1),
        created_at=created_at,
    )
    assert 0 < max_shuffle_records(spark, analysis(orders_df, CLOCK)) <= 8 * TASKS


def test_skewed_order_key_is_partially_aggregated_before_shuffle(spark):
    raw_event = {
        "store_code": "A1",
        "feed": "polling",
        "payload": '{"id": 1}',
        "received_at": time_ago(days=1),
    }
    events_df = make_repeated_table(spark, "feed_events", raw_event, event_id=col("id"))
    snapshots_df = events.snapshots(
        events_df, table("stores", STORES), *ALL_ORDER_PARTS, feeds=("polling",)
    )
    aggregated_dfs = redelivery.deduplicate_events(events_df), order_merge.digests(
        snapshots_df
    )
    for aggregated_df in (
        *aggregated_dfs,
        customer_merge.build_live_orders(snapshots_df, table("food_orders")),
    ):
        assert 0 < max_shuffle_records(spark, aggregated_df) <= 2 * TASKS
