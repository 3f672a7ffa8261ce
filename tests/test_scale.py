"""Scalability tests: physical plans, data skew, and scratch file locations."""

from __future__ import annotations

import re
from itertools import accumulate
from operator import add
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, spark_partition_id

from clicksieve import Windows
from clicksieve.operators import sliding
from clicksieve.operators.skew import (
    broadcast_if_small,
    join_lookup,
    join_salted,
    prefilter_by_users,
    replicate_rows,
    with_running_aggregate,
)
from clicksieve.operators.summaries import build_ordered_summaries
from clicksieve.plans import detection, measures, messages, reports, tuning
from clicksieve.session import session_defaults
from clicksieve.sources.tables import read_events
from clicksieve.storage import materialize, new_scratch_path
from tests.support import (
    create_dataframe,
    to_sorted_rows,
    make_user_events,
    write_tables,
)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering skew join thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    return session


@pytest.mark.parametrize(
    "job",
    [detection.archive_anomalies, measures.window_ctr, measures.window_event_timelines],
)
def test_measures_use_one_column_pruned_scan_and_two_shuffles(spark, samples, job):
    plan = get_executed_plan(job(spark, str(samples / "sf0.001")))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<uid:string,event_type:string,event_second:bigint>"
    ]
    assert plan.count("Exchange ") == 2


def test_click_measures_push_down_event_type_filter(spark, samples):
    plan = get_executed_plan(
        measures.window_click_gap_variance(spark, str(samples / "sf0.001"))
    )
    assert "EqualNullSafe(event_type,click)" in plan


def test_payloads_are_parsed_once_per_topic(spark, samples):
    plan = get_executed_plan(
        messages.decode_messages(spark, str(samples / "sf0.001")).filter("uid != ''")
    )
    assert plan.count("from_json(") == 2


def test_daily_top_suspects_applies_partial_limit_before_shuffle(spark, samples):
    assert re.search(
        "WindowGroupLimit .* 20, Partial",
        get_executed_plan(reports.daily_top_suspects(spark, str(samples / "sf0.001"))),
    )


@pytest.mark.parametrize(
    "job",
    [
        detection.ip_anomalies,
        messages.topic_offset_audit,
        tuning.ctr_threshold_curve,
        tuning.settings_sweep,
    ],
)
def test_plans_avoid_python_udfs_broadcasts_and_cartesian_products(large, samples, job):
    assert not re.search(
        "Python|Broadcast|Cartesian",
        get_executed_plan(job(large, str(samples / "sf0.001"))),
    )


def test_partition_count_scales_with_input_size_and_windows_per_row(
    spark, tmp_path, monkeypatch
):
    events = [
        event
        for user in range(40)
        for event in make_user_events(str(user), [user + 1], [0, 99])
    ]
    events_df = read_events(spark, write_tables(tmp_path, ad_events=events))
    window_configs = (Windows(3000, 300), Windows(600, 120))
    expected = to_sorted_rows(build_ordered_summaries(events_df, *window_configs))
    monkeypatch.setattr(
        sliding,
        "SPREAD_BYTES_PER_TASK",
        (tmp_path / "ad_events.parquet").stat().st_size,
    )
    assert (
        build_ordered_summaries(events_df, window_configs[0]).rdd.getNumPartitions()
        == 10
    )
    assert (
        build_ordered_summaries(events_df, *window_configs).rdd.getNumPartitions() == 15
    )
    assert (
        build_ordered_summaries(
            events_df.union(events_df), *window_configs
        ).rdd.getNumPartitions()
        == 30
    )
    assert (
        to_sorted_rows(build_ordered_summaries(events_df, *window_configs)) == expected
    )


def test_lookup_join_to_aggregate_splits_skewed_partitions(large):
    facts_df = large.range(60000, numPartitions=8).selectExpr(
        "int(if(id % 3 > 0, 0, id)) AS key", "xxhash64(id) AS noise"
    )
    lookup_df = facts_df.groupBy(expr("bigint(key) AS key")).count()
    joined_df = join_lookup(facts_df, lookup_df, ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert to_sorted_rows(joined_df.groupBy("count").agg(count("*"))) == [
        (1, 19999),
        (40001, 40001),
    ]


def test_salted_join_distributes_hot_key_across_partitions(large):
    large.conf.set("spark.sql.adaptive.enabled", False)
    facts_df = large.range(60000, numPartitions=64).selectExpr(
        "if(id % 3 > 0, 0, nullif(id, 3)) AS key"
    )
    lookup_df = large.range(0, 60000, 2).selectExpr("id AS key", "id = 0 AS is_flood")
    joined_df = join_salted(facts_df, lookup_df, ["key"], "left", min_hot_rows=100)
    assert to_sorted_rows(joined_df.groupBy("is_flood").count()) == [
        (False, 9999),
        (True, 40001),
        (None, 10000),
    ]
    assert (
        max(
            row_count
            for _, row_count in to_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 15000
    )


def test_lookup_is_broadcast_only_within_row_limit(large):
    within_limit_df, over_limit_df = (
        large.range(9).join(broadcast_if_small(large.range(5), limit), "id")
        for limit in (5, 4)
    )
    assert "Broadcast" in get_executed_plan(
        within_limit_df
    ) and "Broadcast" not in get_executed_plan(over_limit_df)


def test_replicate_rows_distributes_copies_across_partitions(spark):
    counts_df = spark.sql(
        "SELECT * FROM VALUES ('flood', 100001L), ('single', 1L), ('none', 0L) AS t(name, copies)"
    )
    replicated_df = replicate_rows(counts_df, "copies", chunk_size=1000)
    copy_stats_df = replicated_df.groupBy("name").agg(
        count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert to_sorted_rows(copy_stats_df) == [
        ("flood", 100001, 100001, 100001),
        ("single", 1, 1, 1),
    ]
    assert (
        max(
            row_count
            for _, row_count in to_sorted_rows(
                replicated_df.groupBy(spark_partition_id()).count()
            )
        )
        < 25000
    )


@pytest.mark.parametrize("merge, combine", [("sum", add), ("max", max)])
def test_running_aggregates_carry_across_chunks(spark, merge, combine):
    amounts = Random(1).choices(range(-50, 1000), k=100)
    rows = [
        (key, position, position // 7, amount)
        for key in "ab"
        for position, amount in enumerate(amounts)
    ]
    input_df = spark.createDataFrame(
        rows, "key string, position int, chunk int, amount bigint"
    )
    actual_df = with_running_aggregate(
        input_df, merge, ["amount"], order="position", chunk="chunk", keys=["key"]
    )
    prefix_aggregates = [None, *accumulate(amounts, combine)]
    assert to_sorted_rows(actual_df) == [
        (*row, prefix_aggregates[row[1]]) for row in rows
    ]


def test_user_prefilter_applies_only_within_broadcast_limit(spark):
    events_df = create_dataframe(
        spark, make_user_events("a", [0]) + make_user_events("b", [0])
    )
    users_df = create_dataframe(spark, [("a",), ("c",)], "uid_reviews")
    assert to_sorted_rows(
        prefilter_by_users(events_df, users_df, limit=2).select("uid")
    ) == [("a",)]
    assert prefilter_by_users(events_df, users_df, limit=1) is events_df


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "test")


def test_session_defaults_respect_existing_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_session_defaults_persist_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first_context = session_defaults(spark, {key: "5"})
    first_context.__enter__()
    with session_defaults(spark, {key: "5"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
