"""Tests that the detector's supporting streaming jobs stay correct across restarts, failures and redeliveries."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from clicksieve import Settings, schemas
from clicksieve.plans import streams
from clicksieve.sinks.quarantine import read_quarantine
from clicksieve.sources.topics import stream_messages
from clicksieve.streaming.alerts import LAST_ALERTS_SPEC, select_alerts
from clicksieve.streaming.ingest import start_ingest
from clicksieve.streaming.matches import find_new_matches
from tests import brute_force
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    Event,
    assert_same_rows,
    failing_rename,
    get_file_mtimes,
    instant,
    to_sorted_rows,
    make_user_events,
)

SECONDS_PER_DAY = 86400


def run_until_rename_fails(job, spark, inbox, output, target, after=0):
    with failing_rename(target, after), pytest.raises(
        StreamingQueryException, match="storage is unavailable"
    ):
        job(spark, inbox.path, output)


def test_ingest_is_exactly_once_despite_late_redelivery(spark, inbox, output):
    first_batch = inbox.deliver(
        [
            *make_user_events("a", clicks=[0, 0], displays=[-SECONDS_PER_DAY]),
            b"made-up junk",
        ]
    )
    run_until_rename_fails(
        streams.ingest_events_stream, spark, inbox, output, "events/event_date", after=1
    )
    inbox.deliver(make_user_events("b", clicks=[30 * SECONDS_PER_DAY]))
    streams.ingest_events_stream(spark, inbox.path, output)

    inbox.redeliver(first_batch * 2)
    inbox.redeliver(first_batch[:1], topic="clicks")
    inbox.deliver(make_user_events("c", clicks=[5]))
    assert to_sorted_rows(streams.ingest_events_stream(spark, inbox.path, output)) == [
        (
            date(2025, 3, 12),
            "display",
            1,
            1,
            MIDNIGHT_EPOCH_SECONDS - SECONDS_PER_DAY,
            MIDNIGHT_EPOCH_SECONDS - SECONDS_PER_DAY,
        ),
        (
            date(2025, 3, 13),
            "click",
            4,
            2,
            MIDNIGHT_EPOCH_SECONDS,
            MIDNIGHT_EPOCH_SECONDS + 5,
        ),
        (
            date(2025, 4, 12),
            "click",
            1,
            1,
            MIDNIGHT_EPOCH_SECONDS + 30 * SECONDS_PER_DAY,
            MIDNIGHT_EPOCH_SECONDS + 30 * SECONDS_PER_DAY,
        ),
    ]
    assert to_sorted_rows(
        read_quarantine(spark, f"{output}/quarantine").select("payload")
    ) == [(b"made-up junk",)]


def test_ingest_reads_the_topics_once(spark, inbox, output):
    inbox.deliver([*make_user_events("a", clicks=[0, 1]), b"made-up junk"])
    (query,) = start_ingest(stream_messages(spark, inbox.path), output).wait().queries
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_deduplication_drops_duplicates_only_within_horizon(spark, inbox, output):
    old_event = Event("old", "click", 0, received_at=instant(0))
    new_event = Event("new", "click", 0, None, None, instant(50))
    inbox.deliver([old_event, old_event, new_event])
    streams.dedupe_events_stream(spark, inbox.path, output, horizon=100)
    inbox.deliver(
        [
            event._replace(received_at=instant(120))
            for event in (old_event, old_event, new_event)
        ],
        topic="clicks",
    )
    actual_df = streams.dedupe_events_stream(spark, inbox.path, output, horizon=100)
    assert_same_rows(
        actual_df, [event[:5] for event in (old_event, new_event, old_event)]
    )


@pytest.mark.parametrize(
    "job, rows",
    [(streams.dedupe_events_stream, 7), (streams.impression_match_stream, 3)],
)
def test_clock_skew_does_not_drop_rows_after_restart(spark, inbox, output, job, rows):
    inbox.deliver(
        make_user_events("fast clock", displays=[300 * SECONDS_PER_DAY])
        + make_user_events("waiting", displays=[0])
    )
    job(spark, inbox.path, output)
    inbox.deliver(
        make_user_events("late", [-30000], [-30005])
        + make_user_events("unset clock", [9], [1], at=0)
        + make_user_events("waiting", [7], [0])
    )
    resumed_df = job(spark, inbox.path, output)
    assert resumed_df.count() == rows
    assert_same_rows(resumed_df, job(spark, inbox.path))


@pytest.mark.parametrize(
    "job, table, rows",
    [
        (streams.dedupe_events_stream, "distinct_events", 3),
        (streams.impression_match_stream, "sightings", 2),
    ],
)
def test_partially_written_batch_is_replayed(spark, inbox, output, job, table, rows):
    inbox.deliver(make_user_events("a", clicks=[0, 0, 1], displays=[-1]))
    run_until_rename_fails(job, spark, inbox, output, f"{table}/hour=", after=1)
    assert job(spark, inbox.path, output).count() == rows


def test_impression_matching_handles_out_of_order_events_and_expires_state(
    spark, inbox, output
):
    def run_matching():
        return to_sorted_rows(
            streams.impression_match_stream(
                spark, inbox.path, output, SECONDS_PER_DAY
            ).select("uid", "delay")
        )

    inbox.deliver(
        make_user_events("a", clicks=[1798, 1799, 3599, 3600])
        + make_user_events("b", [12], [10])
        + make_user_events("c", [1], [1], impression_id=None)
    )
    assert run_matching() == [("b", 2)]
    inbox.deliver(
        make_user_events("a", displays=[1799, 1799])
        + make_user_events("b", [12, 13])
        + make_user_events("later", displays=[SECONDS_PER_DAY])
    )
    assert run_matching() == [("a", 0), ("a", 1800), ("b", 2), ("b", 3)]
    inbox.deliver(
        make_user_events(
            "b", [14], received_at=instant(MIDNIGHT_EPOCH_SECONDS + SECONDS_PER_DAY + 1)
        )
    )
    assert run_matching() == [("a", 0), ("a", 1800), ("b", 2), ("b", 3)]


def test_hot_impression_is_matched_across_partitions_without_duplicates(spark):
    events_df = spark.range(3600).selectExpr(
        "'bot' AS uid",
        "'ad' AS impression_id",
        "id % 2 = 0 AS is_click",
        "id div 2 AS event_second",
    )
    matches_df = find_new_matches(events_df, events_df.limit(0))
    rows_per_partition = [
        row_count
        for _, row_count in to_sorted_rows(
            matches_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        sum(rows_per_partition) == 1800 * 1801 // 2
        and max(rows_per_partition) < sum(rows_per_partition) / 3
    )

    click_filter = "is_click AND event_second = 99"
    assert find_new_matches(events_df.filter(click_filter), events_df).isEmpty()
    assert (
        find_new_matches(
            events_df.filter(click_filter), events_df.filter(f"NOT ({click_filter})")
        ).count()
        == 100
    )


def test_live_measures_upsert_open_windows_without_rewriting_closed_hours(
    spark, inbox, output
):
    first_batch = make_user_events("a", [-7200, 0], [1])
    second_batch = make_user_events("a", [4], [400]) + make_user_events(
        "b", displays=[2]
    )
    inbox.deliver(first_batch)
    streams.live_measures_upsert_stream(spark, inbox.path, output)
    inbox.deliver(second_batch)
    run_until_rename_fails(
        streams.live_measures_upsert_stream, spark, inbox, output, "_versions/version="
    )

    actual_df = streams.live_measures_upsert_stream(spark, inbox.path, output)
    assert_same_rows(
        actual_df,
        [
            row[:7]
            for row in brute_force.expected_measure_rows(first_batch + second_batch)
        ],
    )
    assert {
        file.parent.parent.name
        for file in get_file_mtimes(output)
        if "2025-03-12--22" in str(file)
    } == {"version=0"}
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(f"{output}/live_measures")


def test_cooldown_and_alert_numbers_persist_across_restarts(spark, inbox, output):
    inbox.deliver(make_user_events("bot", [0, 900], [0, 900]))
    streams.alert_cooldown_stream(spark, inbox.path, output)
    inbox.deliver(make_user_events("bot", [2400], [2400]))
    run_until_rename_fails(
        streams.alert_cooldown_stream, spark, inbox, output, "last_alerts/_pieces"
    )
    inbox.deliver(make_user_events("other", displays=[SECONDS_PER_DAY]))

    alerts_df = streams.alert_cooldown_stream(spark, inbox.path, output).select(
        "window_start", "alert_no"
    )
    assert to_sorted_rows(alerts_df) == [
        (MIDNIGHT_EPOCH_SECONDS - 1500, 1),
        (MIDNIGHT_EPOCH_SECONDS + 300, 2),
        (MIDNIGHT_EPOCH_SECONDS + 2100, 3),
    ]


@pytest.mark.parametrize("days_per_step", [1, 32])
def test_cooldown_applies_across_day_boundaries(spark, days_per_step):
    window_starts = [
        start
        for start in range(0, 3 * SECONDS_PER_DAY, 300)
        if start % 2100 and start % 3300
    ]
    anomalies_df = spark.createDataFrame(
        [("bot", start, start + 1800, 1.0) for start in window_starts],
        schemas.WINDOW_VALUE,
    )
    last_alerts_df = spark.createDataFrame([("bot", 900, 7)], LAST_ALERTS_SPEC.schema)
    expected, cooldown_end = [], 900
    for start in window_starts:
        if start >= cooldown_end:
            cooldown_end = start + 1800
            expected.append(("bot", start, cooldown_end, 1.0, 8 + len(expected)))
    assert_same_rows(
        select_alerts(anomalies_df, last_alerts_df, days_per_step), expected
    )


def test_suspect_registry_counts_each_window_once(spark, inbox, output):
    first_batch = make_user_events("a", [1, 2], [0, 3]) + make_user_events(
        "b", [700], [700]
    )
    second_batch = make_user_events("a", [5000], [5000])
    inbox.deliver(first_batch)
    streams.suspect_registry_stream(spark, inbox.path, output)
    inbox.deliver(second_batch + make_user_events("other", displays=[SECONDS_PER_DAY]))
    run_until_rename_fails(
        streams.suspect_registry_stream, spark, inbox, output, "registry/_pieces"
    )

    window_ends_by_key = {}
    for uid, _, end, kind, _ in brute_force.expected_anomaly_rows(
        first_batch + second_batch, Settings()
    ):
        window_ends_by_key.setdefault((uid, kind), []).append(end)
    expected = [
        (*key, len(window_ends), min(window_ends), max(window_ends))
        for key, window_ends in window_ends_by_key.items()
    ]
    assert_same_rows(
        streams.suspect_registry_stream(spark, inbox.path, output), expected
    )
