"""Tests for the streaming detector: parity with brute force, late data handling and recovery after a restart."""

from __future__ import annotations

import time
from collections import Counter
from dataclasses import replace
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clicksieve import Clock, RollingPolicy, Settings, Thresholds, Windows
from clicksieve.config import ALL_KINDS
from clicksieve.functions.timelines import (
    HISTOGRAM_AGG,
    HISTOGRAM_ITEM,
    HISTOGRAM_SECONDS,
)
from clicksieve.plans import streams
from clicksieve.session import session_defaults
from clicksieve.sinks.quarantine import read_quarantine
from clicksieve.sources.topics import stream_messages
from clicksieve.streaming.detector import read_anomalies, start_detection
from tests import brute_force
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    Event,
    read_sorted_lines,
    create_arrow_table,
    assert_same_rows,
    failing_rename,
    get_file_mtimes,
    instant,
    to_sorted_rows,
    read_published_files,
    make_user_events,
)

ALL_RULES = Settings(kinds=ALL_KINDS)
CTR_ONLY = Settings().only("ctr")

# Advances the watermark past the windows of all other events, in both event time and arrival time.
WATERMARK_ADVANCING_EVENT = Event(
    "closer",
    "display",
    MIDNIGHT_EPOCH_SECONDS + 10**6,
    received_at=instant(MIDNIGHT_EPOCH_SECONDS + 10**6),
)


@pytest.mark.parametrize(
    "settings",
    [
        ALL_RULES,
        replace(ALL_RULES, windows=Windows(1000, 300), panes=True),
        replace(ALL_RULES, windows=Windows(200000, 70000)),
    ],
    ids=["direct", "uneven panes", "longer than a tally"],
)
def test_multiple_micro_batches_match_brute_force(spark, inbox, output, settings):
    events = sorted(
        brute_force.generate_random_events(seed=7), key=brute_force.event_second
    )
    for batch in batched([*events, WATERMARK_ADVANCING_EVENT], 400):
        inbox.deliver(batch)
    start_detection(
        stream_messages(spark, inbox.path, files_per_trigger=1), output, settings
    ).wait()
    assert_same_rows(
        read_anomalies(spark, output).drop("run_no"),
        brute_force.expected_anomaly_rows(events, settings),
    )


@pytest.mark.parametrize("panes", [False, True])
def test_arrival_clock_windows_by_arrival_time_and_measures_by_event_time(
    spark, inbox, output, panes
):
    events = brute_force.generate_random_events(seed=8)
    inbox.deliver([*events, WATERMARK_ADVANCING_EVENT])
    anomalies_df = streams.anomaly_detection_stream(
        spark, inbox.path, output, replace(ALL_RULES, clock=Clock.ARRIVAL, panes=panes)
    )
    assert_same_rows(
        anomalies_df,
        brute_force.expected_anomaly_rows(
            events, ALL_RULES, lambda event: int(event.received_at.timestamp())
        ),
    )


def test_histogram_is_exact_at_full_capacity(spark):
    events_df = spark.range(6 * HISTOGRAM_SECONDS, numPartitions=8).selectExpr(
        f"id % {HISTOGRAM_SECONDS} AS event_second",
        f"if(id < 3 * {HISTOGRAM_SECONDS}, 'click', 'display') AS event_type",
    )
    histogram_df = (
        events_df.selectExpr(HISTOGRAM_ITEM)
        .selectExpr(HISTOGRAM_AGG)
        .selectExpr("inline(tally)")
    )
    assert to_sorted_rows(histogram_df.groupBy("count").count()) == [
        (3, 2 * HISTOGRAM_SECONDS)
    ]


def test_window_closes_after_five_second_watermark_delay(spark, inbox, output):
    inbox.deliver(
        make_user_events("bot", clicks=[0, 1])
        + make_user_events("other", displays=[304])
    )
    assert streams.click_gap_anomaly_stream(spark, inbox.path, output).isEmpty()
    inbox.deliver(make_user_events("other", displays=[305]), topic="clicks")
    assert to_sorted_rows(
        streams.click_gap_anomaly_stream(spark, inbox.path, output)
    ) == [("bot", MIDNIGHT_EPOCH_SECONDS - 1500, MIDNIGHT_EPOCH_SECONDS + 300, 0.5)]


@pytest.mark.parametrize(
    "panes, kept", [(False, {"4": 6, "1000": 3, "1505": 1}), (True, {"4": 6})]
)
def test_late_events_count_only_in_open_windows(spark, inbox, output, panes, kept):
    settings = Settings(panes=panes)
    inbox.deliver(make_user_events("newest", displays=[100]))
    start_detection(stream_messages(spark, inbox.path), output, settings).wait()
    late_events = [
        event
        for delay in (4, 1000, 1505, 1805)
        for event in make_user_events(str(delay), [100 - delay], [100 - delay])
    ]
    inbox.deliver([*late_events, WATERMARK_ADVANCING_EVENT])
    job = start_detection(stream_messages(spark, inbox.path), output, settings).wait()
    assert (
        Counter(uid for uid, *_ in to_sorted_rows(read_anomalies(spark, output)))
        == kept
    )
    assert job.late_rows() > 0


def test_restart_restores_open_window_state_and_leaves_closed_windows_unchanged(
    spark, inbox, output
):
    inbox.deliver(
        make_user_events("bot", [0], [0]) + make_user_events("other", displays=[605])
    )
    streams.ctr_anomalies_by_run(spark, inbox.path, output)
    inbox.deliver([*make_user_events("bot", clicks=[1]), WATERMARK_ADVANCING_EVENT])
    anomalies_df = streams.ctr_anomalies_by_run(spark, inbox.path, output)
    assert [row[3:] for row in to_sorted_rows(anomalies_df)] == [(1.0, 1)] * 2 + [
        (2.0, 2)
    ] * 4


def test_output_layout_and_idempotent_restart(spark, inbox, output):
    inbox.deliver(
        [*make_user_events("bot", clicks=[3001], displays=[3000]), b"made-up junk"]
    )
    streams.anomaly_detection_stream(spark, inbox.path, output)
    inbox.deliver(
        [
            *make_user_events("bot", clicks=[3002], displays=[3003]),
            WATERMARK_ADVANCING_EVENT,
        ]
    )
    anomalies = to_sorted_rows(
        streams.anomaly_detection_stream(spark, inbox.path, output)
    )

    assert {
        path.rpartition("/")[0]: lines
        for path, lines in read_published_files(f"{output}/lines").items()
    } == {
        f"{kind}/2025-03-13--{hour}": [f"(bot,{value})"] * window_count
        for kind, value in [
            ("ctr", "1.0"),
            ("avg_time_diff", "0.5"),
            ("click_delay", "1.5"),
        ]
        for hour, window_count in [("00", 1), ("01", 5)]
    }
    quarantine_df = read_quarantine(spark, f"{output}/quarantine").select(
        "topic", "log_offset", "payload", "reason"
    )
    assert to_sorted_rows(quarantine_df) == [
        ("displays", 2, b"made-up junk", "not_json_object")
    ]

    mtimes = get_file_mtimes(output)
    assert (
        to_sorted_rows(streams.anomaly_detection_stream(spark, inbox.path, output))
        == anomalies
    )
    assert get_file_mtimes(output) == mtimes


@pytest.mark.parametrize(
    "target, after", [("anomalies/batch=1", 0), ("lines/_batches", 0), ("lines/ctr", 2)]
)
def test_output_is_exactly_once_after_write_failure(
    spark, inbox, output, target, after
):
    events = [
        event
        for hour in range(4)
        for event in make_user_events(
            f"bot-{hour}", [0], [0, 1], at=MIDNIGHT_EPOCH_SECONDS + 3600 * hour
        )
    ]
    inbox.deliver([*events, WATERMARK_ADVANCING_EVENT])
    with failing_rename(target, after), pytest.raises(
        StreamingQueryException, match="storage is unavailable"
    ):
        streams.anomaly_detection_stream(spark, inbox.path, output, CTR_ONLY)

    expected = brute_force.expected_anomaly_rows(events, CTR_ONLY)
    assert_same_rows(
        streams.anomaly_detection_stream(spark, inbox.path, output, CTR_ONLY), expected
    )
    assert read_sorted_lines(f"{output}/lines") == sorted(
        f"({uid},0.5)" for uid, *_ in expected
    )


def test_restart_allows_threshold_changes_but_rejects_window_changes(
    spark, inbox, output
):
    inbox.deliver(
        make_user_events("mild", [0], [0, 1]) + make_user_events("wild", [0], [0])
    )
    streams.ctr_anomaly_stream(spark, inbox.path, output)
    inbox.deliver([WATERMARK_ADVANCING_EVENT])
    with pytest.raises(ValueError, match="use a new output folder"):
        streams.ctr_anomaly_stream(
            spark, inbox.path, output, Settings(Windows(600, 300))
        )
    anomalies_df = streams.ctr_anomaly_stream(
        spark, inbox.path, output, Settings(thresholds=Thresholds(ctr_above=0.5))
    )
    assert {row.uid for row in anomalies_df.collect()} == {"wild"}


def test_invalid_message_raises_in_fail_mode(spark, inbox, output):
    inbox.deliver([*make_user_events("user", displays=[0]), b"made-up junk"])
    with pytest.raises(
        StreamingQueryException, match="topic displays, partition 0, offset 1"
    ):
        start_detection(
            stream_messages(spark, inbox.path), output, CTR_ONLY, on_invalid="fail"
        ).wait()


def test_wall_clock_assigns_backlog_to_six_current_windows(spark, inbox, output):
    events = brute_force.generate_random_events(seed=9)
    inbox.deliver(events)
    started_at = time.time()
    anomalies = to_sorted_rows(
        streams.anomaly_detection_wall_clock(spark, inbox.path, output)
    )
    latest_window_start = max(start for _, start, *_ in anomalies)
    assert started_at - 300 < latest_window_start <= time.time()
    assert_same_rows(
        anomalies,
        brute_force.expected_anomaly_rows(
            events, clock=lambda event: latest_window_start
        ),
    )
    with pytest.raises(ValueError, match="drained"):
        streams.anomaly_detection_wall_clock(spark, inbox.path, output)


def test_missing_topic_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="click_messages"):
        stream_messages(spark, str(tmp_path))


def test_wall_clock_windows_close_on_idle_stream_after_restart(spark, inbox, output):
    inbox.deliver(make_user_events("bot", [0], [0]))
    settings = replace(CTR_ONLY, windows=Windows(2, 1), clock=Clock.WALL, lateness=0)
    start_detection(
        stream_messages(spark, inbox.path), output, settings, on_invalid="skip"
    ).wait()
    assert read_sorted_lines(f"{output}/lines") == []

    job = start_detection(
        stream_messages(spark, inbox.path), output, settings, every=1, on_invalid="skip"
    )
    deadline = time.time() + 120
    while (
        len(read_sorted_lines(f"{output}/lines")) < 2
        and job.queries[0].isActive
        and time.time() < deadline
    ):
        time.sleep(0.2)
    job.stop()
    assert read_sorted_lines(f"{output}/lines") == ["(bot,1.0)"] * 2


def test_files_roll_on_each_trigger_and_at_size_limit(spark, inbox, output):
    inbox.deliver(
        make_user_events("bot", [0], [0]) + make_user_events("other", displays=[305])
    )
    inbox.deliver(make_user_events("other", displays=[905]))
    inbox.deliver([WATERMARK_ADVANCING_EVENT])
    files_df = streams.anomaly_file_rolling(
        spark, inbox.path, output, CTR_ONLY, RollingPolicy(max_bytes=25), 1
    )
    assert to_sorted_rows(files_df.groupBy("trigger_no").sum("line_count")) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    file_rows = to_sorted_rows(files_df.select("closed_at", "trigger_no", "bytes"))
    assert [row[1] for row in file_rows] == sorted(row[1] for row in file_rows)
    assert max(row[2] for row in file_rows) <= 25


def test_late_row_count_accumulates_across_triggers(spark, inbox, output, caplog):
    inbox.deliver([WATERMARK_ADVANCING_EVENT])
    for second in range(4):
        inbox.deliver(make_user_events("late", displays=[second]))
    with session_defaults(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        job = start_detection(
            stream_messages(spark, inbox.path, 1), output, CTR_ONLY, on_invalid="skip"
        ).wait()
    assert job.late_rows() == 18
    assert caplog.messages[-1] == "trigger 4 dropped 6 late updates, 18 so far"


def test_replay_drops_late_updates_and_resumes_from_next_batch(spark, inbox, output):
    def make_events_received_at(arrival_second, uid, **kwargs):
        return make_user_events(
            uid, **kwargs, received_at=instant(MIDNIGHT_EPOCH_SECONDS + arrival_second)
        )

    def replay():
        return streams.late_event_stream(
            spark, inbox.path, output, CTR_ONLY, batch_seconds=600
        )

    inbox.deliver(
        make_events_received_at(1200, "bot", clicks=[2])
        + make_events_received_at(600, "bot", clicks=[1]),
        topic="clicks",
    )
    inbox.deliver(
        make_events_received_at(1199, "other", displays=[1205])
        + make_events_received_at(0, "other", displays=[605])
    )
    inbox.deliver(make_events_received_at(599, "bot", clicks=[0], displays=[0]))
    with failing_rename("anomalies/batch=", after=1), pytest.raises(
        StreamingQueryException
    ):
        replay()
    assert [row[-1] for row in to_sorted_rows(replay())] == [1.0, 1.0, 2.0, 2.0]
    inbox.deliver([WATERMARK_ADVANCING_EVENT])
    assert [row[-1] for row in to_sorted_rows(replay())] == [
        1.0,
        1.0,
        2.0,
        2.0,
        3.0,
        3.0,
    ]
    assert len(read_sorted_lines(f"{output}/lines")) == 6


def test_resumed_replay_closes_expired_windows_before_reading_new_data(
    spark, inbox, output
):
    inbox.deliver(
        make_user_events("bot", [0], [0]) + make_user_events("other", displays=[605])
    )
    with session_defaults(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        assert streams.late_event_stream(spark, inbox.path, output, CTR_ONLY).isEmpty()
    inbox.deliver(make_user_events("bot", clicks=[1]))
    assert [
        row.value
        for row in streams.late_event_stream(
            spark, inbox.path, output, CTR_ONLY
        ).collect()
    ] == [1.0] * 2


def test_small_batch_replay_uses_one_state_store_per_core(spark, inbox, output):
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    inbox.deliver(
        make_user_events("bot", [0], [0]) + make_user_events("other", displays=[605])
    )
    assert [
        row.value
        for row in streams.late_event_stream(
            spark, inbox.path, output, CTR_ONLY
        ).collect()
    ] == [1.0] * 2
    assert (
        len(list(Path(output, "checkpoints/anomalies/state/0").glob("[0-9]*"))) == cores
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)


def test_takeover_starts_from_consumer_group_offsets_then_tracks_its_own(
    spark, inbox, output
):
    def run_takeover(next_offset):
        commits = create_arrow_table(
            "offset_commits",
            [("old", "displays", 0, next_offset, instant(next_offset))],
        )
        pq.write_table(commits, f"{inbox.path}/offset_commits.parquet")
        return streams.group_takeover_stream(
            spark, inbox.path, output, CTR_ONLY, group="old"
        )

    inbox.deliver(
        make_user_events("consumed", [0], [0]) + make_user_events("unread", [0], [0])
    )
    inbox.deliver(make_user_events("never committed", [0], [0]), topic="clicks")
    run_takeover(2)
    inbox.deliver(
        [*make_user_events("after the restart", [0], [0]), WATERMARK_ADVANCING_EVENT]
    )
    anomaly_counts = Counter(row.uid for row in run_takeover(99).collect())
    assert anomaly_counts == {"unread": 6, "never committed": 6, "after the restart": 6}


@pytest.mark.parametrize(
    "options",
    [
        {"every": 301},
        {"on_invalid": "ignore"},
        {"drain": True},
        {"drain": True, "every": 5},
    ],
)
def test_rejects_invalid_options(spark, inbox, output, options):
    with pytest.raises(ValueError):
        start_detection(stream_messages(spark, inbox.path), output, **options)
