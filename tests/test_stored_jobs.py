"""Tests for the persisted output and rerun behaviour of batch jobs."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clicksieve import Settings, Thresholds, Windows
from clicksieve.operators.tuning import sweep_settings
from clicksieve.plans import archive, detection, measures, messages, tuning
from tests import brute_force
from tests.datasets import SETTINGS
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    read_sorted_lines,
    assert_same_rows,
    failing_rename,
    get_file_mtimes,
    create_dataframe,
    instant,
    to_sorted_rows,
    make_user_events,
    write_tables,
)

SECONDS_PER_DAY = 86400


def events_to_messages(events, first_offset=0):
    return [
        (0, offset, instant(MIDNIGHT_EPOCH_SECONDS + 60), event.payload)
        for offset, event in enumerate(events, first_offset)
    ]


def folders(root, pattern) -> list[str]:
    return sorted(str(folder.relative_to(root)) for folder in Path(root).glob(pattern))


def test_backfill_overwrites_only_its_own_partitions(spark, tmp_path, output):
    first_day_dir = write_tables(
        tmp_path / "first",
        ad_events=make_user_events("a", [0, 0], [0]) + make_user_events("b", [0], [0]),
    )
    next_day_dir = write_tables(
        tmp_path / "next",
        ad_events=make_user_events(
            "c", [SECONDS_PER_DAY, SECONDS_PER_DAY], [SECONDS_PER_DAY]
        ),
    )
    detection.anomaly_backfill(spark, first_day_dir, output)
    detection.anomaly_backfill(spark, next_day_dir, output, variance=False)
    anomalies_df = detection.anomaly_backfill(
        spark, first_day_dir, output, Settings(thresholds=Thresholds(ctr_above=1.5))
    )
    assert to_sorted_rows(anomalies_df.groupBy("uid", "kind").count()) == [
        ("a", "ctr", 6),
        ("a", "var_time_diff", 6),
        ("c", "ctr", 6),
    ]
    assert folders(output, "kind=*/*") == [
        "kind=ctr/bucket=2025-03-13--00",
        "kind=ctr/bucket=2025-03-14--00",
        "kind=var_time_diff/bucket=2025-03-13--00",
    ]


def test_stricter_backfill_matches_fresh_run_including_empty_partitions(
    spark, tmp_path, output
):
    events = make_user_events("mild", [3000, 3000], [3000]) + make_user_events(
        "wild", [9000] * 6, [9000]
    )
    data_dir = write_tables(tmp_path, ad_events=events)
    stricter_settings = Settings(thresholds=Thresholds(ctr_above=5))
    detection.anomaly_backfill(spark, data_dir, output)
    detection.anomaly_backfill(
        spark, data_dir, output, stricter_settings, variance=False
    )
    stored_df = spark.read.parquet(output).select(
        "uid", "window_start", "window_end", "kind", "value"
    )
    assert_same_rows(
        stored_df, brute_force.expected_anomaly_rows(events, stricter_settings)
    )


def test_long_window_measures_use_stored_rollup_without_raw_events(
    spark, tmp_path, output
):
    measures.five_minute_rollup(
        spark,
        write_tables(tmp_path, ad_events=make_user_events("a", [0, 2, 602], [1] * 6)),
        output,
    )
    actual_df = measures.rollup_window_measures(
        spark, str(tmp_path / "no tables"), output, Windows(900, 900)
    )
    assert_same_rows(
        actual_df,
        [
            (
                "a",
                MIDNIGHT_EPOCH_SECONDS,
                MIDNIGHT_EPOCH_SECONDS + 900,
                3,
                6,
                0.5,
                602 / 3,
                (2**2 + 600**2) / 3 - (602 / 3) ** 2,
            )
        ],
    )


@pytest.mark.parametrize(
    "job, day", [(measures.window_measures, 13), (measures.five_minute_rollup, 12)]
)
def test_measures_are_partitioned_by_utc_date(spark, tmp_path, output, job, day):
    job(spark, write_tables(tmp_path, ad_events=make_user_events("a", [-1])), output)
    assert folders(output, "date=*") == [f"date=2025-03-{day}"]


def test_export_writes_returned_lines_and_rejects_existing_output(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path, ad_events=make_user_events('a,"b"\\n\n', [1, 2], [0, 3, 4])
    )
    exported_df = detection.anomaly_text_export(spark, data_dir, output)
    assert (
        read_sorted_lines(output)
        == sorted(
            part for row in exported_df.collect() for part in row.line.split("\n")
        )
        != []
    )
    assert all(row.line.startswith('(a,"b"\\n\n,') for row in exported_df.collect())
    with pytest.raises(FileExistsError):
        detection.anomaly_text_export(spark, data_dir, output)


def test_clicks_are_partitioned_by_suspect_flag(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        ad_events=make_user_events("bot", [0, 0, SECONDS_PER_DAY], [0])
        + make_user_events("person", [50], [0, 1, 2, 3]),
    )
    detection.flag_suspect_clicks(spark, data_dir, output)
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/suspect=true").select("uid")
    ) == [("bot",), ("bot",)]
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/suspect=false").select("uid")
    ) == [("bot",), ("person",)]


def test_dump_replay_detects_anomalies_and_quarantines_invalid_lines(
    spark, tmp_path, output
):
    events = brute_force.generate_random_events(seed=4)
    # The second line of each dump is corrupted on purpose.
    for topic, topic_events, invalid_line in [
        ("clicks", events[::2], b"\xff junk"),
        ("displays", events[1::2], b"{}"),
    ]:
        (tmp_path / topic).mkdir()
        lines = [event.payload for event in topic_events]
        (tmp_path / topic / "dump.json").write_bytes(
            b"\n".join([lines[0], invalid_line, *lines[1:]])
        )
    actual_df = detection.replay_dumps(
        spark, [f"{tmp_path}/clicks", f"{tmp_path}/displays"], output
    )
    assert_same_rows(actual_df, brute_force.expected_anomaly_rows(events))
    rejects_df = spark.read.parquet(output).select("payload", "reason")
    assert to_sorted_rows(rejects_df) == [
        (b"{}", "bad_event_type"),
        (b"\xff junk", "not_json_object"),
    ]


def test_quarantine_deduplicates_messages_across_runs(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, click_messages=[(0, 1, instant(5), b"\xff made-up junk")] * 2
    )
    for _ in range(2):
        messages.quarantine_messages(spark, data_dir, output)
    stored_df = spark.read.parquet(output).selectExpr(
        "topic", "log_offset", "unix_seconds(received_at)", "payload"
    )
    assert to_sorted_rows(stored_df) == [("clicks", 1, 5, b"\xff made-up junk")]


def test_resume_commits_processed_offsets(spark, tmp_path, output):
    def resume(message_count):
        commits = [
            ("billing", "clicks", 0, 2, instant(4e9)),
            ("test", "clicks", 0, 99, instant(0)),
        ]
        data_dir = write_tables(
            tmp_path,
            click_messages=events_to_messages(
                make_user_events("a", range(message_count))
            ),
            offset_commits=commits,
        )
        return sorted(
            row.log_offset
            for row in messages.resume_from_committed_offsets(
                spark, data_dir, output, "billing"
            ).collect()
        )

    assert resume(4) == [2, 3]
    assert resume(4) == []
    with failing_rename("run="), pytest.raises(OSError):
        resume(6)
    assert resume(6) == [4, 5]


def test_merge_rewrites_only_changed_date_partitions(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        ad_events=make_user_events("a", [-SECONDS_PER_DAY, 0]),
        click_messages=events_to_messages(make_user_events("a", [0, SECONDS_PER_DAY])),
    )
    merged_rows = to_sorted_rows(
        archive.merge_messages_into_archive(spark, data_dir, output)
    )
    assert [row[-1] for row in merged_rows] == ["archive", "both", "messages"]
    assert folders(f"{output}/_versions/version=1", "event_date=*") == [
        f"event_date=2025-03-{day}" for day in (13, 14)
    ]
    mtimes_before = get_file_mtimes(output)
    assert (
        to_sorted_rows(archive.merge_messages_into_archive(spark, data_dir, output))
        == merged_rows
    )
    assert get_file_mtimes(output) == mtimes_before


def test_late_messages_insert_update_and_delete_anomalies_idempotently(
    spark, tmp_path, output
):
    archived_events = [
        event
        for uid in ("updated", "deleted", "unchanged")
        for event in make_user_events(uid, [0], [0])
    ] + make_user_events("inserted", [0])
    late_events = (
        make_user_events("updated", [1])
        + make_user_events("deleted", displays=range(9))
        + make_user_events("inserted", displays=[1])
    )
    data_dir = write_tables(
        tmp_path,
        ad_events=archived_events,
        display_messages=events_to_messages(late_events),
    )

    def run_upsert():
        changes_df = archive.late_event_anomaly_upsert(spark, data_dir, output)
        return to_sorted_rows(changes_df.select("uid", "change_type").distinct())

    assert run_upsert() == [
        (uid, uid) for uid in ("deleted", "inserted", "unchanged", "updated")
    ]
    mtimes_before = get_file_mtimes(output)
    assert run_upsert() == [
        (uid, "unchanged") for uid in ("inserted", "unchanged", "updated")
    ]
    assert get_file_mtimes(output) == mtimes_before


def test_quality_report_raises_on_schema_mismatch(spark, tmp_path):
    pq.write_table(
        pa.table({"uid": ["a"], "event_second": ["17"]}), tmp_path / "ad_events.parquet"
    )
    with pytest.raises(
        ValueError, match="event_type is missing; event_second is string, not bigint"
    ):
        archive.archive_quality_report(spark, str(tmp_path))


def test_sweep_logs_rejected_settings(spark, tmp_path, caplog):
    tuning.settings_sweep(spark, write_tables(tmp_path, detector_settings=SETTINGS))
    assert sorted(caplog.messages) == [
        "setting 7 (draft) is rejected: slide is longer than the window",
        "setting 8 (draft) is rejected: slide is not positive",
        "setting 9 (draft) is rejected: window or slide is missing",
    ]


def test_sweep_result_is_independent_of_trials_per_pass(spark):
    events_df = create_dataframe(spark, brute_force.generate_random_events(seed=1))
    candidates_df = create_dataframe(spark, SETTINGS, "detector_settings")
    assert_same_rows(
        sweep_settings(events_df, candidates_df, trials_per_pass=5),
        sweep_settings(events_df, candidates_df),
    )
