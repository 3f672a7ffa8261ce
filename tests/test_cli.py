"""Tests for the CLI, settings validation, and the Kafka source."""

from __future__ import annotations

import json
import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from clicksieve import RollingPolicy, Settings, Windows
from clicksieve.cli import jobs, main
from clicksieve.operators.offsets import get_committed_offsets
from clicksieve.sources.topics import Broker
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    read_sorted_lines,
    create_dataframe,
    instant,
    to_sorted_rows,
    make_user_events,
    write_tables,
)


def test_jobs_command_lists_descriptions(capsys):
    main(["jobs"])
    assert (
        "window_ctr: Clicks per display, for every user and window with a display."
        in capsys.readouterr().out
    )


def test_every_job_is_documented():
    catalogue = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == jobs().keys()


def test_run_command_applies_settings(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        ad_events=make_user_events("a", [0, 0], [0, 1])
        + make_user_events("b", [0], [0, 1]),
    )
    flags = "--window 60 --slide 60 --ctr-above 0.5 --kinds ctr".split()
    main(
        ["run", "anomaly_backfill", "--data", data_dir, "--save", output, *flags], spark
    )
    assert to_sorted_rows(spark.read.parquet(output)) == [
        (
            "a",
            MIDNIGHT_EPOCH_SECONDS,
            MIDNIGHT_EPOCH_SECONDS + 60,
            "ctr",
            1.0,
            "2025-03-13--00",
        )
    ]


@pytest.mark.parametrize(
    "command",
    ["window_ctr --ctr-above 1", "topic_type_mix --slide 60", "stored_model_scores"],
)
def test_run_command_rejects_unsupported_or_missing_options(spark, command):
    with pytest.raises(SystemExit, match="argument"):
        main(["run", *command.split(), "--data", "unused"], spark)


def test_replay_command_prints_anomalies_from_dump(spark, tmp_path, output, capsys):
    (tmp_path / "dump.json").write_bytes(
        b"\r\n".join(event.payload for event in make_user_events("bot", [0], [0]))
    )
    main(["replay", str(tmp_path), "--rejects", output, "--window", "300"], spark)
    assert (
        f"|bot|  {MIDNIGHT_EPOCH_SECONDS}|{MIDNIGHT_EPOCH_SECONDS + 300}| ctr|  1.0|"
        in capsys.readouterr().out
    )


def test_detect_then_compact_then_import(spark, inbox, output):
    inbox.deliver(
        make_user_events("bot", [0], [0]) + make_user_events("other", displays=[120])
    )
    flags = "--window 120 --slide 60 --lateness 0 --kinds ctr --on-invalid skip".split()
    main(["detect", "--data", inbox.path, "--output", output, *flags], spark)
    main(["compact", f"{output}/lines", "--output", f"{output}/compacted"], spark)
    main(
        [
            "import",
            f"{output}/compacted",
            "--rejects",
            f"{output}/rejects",
            "--save",
            f"{output}/totals",
        ],
        spark,
    )
    assert read_sorted_lines(f"{output}/compacted") == ["(bot,1.0)"] * 2
    assert to_sorted_rows(spark.read.parquet(f"{output}/totals")) == [
        ("bot", 2, 1.0, "2025-03-13--00", "2025-03-13--00")
    ]


@pytest.mark.parametrize(
    "kind, options",
    [
        (Windows, {"slide": 0}),
        (Windows, {"size": 60, "slide": 61}),
        (Settings, {"kinds": ()}),
        (Settings, {"kinds": ("ctr", "ctr")}),
        (Settings, {"kinds": ("speed",)}),
        (Settings, {"lateness": -1}),
        (RollingPolicy, {"max_bytes": 0}),
    ],
)
def test_rejects_invalid_settings(kind, options):
    with pytest.raises(ValueError):
        kind(**options)


def test_kafka_source_resumes_from_committed_offsets(spark):
    commits = [
        ("test", "clicks", 1, 70, instant(1)),
        ("test", "clicks", 1, 40, instant(2)),
    ]
    commits += [
        ("test", "other topic", 0, 5, instant(1)),
        ("other group", "displays", 0, 9, instant(1)),
    ]
    offsets = get_committed_offsets(
        create_dataframe(spark, commits, "offset_commits"), "test"
    )
    options = (
        Broker("broker.example:9092")
        .starting_at(offsets, {"clicks": 2, "displays": 1})
        .options()
    )
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "broker.example:9092",
        "clicks,displays",
    )
    assert json.loads(options["startingOffsets"]) == {
        "clicks": {"0": -2, "1": 40},
        "displays": {"0": -2},
    }


@pytest.fixture
def kafka(spark, tmp_path, monkeypatch):
    """Mock the Kafka stream reader with a Parquet file stream of synthetic records."""
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    payloads = [
        event.payload
        for event in make_user_events("bot", [0], [0])
        + make_user_events("other", displays=[305])
    ] + [b"junk"]
    records = [
        (None, payload, "clicks", 3, offset, instant(9))
        for offset, payload in enumerate(payloads, 40)
    ]
    spark.createDataFrame(records, schema).write.parquet(f"{tmp_path}/records")
    reader = Mock()
    stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/records")
    reader.format.return_value.options.return_value.load.return_value = stream_df
    monkeypatch.setattr(type(spark), "readStream", reader)
    return reader


def test_detector_reads_starting_offsets_from_commit_table(
    spark, kafka, tmp_path, output
):
    commits = [
        ("old", "clicks", 1, 40, instant(1)),
        ("other group", "clicks", 2, 9, instant(1)),
    ]
    flags = "--broker broker.example:9092 --group old --partitions displays=2 --kinds ctr --on-invalid skip".split()
    main(
        [
            "detect",
            "--output",
            output,
            "--commits",
            write_tables(tmp_path, offset_commits=commits),
            *flags,
        ],
        spark,
    )
    offsets = json.loads(
        kafka.format.return_value.options.call_args.kwargs["startingOffsets"]
    )
    assert offsets == {
        "clicks": {"0": -2, "1": 40, "2": -2},
        "displays": {"0": -2, "1": -2},
    }


def test_detector_processes_kafka_records(spark, kafka, output):
    reader = kafka.format.return_value
    flags = "--broker broker.example:9092 --broker-option startingOffsets=latest --kinds ctr".split()
    main(["detect", "--output", output, *flags], spark)
    kafka.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs["startingOffsets"] == "latest"
    assert read_sorted_lines(f"{output}/lines") == ["(bot,1.0)"]
    quarantined_df = spark.read.parquet(f"{output}/quarantine")
    assert to_sorted_rows(
        quarantined_df.select("topic", "partition_no", "log_offset")
    ) == [("clicks", 3, 43)]
