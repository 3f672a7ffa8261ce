"""Batch jobs that decode raw topic messages, quarantine invalid ones and audit delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clicksieve import schemas
from clicksieve.functions.events import IS_CLICK
from clicksieve.operators import offsets
from clicksieve.operators.decode import decode, invalid_messages
from clicksieve.operators.repair import repair_timestamps
from clicksieve.schemas import EVENT_FIELDS, POSITION_FIELDS
from clicksieve.sinks.events import write_events
from clicksieve.sinks.quarantine import quarantine, read_quarantine
from clicksieve.sinks.tables import read_table
from clicksieve.sources.tables import read_offset_commits
from clicksieve.sources.topics import DETECTOR_GROUP, read_messages
from clicksieve.storage import StoragePath, materialize, new_scratch_path


def decode_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode both topics into one DataFrame of typed events. With ``strict``, an invalid message fails the job."""
    return decode(read_messages(spark, data_dir), strict).selectExpr(
        *POSITION_FIELDS,
        "uid",
        "event_type",
        "event_second",
        "timestamp_seconds(event_second) AS event_time",
        "ip",
        "impression_id",
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine undecodable messages for repair and replay, and list them with their failure reasons."""
    output = output or new_scratch_path(spark, "quarantine")
    quarantine(invalid_messages(read_messages(spark, data_dir)), output)
    quarantined = read_quarantine(spark, output)
    return quarantined.selectExpr(
        *POSITION_FIELDS, "reason", "bigint(length(payload)) AS payload_bytes"
    )


def repair_quarantined_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarantined: str | None = None,
) -> DataFrame:
    """Recover quarantined events that were rejected only for their timestamp format.

    ``quarantined`` is the path of an existing quarantine table; the topics are read only if it is omitted.
    Repaired events are added to the ``events`` table under ``output``, which may be the ingestion stream's
    directory. The remaining messages are written unchanged to ``unrepaired``. Both writes are idempotent.
    """
    output = output or new_scratch_path(spark, "repair")
    if not quarantined:
        quarantined = f"{output}/quarantine"
        quarantine(invalid_messages(read_messages(spark, data_dir)), quarantined)
    repair_results = materialize(repair_timestamps(read_quarantine(spark, quarantined)))
    write_events(repair_results.filter("repaired"), f"{output}/events")
    quarantine(
        repair_results.filter("NOT repaired").drop("repaired", *EVENT_FIELDS),
        f"{output}/unrepaired",
    )
    return repair_results.select(
        *POSITION_FIELDS, "repaired", "uid", "event_type", "event_second"
    )


def strict_decode_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset where strict decoding would fail in each partition and how many messages it would block."""
    return offsets.find_first_invalid_offsets(read_messages(spark, data_dir))


def topic_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and users per topic and event type, flagging types that belong on the other topic."""
    return (
        decode(read_messages(spark, data_dir))
        .groupBy("topic", "event_type")
        .agg(expr("count(*) AS messages"), expr("count(DISTINCT uid) AS uids"))
        .selectExpr("*", f"if({IS_CLICK}, 'click', 'display') AS counts_as")
        .selectExpr("*", f"{IS_CLICK} != (topic = 'clicks') AS misrouted")
    )


def topic_offset_audit(
    spark: SparkSession, data_dir: str, group: str = DETECTOR_GROUP
) -> DataFrame:
    """Report missing offsets, redelivered offsets and consumer group lag per partition."""
    committed_offsets = offsets.get_committed_offsets(
        read_offset_commits(spark, data_dir), group
    )
    return offsets.audit_offsets(read_messages(spark, data_dir), committed_offsets)


def resume_from_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group: str = DETECTOR_GROUP,
) -> DataFrame:
    """Resume from a consumer group's committed offsets, decoding exactly the messages it has not consumed.

    Each run commits its events and new offsets to ``run=<n>`` with a single rename. The next run with
    the same ``output`` resumes from those offsets.
    """
    runs_dir = StoragePath(spark, output or new_scratch_path(spark, "consumer"))
    previous_runs = runs_dir.names()
    previous_commits = read_table(
        spark,
        schemas.OFFSET_COMMIT,
        *(runs_dir / name / "commits" for name in previous_runs),
    )
    commits = read_offset_commits(spark, data_dir).unionByName(previous_commits)
    committed_offsets = materialize(offsets.get_committed_offsets(commits, group))

    unread = offsets.get_unread_messages(
        read_messages(spark, data_dir), committed_offsets
    )
    new_run_dir = (
        runs_dir
        / f"run={max((int(name.removeprefix('run=')) for name in previous_runs), default=0) + 1}"
    )
    with runs_dir.draft() as staging_dir:
        unread.write.parquet(str(staging_dir / "events"))
        consumed = read_table(spark, unread.schema, staging_dir / "events")
        offsets.build_offset_commits(consumed, committed_offsets, group).write.parquet(
            str(staging_dir / "commits")
        )
        staging_dir.move_to(new_run_dir)
    return read_table(spark, unread.schema, new_run_dir / "events")
