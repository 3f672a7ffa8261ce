"""Streaming jobs that process the message tables until the backlog is consumed.

Each job returns its stored output. Rerunning with the same ``output`` processes only newly added files.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clicksieve.config import (
    CLICK_DELAY,
    CLICK_GAP,
    CTR,
    GAP_VARIANCE,
    Clock,
    RollingPolicy,
    Settings,
)
from clicksieve.functions.times import HOUR
from clicksieve.plans.files import list_anomaly_files
from clicksieve.sources.topics import DETECTOR_GROUP, stream_messages
from clicksieve.storage import new_scratch_path
from clicksieve.streaming.alerts import read_alerts, start_alerts
from clicksieve.streaming.detector import read_anomalies, start_detection
from clicksieve.streaming.ingest import (
    DEDUP_HORIZON_SECONDS,
    read_distinct_events,
    read_ingested_events,
    start_deduplication,
    start_ingest,
)
from clicksieve.streaming.live import get_live_measures_table, start_live_measures
from clicksieve.streaming.matches import RETENTION_SECONDS, read_matches, start_matching
from clicksieve.streaming.registry import get_registry_table, start_registry
from clicksieve.streaming.replay import replay_by_arrival
from clicksieve.streaming.takeover import open_message_stream


def anomaly_detection_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
    group: str | None = None,
) -> DataFrame:
    """Run the detection pipeline on both topics, writing a directory per anomaly kind and quarantining invalid messages."""
    output = output or new_scratch_path(spark, "detection")
    start_detection(
        open_message_stream(spark, data_dir, output, group), output, settings
    ).wait()
    return read_anomalies(spark, output).drop("run_no")


def group_takeover_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
    group: str = DETECTOR_GROUP,
) -> DataFrame:
    """Run detection from a consumer group's committed offsets, to replace its detector without re-reporting history."""
    return anomaly_detection_stream(spark, data_dir, output, settings, group)


def late_event_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
    batch_seconds: int = HOUR,
) -> DataFrame:
    """Run detection on batches replayed in arrival order, so windows close incrementally and late events are dropped."""
    output = output or new_scratch_path(spark, "detection")
    start_query = partial(
        start_detection, output=output, settings=settings, every=0, on_invalid="skip"
    )
    replay_by_arrival(
        stream_messages(spark, data_dir), f"{output}/replay", batch_seconds, start_query
    )
    return read_anomalies(spark, output).drop("run_no")


def anomaly_detection_panes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run all four rules with pane-based aggregation, for dense traffic that stays within the allowed lateness."""
    return anomaly_detection_stream(
        spark, data_dir, output, replace(settings.with_variance(), panes=True)
    )


def anomaly_detection_arrival_time(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(lateness=0),
) -> DataFrame:
    """Run detection with windows based on broker arrival time, for clients with unreliable clocks."""
    return anomaly_detection_stream(
        spark, data_dir, output, replace(settings, clock=Clock.ARRIVAL)
    )


def anomaly_detection_wall_clock(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(lateness=0),
) -> DataFrame:
    """Run detection with processing-time windows. Windows still open at the end of the run are closed early."""
    output = output or new_scratch_path(spark, "detection")
    start_detection(
        stream_messages(spark, data_dir),
        output,
        replace(settings, clock=Clock.WALL),
        drain=True,
    ).wait()
    return read_anomalies(spark, output).drop("run_no")


def ctr_anomaly_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run only the CTR rule, which flags users whose click-through rate is too high."""
    return _run_single_rule(spark, data_dir, output, settings.only(CTR))


def ctr_anomalies_by_run(
    spark: SparkSession, data_dir: str, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Start or resume the CTR rule and return the anomalies from all runs, each with its run number."""
    ctr_anomaly_stream(spark, data_dir, output, settings)
    return read_anomalies(spark, output).drop("kind")


def click_gap_anomaly_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run only the click gap rule, which flags users who click faster than a human can."""
    return _run_single_rule(spark, data_dir, output, settings.only(CLICK_GAP))


def click_delay_anomaly_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run only the click delay rule, which flags users who click too soon after a display."""
    return _run_single_rule(spark, data_dir, output, settings.only(CLICK_DELAY))


def click_variance_anomaly_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run only the optional gap variance rule, which flags users whose click gaps have very low variance."""
    return _run_single_rule(spark, data_dir, output, settings.only(GAP_VARIANCE))


def anomaly_file_rolling(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
    rolling: RollingPolicy = RollingPolicy(),
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Run detection and list the finalized anomaly files, which roll at the end of a trigger or at the size limit.

    Triggers run back to back until the backlog is consumed; ``files_per_trigger`` limits the micro-batch size.
    """
    output = output or new_scratch_path(spark, "rolling")
    start_detection(
        stream_messages(spark, data_dir, files_per_trigger), output, settings, rolling
    ).wait()
    return list_anomaly_files(spark, f"{output}/lines")


def ingest_events_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each valid message exactly once into an event table, and summarize it by date and event type."""
    output = output or new_scratch_path(spark, "ingest")
    start_ingest(stream_messages(spark, data_dir), output).wait()
    agg_exprs = (
        "count(*) AS events",
        "count(DISTINCT uid) AS uids",
        "min(event_second) AS first_second",
        "max(event_second) AS last_second",
    )
    return (
        read_ingested_events(spark, output)
        .groupBy("event_date", "event_type")
        .agg(*map(expr, agg_exprs))
    )


def dedupe_events_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: int = DEDUP_HORIZON_SECONDS,
) -> DataFrame:
    """Deduplicate redelivered and re-sent events from the topics, retaining state for ``horizon`` seconds."""
    output = output or new_scratch_path(spark, "dedupe")
    start_deduplication(stream_messages(spark, data_dir), output, horizon).wait()
    return read_distinct_events(spark, output)


def impression_match_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    retention: int = RETENTION_SECONDS,
) -> DataFrame:
    """Join each click to the displays of the same impression in the preceding 30 minutes, and compute the delay.

    Across triggers and runs, a click and its display may reach the broker up to ``retention`` seconds apart.
    """
    output = output or new_scratch_path(spark, "matches")
    start_matching(stream_messages(spark, data_dir), output, retention=retention).wait()
    return read_matches(spark, output)


def live_measures_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert the running CTR and click gap per user and window, including open windows."""
    output = output or new_scratch_path(spark, "live")
    start_live_measures(stream_messages(spark, data_dir), output, settings).wait()
    return get_live_measures_table(spark, output).read()


def alert_cooldown_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Emit one CTR alert per burst, suppressing windows that overlap the user's last alert."""
    output = output or new_scratch_path(spark, "alerts")
    start_alerts(stream_messages(spark, data_dir), output, settings).wait()
    return read_alerts(spark, output)


def suspect_registry_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Update the registry of flagged users, with one row per user and anomaly kind, for blocking and follow-up."""
    output = output or new_scratch_path(spark, "registry")
    start_registry(stream_messages(spark, data_dir), output, settings).wait()
    return get_registry_table(spark, output).read()


def _run_single_rule(
    spark: SparkSession, data_dir: str, output: str | None, settings: Settings
) -> DataFrame:
    output = output or new_scratch_path(spark, "detection")
    start_detection(
        stream_messages(spark, data_dir), output, settings, on_invalid="skip"
    ).wait()
    return read_anomalies(spark, output).drop("kind", "run_no")
