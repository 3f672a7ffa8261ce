"""Batch anomaly detection jobs and their variants, run on the event archive or JSON dumps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import RollingPolicy, Settings
from clicksieve.functions.times import floor_to, hour_bucket
from clicksieve.operators import impressions, spacing
from clicksieve.operators.anomalies import (
    detect,
    detect_by_address,
    flag_anomalous_clicks,
)
from clicksieve.operators.archive import distinct_events
from clicksieve.operators.decode import decode, invalid_messages
from clicksieve.operators.sliding import last_closed_start
from clicksieve.sinks.lines import (
    PARTITION_FIELDS,
    format_anomaly_lines,
    write_anomaly_lines,
)
from clicksieve.sinks.tables import read_table, overwrite_partitions
from clicksieve.sources.tables import read_events
from clicksieve.sources.text import read_dumps
from clicksieve.storage import StoragePath, materialize, new_scratch_path


def archive_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect click-through rate, click gap and click delay anomalies per user and window in the archive."""
    return detect(read_events(spark, data_dir), settings)


def anomaly_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
    variance: bool = True,
) -> DataFrame:
    """Backfill anomalies from the archive, partitioned by kind and hour.

    A rerun overwrites the partitions of all kinds for the hours it covers. An hour is covered if any event's
    window ends in it, whether or not that window is anomalous.
    """

    @cache
    def get_covered_hours() -> set[str]:
        windows = settings.windows
        first_start = (
            f"{last_closed_start('event_second', windows)} + {windows.slide} AS first"
        )
        ranges = read_events(spark, data_dir).selectExpr(
            first_start, f"{floor_to('event_second', windows.slide)} AS last"
        )
        window_starts = ranges.distinct().selectExpr(
            f"explode(sequence(first, last, {windows.slide}L)) AS start"
        )
        return {
            bucket
            for (bucket,) in window_starts.selectExpr(
                hour_bucket(f"start + {windows.size}")
            )
            .distinct()
            .collect()
        }

    def is_covered(partition: str) -> bool:
        return partition.rpartition("=")[2] in get_covered_hours()

    anomalies = archive_anomalies(
        spark, data_dir, settings.with_variance() if variance else settings
    )
    bucketed = anomalies.selectExpr("*", f"{hour_bucket('window_end')} AS bucket")
    return overwrite_partitions(
        bucketed,
        output or new_scratch_path(spark, "backfill"),
        PARTITION_FIELDS,
        is_covered,
    )


def anomaly_text_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
    rolling: RollingPolicy = RollingPolicy(),
    escape: bool = False,
) -> DataFrame:
    """Export the archive's anomalies as "(uid,value)" lines to a new directory, partitioned by kind and hour.

    The files contain exactly the returned lines. Each uid is written verbatim, including line breaks, unless
    ``escape`` is set.
    """
    output = output or new_scratch_path(spark, "export")
    if StoragePath(spark, output).exists():
        raise FileExistsError(f"an export needs a new folder, but {output} exists")
    anomalies = materialize(archive_anomalies(spark, data_dir, settings))
    write_anomaly_lines(anomalies, output, batch_id=0, rolling=rolling, escape=escape)
    return format_anomaly_lines(anomalies, escape).select(*PARTITION_FIELDS, "line")


def replay_dumps(
    spark: SparkSession,
    folders: Sequence[str],
    rejects: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Detect anomalies in JSON Lines dumps, writing undecodable lines to the new directory ``rejects``."""
    messages = read_dumps(spark, folders)
    invalid_messages(messages).write.parquet(rejects)
    return detect(decode(messages), settings)


def deduplicated_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect anomalies in deduplicated events, so that retries are not mistaken for fraud."""
    return detect(distinct_events(read_events(spark, data_dir)), settings)


def ip_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect anomalies per IP address to catch bots that rotate their uid."""
    return detect_by_address(read_events(spark, data_dir, key="ip"), settings)


def impression_delay_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Apply the click delay rule, measuring each click from the display with the same impression ID."""
    return impressions.detect_fast_clicks(read_events(spark, data_dir), settings)


def true_click_gap_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect windows with a true mean click gap under 2 seconds and report whether the default rule flags them."""
    return spacing.fast_clicking(read_events(spark, data_dir), settings)


def regular_click_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect users who click at regular intervals, regardless of the interval length."""
    return spacing.detect_regular_clicks(read_events(spark, data_dir), settings)


def clicks_without_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with clicks that have no matching display or that precede it."""
    return impressions.find_clicks_without_display(read_events(spark, data_dir))


def flag_suspect_clicks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write all clicks to a new table for billing, partitioned into ``suspect=true`` and ``suspect=false``."""
    output = output or new_scratch_path(spark, "clicks")
    clicks = flag_anomalous_clicks(read_events(spark, data_dir), settings)
    clicks.write.partitionBy("suspect").parquet(output)
    return read_table(spark, clicks.schema, output)
