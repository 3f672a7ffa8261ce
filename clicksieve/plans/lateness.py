"""Jobs that simulate the watermark on the archive to measure dropped late data and tune the watermark delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import Settings, Windows
from clicksieve.operators import lateness
from clicksieve.sources.tables import read_events


def watermark_progress(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report the event-time watermark for each minute of arrival time."""
    return lateness.watermark_by_minute(read_events(spark, data_dir), settings)


def late_event_report(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """List events that arrived behind the watermark and how many of their windows had already closed."""
    return lateness.late_events(read_events(spark, data_dir), settings)


def late_drop_ctr_impact(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compare CTR anomalies with and without late events, labelling each as missed, a false alarm or found in both."""
    return lateness.compare_live_and_full_ctr(read_events(spark, data_dir), settings)


def watermark_delay_tradeoff(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Count the events that each candidate watermark delay would drop from some or all of their windows."""
    return lateness.losses_by_bound(read_events(spark, data_dir), windows=windows)


def fast_clock_report(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report users whose clock skew advances the watermark and how many events miss windows because of each user."""
    return lateness.detect_clock_skew(read_events(spark, data_dir), settings)
