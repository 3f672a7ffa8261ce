"""Anomaly and traffic reports on the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import Settings, Windows
from clicksieve.operators import reports, traffic
from clicksieve.operators.anomalies import detect, rule_flags
from clicksieve.sources.tables import read_events


def anomaly_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Merge overlapping anomalous windows into episodes per user and kind."""
    return reports.merge_anomaly_episodes(
        detect(read_events(spark, data_dir), settings)
    )


def anomaly_kind_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Measure rule overlap by counting windows and users for each combination of triggered rules."""
    return reports.count_flag_combinations(
        rule_flags(read_events(spark, data_dir), settings), settings.kinds
    )


def daily_top_suspects(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    places: int = 20,
) -> DataFrame:
    """Return the top ``places`` users by anomaly count for each day, for manual review."""
    return reports.rank_top_suspects(
        detect(read_events(spark, data_dir), settings), places
    )


def hourly_ctr_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly CTR, overall and as the mean and median across users, to validate the assumed 10% baseline."""
    return traffic.hourly_click_rates(read_events(spark, data_dir))


def measure_quantiles_approx(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Compute approximate percentiles of three measures over all users and windows, to compare with the thresholds."""
    return traffic.measure_percentiles(read_events(spark, data_dir), windows)


def window_audience_approx(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Estimate distinct users, clicking users and IP addresses per window, as context for anomaly counts."""
    return traffic.estimate_audience(read_events(spark, data_dir), windows)


def heavy_clickers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who account for at least 0.2% of a day's clicks, with approximate counts."""
    return traffic.find_heavy_clickers(read_events(spark, data_dir))
