"""Jobs for tuning windows and thresholds: compare candidate settings and fit thresholds to events and labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import Settings, Windows
from clicksieve.learning.thresholds import find_best_thresholds, trim_click_rates
from clicksieve.operators import tuning
from clicksieve.sources.tables import (
    read_candidate_settings,
    read_events,
    read_training_verdicts,
    read_verdicts,
)

log = logging.getLogger(__name__)


def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anomalies and flagged users for each candidate setting. Invalid settings are logged and skipped."""
    candidates = read_candidate_settings(spark, data_dir)
    for rejected in (
        tuning.get_rejected_candidates(candidates)
        .select("setting_id", "setting_name", "reason")
        .collect()
    ):
        log.warning("setting %d (%s) is rejected: %s", *rejected)
    return tuning.sweep_settings(read_events(spark, data_dir), candidates)


def ctr_threshold_curve(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Count the windows and users flagged by the CTR rule at thresholds from 5% to 100%."""
    return tuning.compute_ctr_curve(read_events(spark, data_dir), windows)


def rule_evaluation(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall against the manual labels."""
    return tuning.evaluate_rules(
        read_events(spark, data_dir), read_verdicts(spark, data_dir), settings
    )


def trimmed_normal_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline CTR and a threshold by iteratively removing outlier users until none remain."""
    return trim_click_rates(read_events(spark, data_dir))


def fit_thresholds(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Find the CTR and click gap thresholds that best separate labeled bots from humans."""
    return find_best_thresholds(
        read_events(spark, data_dir), read_training_verdicts(spark, data_dir), windows
    )
