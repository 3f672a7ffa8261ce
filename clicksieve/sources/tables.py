"""Readers for the input tables. Each is a Parquet file or directory named ``<table>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve import schemas
from clicksieve.functions.times import epoch_second

ARCHIVE = "ad_events"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived events, including invalid rows."""
    return spark.read.schema(schemas.ARCHIVED_EVENT).parquet(
        table_path(data_dir, ARCHIVE)
    )


def read_events(spark: SparkSession, data_dir: str, key: str = "uid") -> DataFrame:
    """Read the archived events that have a non-null event time and ``key``."""
    return read_archive(spark, data_dir).filter(
        f"{key} IS NOT NULL AND event_second IS NOT NULL"
    )


def read_site_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the general site log as events keyed by ``user_id``."""
    log = spark.read.parquet(table_path(data_dir, "events")).filter(
        "user_id IS NOT NULL AND ts IS NOT NULL"
    )
    return log.selectExpr(
        "user_id",
        "event_type",
        f"{epoch_second('ts', log.schema['ts'].dataType)} AS event_second",
    )


def read_offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offset commit log for all consumer groups."""
    return spark.read.schema(schemas.OFFSET_COMMIT).parquet(
        table_path(data_dir, "offset_commits")
    )


def read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual fraud review verdicts, one per uid, excluding undecided reviews."""
    verdicts = spark.read.schema(schemas.VERDICT).parquet(
        table_path(data_dir, "uid_reviews")
    )
    return verdicts.filter("is_bot IS NOT NULL")


def read_training_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training verdicts. The holdout set is reserved for evaluation."""
    return read_verdicts(spark, data_dir).filter("NOT held_out")


def read_candidate_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate detector configurations, including invalid drafts."""
    return spark.read.schema(schemas.CANDIDATE_SETTING).parquet(
        table_path(data_dir, "detector_settings")
    )
