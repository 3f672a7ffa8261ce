"""Quarantine table for messages that failed to decode, retained for repair and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve import schemas
from clicksieve.functions.times import RECEIVED_SECOND, utc_date
from clicksieve.sinks.tables import append_missing, read_table


def quarantine(invalid_messages: DataFrame, path: str) -> None:
    """Write each invalid message exactly once, with its topic, partition, offset, arrival time, reason and raw payload."""
    with_date = invalid_messages.distinct().selectExpr(
        "*", f"{utc_date(RECEIVED_SECOND)} AS received_date"
    )
    append_missing(
        with_date,
        path,
        schemas.POSITION_FIELDS,
        by_date="received_date",
        time_column="received_at",
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, schemas.QUARANTINED_MESSAGE, path)
