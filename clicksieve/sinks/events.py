"""The table of decoded messages, partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve import schemas
from clicksieve.functions.times import utc_date
from clicksieve.schemas import EVENT_FIELDS, POSITION_FIELDS
from clicksieve.sinks.tables import append_missing, read_table


def write_events(events: DataFrame, path: str) -> None:
    """Write each message exactly once, with its topic, partition, offset and arrival time.

    Nearly all rows in a batch share a date, so the write keeps the deduplication's partitioning and skips rebalancing.
    """
    deduplicated = events.select(
        *POSITION_FIELDS, *EVENT_FIELDS, "received_at"
    ).distinct()
    with_date = deduplicated.selectExpr(
        "*", f"{utc_date('event_second')} AS event_date"
    )
    append_missing(
        with_date,
        path,
        POSITION_FIELDS,
        by_date="event_date",
        time_column="received_at",
        gather=False,
    )


def read_stored_events(spark: SparkSession, path: str) -> DataFrame:
    return read_table(
        spark, f"{schemas.POSITION}, {schemas.ARCHIVED_EVENT}, event_date date", path
    )
