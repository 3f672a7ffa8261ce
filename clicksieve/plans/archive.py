"""Jobs that validate the event archive and update it and its anomalies with messages from the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from clicksieve import schemas
from clicksieve.config import CTR, Settings
from clicksieve.functions.times import utc_date
from clicksieve.operators import archive
from clicksieve.operators.anomalies import detect
from clicksieve.operators.decode import decode
from clicksieve.sinks.keyed import KeyedTable, TableLayout
from clicksieve.sources.tables import ARCHIVE, read_archive, read_events, table_path
from clicksieve.sources.topics import read_messages
from clicksieve.storage import materialize, new_scratch_path

EVENT_TABLE = TableLayout(
    schema=f"{schemas.ARCHIVED_EVENT}, origin string",
    keys=schemas.EVENT_FIELDS,
    partition_name="event_date",
    partition_value=utc_date("event_second"),
)
CTR_ANOMALY_TABLE = TableLayout(
    schema=schemas.WINDOW_VALUE,
    keys=("uid", "window_start"),
    partition_name="date",
    partition_value=utc_date("window_end"),
)


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive schema, then count unusable, unknown-type, duplicate and clock-skewed rows per day."""
    archive.validate_schema(spark.read.parquet(table_path(data_dir, ARCHIVE)).schema)
    return archive.quality_by_day(read_archive(spark, data_dir))


def merge_messages_into_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge archive and topic events into one deduplicated table, keeping each event's earliest arrival time.

    The first run loads the archive. A merge rewrites only the date partitions that it changes.
    """
    table = KeyedTable(spark, output or new_scratch_path(spark, "events"), EVENT_TABLE)
    if table.is_new:
        table.upsert(
            archive.deduplicate_arrivals(read_events(spark, data_dir), "archive"),
            bulk=True,
        )
    arrivals = materialize(
        archive.deduplicate_arrivals(decode(read_messages(spark, data_dir)), "messages")
    )
    table.upsert(
        archive.get_arrival_upserts(table.read_near(arrivals), arrivals), bulk=True
    )
    return table.read()


def late_event_anomaly_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Update the stored click-through anomalies to account for messages received after the last archived event.

    The first run stores the archive's anomalies. Returns a comparison of the table before and after the upsert.
    """
    archived_events = read_events(spark, data_dir)
    table = KeyedTable(
        spark, output or new_scratch_path(spark, "anomalies"), CTR_ANOMALY_TABLE
    )
    if table.is_new:
        table.upsert(detect(archived_events, settings.only(CTR)).drop("kind"))

    (archive_end,) = (
        read_archive(spark, data_dir)
        .selectExpr("unix_micros(max(received_at))")
        .first()
    )
    messages = read_messages(spark, data_dir)
    if archive_end is not None:
        messages = messages.filter(
            col("received_at") > timestamp_micros(lit(archive_end))
        )

    before = table.read()
    recomputed = archive.recompute_ctr_anomalies(
        archived_events, decode(messages), settings
    )
    table.upsert(
        archive.get_anomaly_changes(before, recomputed), delete_where="value IS NULL"
    )
    return archive.compare_anomalies(before, table.read())
