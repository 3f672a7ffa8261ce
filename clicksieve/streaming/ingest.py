"""Ingestion of the topics into typed tables, deduplicated by offset or by content.

Duplicates are detected against the target tables. These streams have no watermark, so no event is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clicksieve import schemas
from clicksieve.functions.times import DAY
from clicksieve.operators.decode import decode, parse
from clicksieve.operators.frames import null_safe_anti_join
from clicksieve.schemas import EVENT_FIELDS
from clicksieve.sinks.events import read_stored_events, write_events
from clicksieve.sinks.ledger import EventStateStore
from clicksieve.sinks.quarantine import quarantine
from clicksieve.sinks.tables import read_table
from clicksieve.storage import StoragePath, cached
from clicksieve.streaming.runner import Job, run_each_batch

DEDUP_HORIZON_SECONDS = 7 * DAY


def start_ingest(messages: DataFrame, output: str, every: int | None = None) -> Job:
    """Write each valid message once to ``events`` and invalid ones to ``quarantine``, reading and parsing only once."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            write_events(batch.filter("reason IS NULL"), f"{output}/events")
            quarantine(
                batch.filter("reason IS NOT NULL").drop(*EVENT_FIELDS),
                f"{output}/quarantine",
            )

    for table in ("events", "quarantine"):
        StoragePath(messages.sparkSession, f"{output}/{table}").make_folder()
    parsed = parse(messages).withColumn(
        "payload", expr("if(reason IS NULL, NULL, payload)")
    )
    return run_each_batch(parsed, process_batch, f"{output}/checkpoints/events", every)


def read_ingested_events(spark: SparkSession, output: str) -> DataFrame:
    return read_stored_events(spark, f"{output}/events")


def start_deduplication(
    messages: DataFrame,
    output: str,
    retention: int = DEDUP_HORIZON_SECONDS,
    every: int | None = None,
) -> Job:
    """Append events to ``distinct_events``, deduplicating both broker redeliveries and producer resends.

    A new event is always written, regardless of its event time. Its state expires ``retention`` seconds after the
    broker first received it, so a duplicate sent after that is treated as new.
    """
    state_store = EventStateStore(
        messages.sparkSession,
        f"{output}/distinct_events",
        schemas.ARCHIVED_EVENT,
        retention,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.groupBy(*EVENT_FIELDS).agg(expr("min(received_at) AS received_at"))
        ) as events:
            state_store.add(
                null_safe_anti_join(
                    events, state_store.recall(events, EVENT_FIELDS), EVENT_FIELDS
                )
            )

    events = decode(messages).select(*EVENT_FIELDS, "received_at")
    return run_each_batch(
        events, process_batch, f"{output}/checkpoints/distinct_events", every
    )


def read_distinct_events(spark: SparkSession, output: str) -> DataFrame:
    return read_table(spark, schemas.EVENT, f"{output}/distinct_events").select(
        *EVENT_FIELDS
    )
