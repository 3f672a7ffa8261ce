"""Helpers to start streaming queries with sensible defaults and manage multiple queries as one job."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from threading import Event
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from clicksieve.session import is_local, listing_defaults, session_defaults
from clicksieve.storage import StoragePath

logger = logging.getLogger(__name__)

_PACKAGE = "org.apache.spark.sql.execution.streaming"
_RENAMING_FILE_MANAGER = (
    f"{_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)
_STATE_STORE = "spark.sql.streaming.stateStore"
_REPORT_INTERVAL_SECONDS = 10

# Keep state off-heap in RocksDB and upload only the changelog. Object hash aggregation falls back to sorting
# after 128 groups by default; the buffers here are small, so the threshold can be much higher.
STREAM_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": f"{_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}


class LateRowListener(StreamingQueryListener):
    """Counts and logs the rows dropped by the watermark in each trigger of the query identified by ``name``."""

    def __init__(self, spark: SparkSession):
        self.name = f"clicksieve-{uuid4().hex}"
        self.total = 0
        self.ended = Event()
        self._spark, self._run_id = spark, None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        num_dropped = sum(
            operator.numRowsDroppedByWatermark
            for operator in event.progress.stateOperators
        )
        if num_dropped and event.progress.name == self.name:
            self.total += num_dropped
            logger.warning(
                "trigger %d dropped %d late updates, %d so far",
                event.progress.batchId,
                num_dropped,
                self.total,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._spark.streams.removeListener(self)
            self.ended.set()


@dataclass(frozen=True)
class Job:
    """One or more running streaming queries. Combine two jobs with ``first + second``."""

    queries: tuple[StreamingQuery, ...]
    counters: tuple[LateRowListener, ...]

    def __add__(self, other: Job) -> Job:
        return Job(self.queries + other.queries, self.counters + other.counters)

    def wait(self) -> Job:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        active_queries = list(self.queries)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self

    def catch_up(self) -> None:
        """Block until the running queries have processed all currently available data."""
        for query in self.queries:
            # Wait twice: the first wait may be satisfied by a trigger that polled the source before this call.
            query.processAllAvailable()
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop the queries and wait briefly for their final progress events."""
        for query in self.queries:
            query.stop()
        for listener in self.counters:
            listener.ended.wait(_REPORT_INTERVAL_SECONDS)

    def late_rows(self) -> int:
        """Return the total number of pre-aggregated rows dropped in this run because their window had closed."""
        return sum(listener.total for listener in self.counters)


def run_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    every: int | None = None,
    output_mode: str = "append",
) -> Job:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as a restart may replay the last batch.

    With ``every``, the query triggers at that interval until stopped; otherwise it processes available data and stops.
    """
    spark = stream.sparkSession
    trigger = (
        {"processingTime": f"{every} seconds"}
        if every is not None
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    listener = LateRowListener(spark)
    spark.streams.addListener(listener)
    defaults = (
        STREAM_DEFAULTS
        | _local_defaults(spark)
        | _commit_defaults(StoragePath(spark, checkpoint_dir))
    )
    with session_defaults(spark, defaults), listing_defaults(spark):
        return Job(
            (writer.queryName(listener.name).trigger(**trigger).start(),), (listener,)
        )


def _local_defaults(spark: SparkSession) -> dict[str, str]:
    """In local mode, use one shuffle partition (and so one state store) per core instead of the default 200."""
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def _commit_defaults(checkpoint_dir: StoragePath) -> dict[str, str]:
    """Commit by plain rename on mounted file systems, where Spark's default spawns several processes per file."""
    return (
        {"spark.sql.streaming.checkpointFileManagerClass": _RENAMING_FILE_MANAGER}
        if checkpoint_dir.is_mounted
        else {}
    )
