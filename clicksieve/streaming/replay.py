"""Replay of stored messages in arrival order, so a job drops the same late data as a live run would have.

Messages are partitioned once by arrival time interval. The partition directories are then moved one at a time
into the job's input directory. A batch can therefore contain any number of files, and a restart resumes at the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

from pyspark.sql import DataFrame

from clicksieve.functions.times import RECEIVED_SECOND, floor_to
from clicksieve.operators.frames import empty_dataframe
from clicksieve.session import partitions_at_most, session_defaults
from clicksieve.sinks.tables import write_partitioned
from clicksieve.storage import StoragePath
from clicksieve.streaming.runner import Job, run_each_batch

# Every state store is opened and committed twice per batch, regardless of size. Only use more stores
# than cores if each still receives this many on-disk bytes of the largest batch.
BATCH_BYTES_PER_STATE_STORE = 32 * 2**20

# Small row groups and equally small splits let multiple cores decode a single-file batch in parallel.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(2**19)}
_SMALL_SPLIT_CONF = {"spark.sql.files.openCostInBytes": str(2**19)}


def replay_by_arrival(
    messages: DataFrame,
    replay_dir: str,
    batch_seconds: int,
    start_job: Callable[[DataFrame], Job],
) -> Job:
    """Replay the available ``messages`` in batches through the job created by ``start_job``, then stop the job.

    Each batch contains the messages that arrived between consecutive multiples of ``batch_seconds``. It is fully
    processed, and the windows it closes are written, before the next batch is delivered.
    """
    if batch_seconds <= 0:
        raise ValueError(f"a batch must have a positive length, got {batch_seconds}")
    spark = messages.sparkSession
    pending_dir, delivered_dir = (
        StoragePath(spark, replay_dir) / name for name in ("waiting", "delivered")
    )

    def partition_by_arrival(backlog: DataFrame, backlog_id: int) -> None:
        if not (pending_dir / str(backlog_id)).exists():
            with pending_dir.draft() as staging_dir, session_defaults(
                backlog.sparkSession, _SMALL_ROW_GROUP_OPTIONS
            ):
                arrival_expr = f"{floor_to(RECEIVED_SECOND, batch_seconds)} AS arrival"
                write_partitioned(
                    backlog.selectExpr("*", arrival_expr), staging_dir, ["arrival"]
                )
                staging_dir.move_to(pending_dir / str(backlog_id))

    run_each_batch(messages, partition_by_arrival, f"{replay_dir}/checkpoint").wait()
    delivered_dir.make_folder()
    batches = list(_iter_pending_batches(pending_dir))
    max_batch_bytes = max(
        ((pending_dir / batch).size() for batch in batches), default=0
    )
    num_state_stores = max(
        spark.sparkContext.defaultParallelism,
        ceil(max_batch_bytes / BATCH_BYTES_PER_STATE_STORE),
    )
    with session_defaults(spark, _SMALL_SPLIT_CONF):
        with partitions_at_most(spark, num_state_stores):
            job = start_job(
                spark.readStream.schema(messages.schema).parquet(
                    str(delivered_dir), recursiveFileLookup=True
                )
            )
        try:
            if delivered_dir.names():
                # After a restart, Spark needs new input before it emits windows that expired in the last batch.
                _deliver_empty_batch(
                    empty_dataframe(spark, messages.schema), delivered_dir
                )
            job.catch_up()
            for batch in batches:
                (pending_dir / batch).move_to(delivered_dir / batch)
                job.catch_up()
        finally:
            job.stop()
    return job


def _deliver_empty_batch(empty_batch: DataFrame, delivered_dir: StoragePath) -> None:
    with delivered_dir.draft() as staging_dir:
        empty_batch.write.parquet(str(staging_dir))
        staging_dir.move_to(delivered_dir / f"restart-{len(delivered_dir.names())}")


def _iter_pending_batches(pending_dir: StoragePath) -> Iterator[str]:
    for backlog_id in sorted(pending_dir.names(), key=int):
        for name in sorted(
            (pending_dir / backlog_id).names(),
            key=lambda name: int(name.removeprefix("arrival=")),
        ):
            yield f"{backlog_id}/{name}"
