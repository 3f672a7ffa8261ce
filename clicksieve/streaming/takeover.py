"""Start a job from a consumer group's committed offsets, so messages it already consumed are not reported again."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.operators.offsets import get_committed_offsets, filter_from_offsets
from clicksieve.sources.tables import read_offset_commits
from clicksieve.sources.topics import Broker, stream_messages
from clicksieve.storage import StoragePath


def open_message_stream(
    spark: SparkSession,
    source: Broker | str,
    output: str,
    group_id: str | None = None,
    commits_dir: str | None = None,
    partition_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Open a Kafka or file message stream for the job in ``output``, starting at the offsets of ``group_id`` if set.

    The commit table is read from ``commits_dir``, which defaults to the data directory. The group's offsets are
    snapshotted on the job's first run, so later commits do not affect a restart. Kafka requires a starting offset for
    every partition, so pass ``partition_counts`` for topics whose highest partition is missing from the commit table.
    """
    checkpoint_dir = StoragePath(spark, f"{output}/checkpoints")
    offsets_path = checkpoint_dir / "start"
    is_kafka = isinstance(source, Broker)
    if group_id is not None:
        if is_kafka and not commits_dir:
            raise ValueError(
                "taking over from a group on a broker needs the folder of the commit table"
            )
        commits = read_offset_commits(spark, commits_dir or source)
        if not checkpoint_dir.names():
            with checkpoint_dir.draft() as staging_dir:
                get_committed_offsets(commits, group_id).write.parquet(str(staging_dir))
                staging_dir.move_to(offsets_path)
        if is_kafka and offsets_path.exists():
            inferred_counts = dict(
                commits.groupBy("topic").agg(F.max("partition_no") + 1).collect()
            )
            resolved_counts = (
                dict.fromkeys(source.topics, 1)
                | inferred_counts
                | dict(partition_counts or {})
            )
            source = source.starting_at(
                spark.read.parquet(str(offsets_path)), resolved_counts
            )

    if is_kafka:
        return source.stream(spark)
    messages = stream_messages(spark, source)
    return (
        filter_from_offsets(messages, spark.read.parquet(str(offsets_path)))
        if offsets_path.exists()
        else messages
    )
