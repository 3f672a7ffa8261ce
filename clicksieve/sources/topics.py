"""Readers that combine both message topics into one batch or streaming DataFrame, from Kafka or from files.

Every reader returns ``topic``, ``partition_no``, ``log_offset``, ``received_at`` and the raw ``payload``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clicksieve import schemas
from clicksieve.sources.tables import table_path
from clicksieve.storage import StoragePath

# Maps each topic to the table that holds its messages when reading from files.
TOPIC_TABLES = {"clicks": "click_messages", "displays": "display_messages"}

# The consumer group under which the detector has committed its offsets.
DETECTOR_GROUP = "test"

# Sentinel that Spark's Kafka source uses for the earliest offset of a partition.
EARLIEST_OFFSET = -2


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union_topics(
        lambda table: spark.read.schema(schemas.TOPIC_FILE).parquet(
            table_path(data_dir, table)
        )
    )


def stream_messages(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the message tables as new files arrive.

    By default a trigger reads all available files in one micro-batch, so file order cannot make a message late.
    """

    def stream_table(table: str) -> DataFrame:
        if not StoragePath(spark, table_path(data_dir, table)).exists():
            raise FileNotFoundError(table_path(data_dir, table))
        reader = spark.readStream.schema(schemas.TOPIC_FILE)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        # The file source treats a plain path as a directory; a glob also supports single-file tables.
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
        return reader.parquet(table_path(escaped_dir, f"{{{table}}}"))

    return _union_topics(stream_table)


def _union_topics(load_table: Callable[[str], DataFrame]) -> DataFrame:
    topic_dfs = (
        load_table(table).select(lit(topic).alias("topic"), "*")
        for topic, table in TOPIC_TABLES.items()
    )
    return reduce(DataFrame.unionByName, topic_dfs)


@dataclass(frozen=True)
class Broker:
    """Kafka source configuration. Requires the ``spark-sql-kafka-0-10`` package.

    ``starting_offsets`` only applies to a job's first run. Later runs resume from the checkpoint.
    A partition with a backlog larger than ``messages_per_task`` is split across multiple tasks.
    """

    servers: str = "localhost:9092"
    topics: tuple[str, ...] = tuple(TOPIC_TABLES)
    starting_offsets: str = "earliest"
    messages_per_task: int = 100_000
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def starting_at(
        self, committed_offsets: DataFrame, partition_counts: Mapping[str, int]
    ) -> Broker:
        """Return a copy of this source that starts at a consumer group's ``next_offset`` in each partition.

        ``partition_counts`` is keyed by topic. Partitions with no committed offset start at the earliest offset.
        """
        offsets = {
            topic: dict.fromkeys(range(partition_counts[topic]), EARLIEST_OFFSET)
            for topic in self.topics
        }
        for topic, partition, offset in committed_offsets.select(
            "topic", "partition_no", "next_offset"
        ).collect():
            if partition in offsets.get(topic, ()):
                offsets[topic][partition] = offset
        return replace(self, starting_offsets=json.dumps(offsets))

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": self.starting_offsets,
            "maxRecordsPerPartition": str(self.messages_per_task),
            **self.extra_options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "topic",
        "bigint(`partition`) AS partition_no",
        "`offset` AS log_offset",
        "`timestamp` AS received_at",
        "value AS payload",
    )
