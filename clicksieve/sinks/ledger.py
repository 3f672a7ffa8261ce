"""Streaming state for previously seen events, kept in a plain Parquet table instead of Spark's state store.

Spark evicts state by watermark and also drops events that arrive behind it, so one client with a fast clock could
cause data loss for all clients. This store never rejects late events, and expires state by broker arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from clicksieve.functions.times import HOUR, floor_to, hour_bucket
from clicksieve.operators.skew import prefilter_by_keys
from clicksieve.sinks.tables import append, read_table
from clicksieve.storage import StoragePath


class EventStateStore:
    """A state table of rows with ``event_second`` and ``received_at`` columns, partitioned by event hour.

    A row is treated as expired for a batch whose rows all arrived more than ``horizon`` seconds after it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, horizon: int):
        self._spark = spark
        self._schema = schema
        self._horizon = horizon
        self._root = StoragePath(spark, path)
        self._root.make_folder()

    def recall(
        self, df: DataFrame, keys: Sequence[str], tolerance_seconds: int = 0
    ) -> DataFrame:
        """Return a superset of the unexpired rows that match a row in ``df`` on ``keys`` within ``tolerance_seconds``.

        Only the hourly partitions around the event times in ``df`` are scanned. Callers should cache ``df``.
        """
        existing_partitions = set(self._root.names())
        if not existing_partitions:
            return read_table(self._spark, self._schema)
        first_hour = floor_to(f"event_second - {tolerance_seconds}", HOUR)
        hours_expr = f"explode(sequence({first_hour}, event_second + {tolerance_seconds}, {HOUR}L)) AS hour"
        agg_exprs = (
            f"collect_set(concat('hour=', {hour_bucket('hour')}))",
            "nvl(unix_seconds(min(received_at)), 0)",
        )
        hours, first_arrival = (
            df.selectExpr(hours_expr, "received_at").selectExpr(*agg_exprs).first()
        )
        candidate_rows = read_table(
            self._spark,
            self._schema,
            *(self._root / hour for hour in sorted(existing_partitions & set(hours))),
        )
        unexpired_rows = candidate_rows.filter(
            col("received_at") >= timestamp_seconds(lit(first_arrival - self._horizon))
        )
        return prefilter_by_keys(unexpired_rows, df, keys)

    def add(self, df: DataFrame) -> None:
        append(
            df.selectExpr("*", f"{hour_bucket('event_second')} AS hour"),
            self._root,
            "hour",
        )
