"""The registry of suspect users: one row per uid and kind, updated by the streaming detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import Settings
from clicksieve.operators.decode import decode
from clicksieve.sinks.totals import AggregateSpec, AggregateTable
from clicksieve.streaming.detector import start_anomaly_writer
from clicksieve.streaming.runner import Job

SUSPECTS_SPEC = AggregateSpec(
    schema="uid string, kind string, anomalies bigint, first_seen bigint, last_seen bigint",
    keys=("uid", "kind"),
    merges=(
        "sum(anomalies) AS anomalies",
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
    ),
)

_SINGLE_WINDOW_EXPRS = (
    "1L AS anomalies",
    "window_end AS first_seen",
    "window_end AS last_seen",
)


def get_registry_table(spark: SparkSession, output: str) -> AggregateTable:
    return AggregateTable(spark, f"{output}/registry", SUSPECTS_SPEC)


def start_registry(
    messages: DataFrame,
    output: str,
    settings: Settings = Settings(),
    every: int | None = None,
) -> Job:
    """Count each closed anomalous window once per uid and kind, tracking the earliest and latest window end."""
    table = get_registry_table(messages.sparkSession, output)

    def update_registry(anomalies: DataFrame, batch_id: int) -> None:
        table.add(
            anomalies.selectExpr(*SUSPECTS_SPEC.keys, *_SINGLE_WINDOW_EXPRS), batch_id
        )

    return start_anomaly_writer(
        decode(messages), output, settings, update_registry, every
    )
