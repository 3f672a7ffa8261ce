"""Alerting with a cooldown: a burst falls into up to six overlapping windows but should raise only one alert."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clicksieve import schemas
from clicksieve.config import CTR, Settings
from clicksieve.functions.times import DAY, floor_to
from clicksieve.operators.decode import decode
from clicksieve.operators.frames import empty_dataframe
from clicksieve.sinks.tables import append_batch, read_table
from clicksieve.sinks.totals import AggregateSpec, AggregateTable
from clicksieve.storage import StoragePath, materialize
from clicksieve.streaming.detector import start_anomaly_writer
from clicksieve.streaming.runner import Job

ALERT_SCHEMA = f"{schemas.WINDOW_VALUE}, alert_no int"
LAST_ALERTS_SPEC = AggregateSpec(
    schema="uid string, window_end bigint, alert_no int",
    keys=("uid",),
    merges=("max(window_end) AS window_end", "max(alert_no) AS alert_no"),
)

# Process a large backlog in chunks of this many days to bound the number of windows collected per uid.
DAYS_PER_STEP = 32


def select_alerts(
    anomalies: DataFrame, previous_alerts: DataFrame, days_per_step: int = DAYS_PER_STEP
) -> DataFrame:
    """Select anomalies starting at or after the end of their uid's last alert, continuing its ``alert_no`` sequence."""
    day = expr(floor_to("window_start", DAY))
    days = sorted(
        day_start for (day_start,) in anomalies.select(day).distinct().collect()
    )
    alerts = empty_dataframe(anomalies.sparkSession, ALERT_SCHEMA)
    for chunk in batched(days, days_per_step):
        last_alerts = LAST_ALERTS_SPEC.merged(
            previous_alerts.unionByName(alerts, allowMissingColumns=True)
        )
        new_alerts = _apply_cooldown(
            anomalies.filter(day.between(chunk[0], chunk[-1])), last_alerts
        )
        alerts = alerts.unionByName(
            new_alerts if chunk[-1] == days[-1] else materialize(new_alerts)
        )
    return alerts


def _apply_cooldown(anomalies: DataFrame, last_alerts: DataFrame) -> DataFrame:
    cooldown_end_expr = "coalesce(try_element_at(raised, -1).window_end, window_end)"
    alerts_expr = f"""aggregate(
        windows, slice(windows, 1, 0),
        (raised, next) -> if(next.window_start < {cooldown_end_expr}, raised, array_append(raised, next)))"""
    return (
        anomalies.groupBy("uid")
        .agg(
            expr(
                "sort_array(collect_list(struct(window_start, window_end, value))) AS windows"
            )
        )
        .join(last_alerts, "uid", "left")
        .selectExpr(
            "uid", "alert_no", f"posexplode({alerts_expr}) AS (position, alert)"
        )
        .selectExpr("uid", "alert.*", "nvl(alert_no, 0) + position + 1 AS alert_no")
    )


def start_alerts(
    messages: DataFrame,
    output: str,
    settings: Settings = Settings(),
    every: int | None = None,
) -> Job:
    """Append click-through rate alerts to ``alerts``, tracking the latest per uid in ``last_alerts`` for restarts."""
    spark = messages.sparkSession
    last_alerts_table = AggregateTable(spark, f"{output}/last_alerts", LAST_ALERTS_SPEC)

    def write_alerts(anomalies: DataFrame, batch_id: int) -> None:
        alerts = select_alerts(anomalies, last_alerts_table.read(of=anomalies))
        if batch_path := append_batch(alerts, f"{output}/alerts", batch_id):
            last_alerts_table.add(read_table(spark, ALERT_SCHEMA, batch_path), batch_id)

    StoragePath(spark, f"{output}/alerts").make_folder()
    return start_anomaly_writer(
        decode(messages), output, settings.only(CTR), write_alerts, every
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    return read_table(spark, ALERT_SCHEMA, f"{output}/alerts").drop("batch")
