"""A table of running measures, updated without waiting for windows to close."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clicksieve import schemas
from clicksieve.config import Settings
from clicksieve.functions.measures import CLICK_RATE, MEAN_GAP
from clicksieve.functions.times import hour_bucket
from clicksieve.operators.decode import decode
from clicksieve.sinks.keyed import KeyedTable, TableLayout
from clicksieve.streaming.runner import Job, run_each_batch
from clicksieve.streaming.windows import build_stream_summaries

LIVE_MEASURES = (CLICK_RATE, MEAN_GAP)

# Open windows end within an hour or two, so a trigger rewrites only those partitions.
LAYOUT = TableLayout(
    schema=f"{schemas.USER_WINDOW}, clicks bigint, displays bigint, ctr double, avg_time_diff double",
    keys=("uid", "window_start"),
    partition_name="bucket",
    partition_value=hour_bucket("window_end"),
)


def get_live_measures_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/live_measures", LAYOUT)


def start_live_measures(
    messages: DataFrame,
    output: str,
    settings: Settings = Settings(),
    every: int | None = None,
) -> Job:
    """Upsert the counts, click-through rate and mean time between clicks for each window updated by a trigger."""
    # Disable panes: they only emit their aggregates once closed, which would delay updates.
    summaries = build_stream_summaries(
        LIVE_MEASURES, decode(messages), replace(settings, panes=False)
    )
    measures = summaries.select(
        *schemas.USER_WINDOW_FIELDS,
        "clicks",
        "displays",
        *(measure.column() for measure in LIVE_MEASURES),
    )
    table = get_live_measures_table(messages.sparkSession, output)
    return run_each_batch(
        measures,
        table.upsert,
        f"{output}/checkpoints/live_measures",
        every,
        output_mode="update",
    )
