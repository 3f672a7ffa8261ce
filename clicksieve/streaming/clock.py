"""Stream time semantics, based on a watermarked timestamp column named ``clock``.

Spark's watermark starts at the Unix epoch and would drop earlier events as late, but clients with unset clocks
do send them. Event times are therefore shifted forward by a fixed offset that is subtracted from the results. The
offset is only visible in Spark's progress reports, where the watermark is about 68 years ahead.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from clicksieve.config import Clock, Settings
from clicksieve.functions.times import EARLIEST_SECOND


def clock_offset_seconds(settings: Settings) -> int:
    """Return the ``clock`` offset in seconds, rounded up to a multiple of the slide to preserve window alignment."""
    slide = settings.windows.slide
    return (
        ceil((1 - EARLIEST_SECOND) / slide) * slide
        if settings.clock is Clock.EVENT
        else 0
    )


def with_clock(
    events: DataFrame, settings: Settings, condition: str = "true", drain: bool = False
) -> DataFrame:
    """Add a watermarked ``clock`` column and filter by ``condition``. Excluded events still advance the watermark.

    The wall clock also advances without events. With ``drain`` it moves past all open windows to close them.
    Use this only for a job's final run, since a restart would treat new events as late.
    """
    if drain and settings.clock is not Clock.WALL:
        raise ValueError("only the wall clock can be drained")
    clock_expr = {
        Clock.EVENT: f"timestamp_seconds(event_second + {clock_offset_seconds(settings)}L)",
        Clock.ARRIVAL: "received_at",
        Clock.WALL: "current_timestamp()",
    }[settings.clock]
    timestamped = events.selectExpr(
        "*", f"{clock_expr} AS clock", f"{condition} AS keep"
    )
    if settings.clock is Clock.WALL:
        drain_offset = settings.windows.size + settings.lateness if drain else 0
        rate_reader = events.sparkSession.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        heartbeats = rate_reader.load().selectExpr(
            f"timestampadd(SECOND, {drain_offset}, {clock_expr}) AS clock",
            "false AS keep",
        )
        timestamped = timestamped.unionByName(heartbeats, allowMissingColumns=True)
    # The year-1 comparison never matches. Referencing clock prevents predicate pushdown below the watermark.
    watermarked = timestamped.withWatermark("clock", f"{settings.lateness} seconds")
    return watermarked.filter("keep OR clock = TIMESTAMP '0001-01-01'").drop("keep")
