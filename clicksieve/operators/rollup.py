"""Pre-aggregate events into time slots so measures over longer windows can be computed without the raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicksieve.config import Windows
from clicksieve.functions.events import MERGED_COUNTS, MERGED_SPAN
from clicksieve.functions.measures import CLICK_RATE, CLICK_GAP_VARIANCE, MEAN_GAP
from clicksieve.operators.sliding import BlockLayout
from clicksieve.operators.summaries import (
    BY_USER,
    GAP_SQUARE_SUM,
    build_ordered_summaries,
)
from clicksieve.schemas import WINDOW_FIELDS

SLOT_SECONDS = 300
SLOT_SCHEMA = (
    "uid string, slot_start bigint, clicks bigint, displays bigint, first_click bigint, last_click bigint, "
    "first_display bigint, last_display bigint, gap_square_sum bigint"
)


def roll_up(events: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Aggregate events per uid and slot into counts, first and last times, and the sum of squared click gaps."""
    return build_ordered_summaries(
        events, Windows(slot_seconds, slot_seconds)
    ).selectExpr(
        "uid",
        "window_start AS slot_start",
        "clicks",
        "displays",
        "first_click",
        "last_click",
        "first_display",
        "last_display",
        "gap_square_sum",
    )


def compute_measures_from_slots(
    slots: DataFrame, windows: Windows, slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Compute click rate, mean gap and gap variance for slot-aligned windows, exactly matching raw-event results."""
    if windows.size % slot_seconds or windows.slide % slot_seconds:
        raise ValueError(
            f"{windows} cannot be built from slots of {slot_seconds} seconds"
        )
    layout = BlockLayout(BY_USER, windows)
    slots_with_gaps = layout.gather(
        slots.withColumnRenamed("slot_start", "second")
    ).selectExpr(
        "*",
        f"first_click - lag(last_click) IGNORE NULLS {layout.in_time_order} AS bridge",
    )
    inter_slot_gap = "if(bridge < size, bridge, 0)"
    summaries = layout.aggregate(
        slots_with_gaps,
        per_pane=[
            *MERGED_COUNTS,
            *MERGED_SPAN,
            f"sum(gap_square_sum + {inter_slot_gap} * {inter_slot_gap}) AS gap_squares",
            f"min(first_click - {inter_slot_gap}) AS first_gap_start",
        ],
        per_window=[*MERGED_COUNTS, *MERGED_SPAN, GAP_SQUARE_SUM],
    )
    measures = (
        measure.column() for measure in (CLICK_RATE, MEAN_GAP, CLICK_GAP_VARIANCE)
    )
    return summaries.select("uid", *WINDOW_FIELDS, "clicks", "displays", *measures)
