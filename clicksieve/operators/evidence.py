"""Drill down to the individual gaps, delays and per-second counts behind the measures, for anomaly review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicksieve.config import CTR, Settings, Windows
from clicksieve.functions.events import IS_CLICK, MERGED_COUNTS
from clicksieve.functions.rules import RULES
from clicksieve.operators.skew import replicate_rows
from clicksieve.operators.sliding import BlockLayout
from clicksieve.operators.summaries import (
    BY_USER,
    DISPLAY_SECOND,
    count_per_second,
    with_adjacent_event_times,
)
from clicksieve.schemas import WINDOW_FIELDS


def click_gaps(events: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return one row per click and window with the ``gap`` to the uid's next click in that window (0 if none)."""
    layout = BlockLayout(BY_USER, windows)
    per_second = layout.gather(count_per_second(events.filter(IS_CLICK)))
    clicks = replicate_rows(
        per_second.selectExpr(
            "*", f"lead(second) {layout.in_time_order} AS next_click"
        ),
        "clicks",
    )
    return layout.spread(clicks).selectExpr(
        "uid",
        *WINDOW_FIELDS,
        "second AS click_second",
        "if(copy_no = clicks AND next_click < window_end, next_click - second, 0) AS gap",
    )


def click_delays(events: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return one row per click and window where ``delay`` is defined, with the time of the matched display."""
    layout = BlockLayout(BY_USER, windows)
    over_clause = f"IGNORE NULLS {layout.in_time_order}"
    # A click before the window's first display only counts if a second display follows the matched one.
    display_after_next = f"""
        CASE WHEN displays >= 2 THEN second
             WHEN displays = 1 THEN lead({DISPLAY_SECOND}) {over_clause}
             ELSE least(lead(if(displays >= 2, second, NULL)) {over_clause}, lead({DISPLAY_SECOND}, 2) {over_clause})
        END"""
    per_second = with_adjacent_event_times(
        layout.gather(count_per_second(events)), layout
    ).selectExpr(
        "uid",
        "block",
        "second",
        "clicks",
        "previous_display",
        "next_display",
        f"{display_after_next} AS after_next",
    )
    return (
        layout.spread(replicate_rows(per_second, "clicks"))
        .filter(
            "next_display < window_end AND (previous_display >= window_start OR after_next < window_end)"
        )
        .selectExpr(
            "uid",
            *WINDOW_FIELDS,
            "second AS click_second",
            "if(previous_display >= window_start, previous_display, next_display) AS display_second",
        )
        .selectExpr("*", "click_second - display_second AS delay")
    )


def ctr_timelines(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return each CTR anomaly's active ``seconds`` in order, with the click and display counts for each second.

    Each array has at most one element per second of the window, regardless of event volume.
    """
    layout = BlockLayout(BY_USER, settings.windows)
    summaries = layout.aggregate(
        layout.gather(count_per_second(events)),
        per_pane=[
            *MERGED_COUNTS,
            "collect_list(struct(second, clicks, displays)) AS timeline",
        ],
        per_window=[*MERGED_COUNTS, "flatten(collect_list(timeline)) AS timeline"],
    )
    return (
        summaries.filter(RULES[CTR].fires(settings.thresholds))
        .selectExpr("uid", *WINDOW_FIELDS, "sort_array(timeline) AS timeline")
        .selectExpr(
            "uid",
            *WINDOW_FIELDS,
            "timeline.second AS seconds",
            "timeline.clicks AS click_counts",
            "timeline.displays AS display_counts",
        )
    )
