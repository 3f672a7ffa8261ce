"""Event summaries per key and window, from which the measures are computed.

Counts and the click span can be merged in any order. Gaps and delays depend on adjacent events, but do not
require collecting or sorting events per window: one sorted pass finds each second's adjacent events, and each
window only checks whether they fall within its bounds.

A click has a delay if its window contains at least two displays and the click is not after the last of them. The
delay is measured from the latest display strictly before the click. An *early* click, at or before the window's
first display, is measured from that display instead, so its delay is zero or negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicksieve.config import Windows
from clicksieve.functions.events import (
    CLICK_SPAN,
    EVENT_COUNTS,
    IS_CLICK,
    MERGED_COUNTS,
    MERGED_SPAN,
)
from clicksieve.functions.measures import MEASURES, Measure
from clicksieve.functions.times import ceil_to, floor_to
from clicksieve.operators.sliding import BlockLayout, pane_start
from clicksieve.schemas import WINDOW_FIELDS

BY_USER = ("uid",)

CLICK_SECOND = "if(clicks > 0, second, NULL)"
DISPLAY_SECOND = "if(displays > 0, second, NULL)"

# The gap preceding a second's first click, or 0 if it is too long to fit in any window.
_GAP = "if(clicks > 0 AND second - previous_click < size, second - previous_click, 0)"

# Bounds on the window starts for which a click's adjacent displays are also in the window. Seconds without a click
# do not contribute to the delays, and are grouped with the clicks whose adjacent displays are in the same pane.
_WINDOW_BOUND_EXPRS = (
    f"{floor_to('if(clicks > 0, previous_display, second)', 'slide')} AS has_previous_until",
    f"{ceil_to('next_display - size + 1', 'slide')} AS has_next_from",
)
_PANE_AGGREGATES = (
    *MERGED_COUNTS,
    f"min({CLICK_SECOND}) AS first_click",
    f"max({CLICK_SECOND}) AS last_click",
    f"min({DISPLAY_SECOND}) AS first_display",
    f"max({DISPLAY_SECOND}) AS last_display",
    f"sum({_GAP} * {_GAP}) AS gap_squares",
    f"min({CLICK_SECOND} - {_GAP}) AS first_gap_start",
    "sum(clicks * (second - previous_display)) AS since_previous",
    "sum(clicks * (second - next_display)) AS since_next",
)

# The gap preceding a window's first click starts outside the window, so it is excluded.
_ENTRY_GAP = "(min(first_click) - min(first_gap_start))"
GAP_SQUARE_SUM = (
    f"sum(gap_squares) - nvl({_ENTRY_GAP} * {_ENTRY_GAP}, 0) AS gap_square_sum"
)

_WINDOW_AGGREGATES = (
    *MERGED_COUNTS,
    *MERGED_SPAN,
    "min(first_display) AS first_display",
    "max(last_display) AS last_display",
    GAP_SQUARE_SUM,
    "if(sum(displays) >= 2, sum(if(window_start >= has_next_from, clicks, 0)), 0) AS timed_clicks",
    """sum(CASE WHEN window_start >= has_next_from
                THEN if(window_start <= has_previous_until, since_previous, since_next) END) AS delay_sum""",
)


def count_per_second(events: DataFrame, keys: Sequence[str] = BY_USER) -> DataFrame:
    """Count ``clicks`` and ``displays`` per key and ``second``. Map-side aggregation shrinks hot keys pre-shuffle."""
    return events.groupBy(*keys, expr("bigint(event_second) AS second")).agg(
        *map(expr, EVENT_COUNTS)
    )


def count_per_pane(
    events: DataFrame, windows: Windows, keys: Sequence[str] = BY_USER
) -> DataFrame:
    """Compute counts and the click span per key and pane; ``second`` is the pane's start."""
    pane = expr(f"{pane_start('event_second', windows)} AS second")
    return events.groupBy(*keys, pane).agg(*map(expr, EVENT_COUNTS + CLICK_SPAN))


def with_adjacent_event_times(block_rows: DataFrame, layout: BlockLayout) -> DataFrame:
    """Add the times of the latest click and display strictly before each second, and the first display at or after."""
    over_clause = f"IGNORE NULLS {layout.in_time_order}"
    return block_rows.selectExpr(
        "*",
        f"lag({CLICK_SECOND}) {over_clause} AS previous_click",
        f"lag({DISPLAY_SECOND}) {over_clause} AS previous_display",
        f"coalesce({DISPLAY_SECOND}, lead({DISPLAY_SECOND}) {over_clause}) AS next_display",
    )


def build_basic_summaries(
    events: DataFrame, windows: Windows = Windows(), keys: Sequence[str] = BY_USER
) -> DataFrame:
    """Compute counts and the click span per key and window, without sorting."""
    layout = BlockLayout(keys, windows)
    return layout.aggregate(
        layout.gather(count_per_pane(events, windows, keys)),
        MERGED_COUNTS + MERGED_SPAN,
    )


def build_ordered_summaries(
    events: DataFrame, *window_specs: Windows, keys: Sequence[str] = BY_USER
) -> DataFrame:
    """Build full summaries per key and window. All window specs share the same two shuffles and one sort."""
    layout = BlockLayout(keys, *window_specs)
    per_second = with_adjacent_event_times(
        layout.gather(count_per_second(events, keys)), layout
    )
    return layout.aggregate(
        per_second, _PANE_AGGREGATES, _WINDOW_AGGREGATES, split_by=_WINDOW_BOUND_EXPRS
    )


def build_summaries_for_measures(
    measures: Sequence[Measure],
    events: DataFrame,
    windows: Windows = Windows(),
    keys: Sequence[str] = BY_USER,
) -> DataFrame:
    """Build the cheapest summaries from which ``measures`` can be computed."""
    if all(measure.clicks_only for measure in measures):
        events = events.filter(IS_CLICK)
    if any(measure.ordered for measure in measures):
        return build_ordered_summaries(events, windows, keys=keys)
    return build_basic_summaries(events, windows, keys)


def compute_all_measures(
    events: DataFrame, windows: Windows = Windows(), keys: Sequence[str] = BY_USER
) -> DataFrame:
    """Return counts and all four measures as columns, for every key and window with at least one event."""
    summaries = build_ordered_summaries(events, windows, keys=keys)
    return summaries.select(
        *keys,
        *WINDOW_FIELDS,
        "clicks",
        "displays",
        *(measure.column() for measure in MEASURES),
    )


def compute_measure(
    measure: Measure, events: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Return one measure as ``value``, for every uid and window in which it is defined."""
    values = build_summaries_for_measures([measure], events, windows).select(
        "uid", *WINDOW_FIELDS, measure.column("value")
    )
    return values.filter("value IS NOT NULL")
