"""Build per-window summaries and anomalies from an event stream, as streaming DataFrames for any sink.

All aggregations use map-side partial aggregation, and their state size is bounded by the window length. A hot
uid with a third of the traffic therefore needs no more state than any other uid that is active every second.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, window

from clicksieve.config import Clock, Settings, Windows
from clicksieve.functions import timelines
from clicksieve.functions.events import (
    CLICK_SPAN,
    EVENT_COUNTS,
    IS_CLICK,
    MERGED_COUNTS,
    MERGED_SPAN,
)
from clicksieve.functions.measures import Measure
from clicksieve.functions.rules import get_required_measures
from clicksieve.operators.anomalies import find_window_anomalies
from clicksieve.streaming.clock import clock_offset_seconds, with_clock


def detect_stream_anomalies(
    events: DataFrame, settings: Settings = Settings(), drain: bool = False
) -> DataFrame:
    """Return one row per anomaly. In append mode, each is emitted once, when the watermark passes its window end."""
    return find_window_anomalies(
        build_stream_summaries(
            get_required_measures(settings), events, settings, drain
        ),
        settings,
    )


def build_stream_summaries(
    measures: Sequence[Measure],
    events: DataFrame,
    settings: Settings,
    drain: bool = False,
) -> DataFrame:
    """Summarize events per uid and window, using the cheapest aggregation that supports ``measures``."""
    event_filter = (
        IS_CLICK if all(measure.clicks_only for measure in measures) else "true"
    )
    timed_events = with_clock(events, settings, event_filter, drain)
    window_start = _window_start(settings)
    window_columns = [
        f"{window_start} AS window_start",
        f"{window_start} + {settings.windows.size} AS window_end",
    ]
    base_columns = [
        "uid",
        *window_columns,
        "clicks",
        "displays",
        "first_click",
        "last_click",
    ]
    if any(measure.ordered for measure in measures):
        # Most windows have no clicks, so skip computing their digest.
        digests = _digests(timed_events, settings).withColumn(
            "digest", expr("if(clicks > 0, digest, NULL)")
        )
        return digests.selectExpr(*base_columns, *timelines.DIGEST_SUMS)
    return _aggregate_windows(timed_events, settings, ["uid"]).selectExpr(*base_columns)


def time_window(time_column: str, windows: Windows) -> Column:
    return window(time_column, f"{windows.size} seconds", f"{windows.slide} seconds")


def _window_start(settings: Settings) -> str:
    return f"(unix_seconds(window.start) - {clock_offset_seconds(settings)})"


def _pane_settings(settings: Settings) -> Settings:
    """Return a copy of ``settings`` with tumbling windows of one pane, i.e. gcd(size, slide) seconds."""
    pane_size = gcd(settings.windows.size, settings.windows.slide)
    return replace(settings, windows=Windows(pane_size, pane_size), panes=False)


def _aggregate_windows(
    timed_events: DataFrame,
    settings: Settings,
    keys: Sequence[str],
    tally: bool = False,
) -> DataFrame:
    """Aggregate counts, click span and an optional histogram (``tally``) per ``window`` and key, directly or via panes."""
    if not settings.panes:
        event_aggs = [
            *EVENT_COUNTS,
            *CLICK_SPAN,
            *([timelines.HISTOGRAM_AGG] if tally else []),
        ]
        return timed_events.groupBy(*keys, time_window("clock", settings.windows)).agg(
            *map(expr, event_aggs)
        )
    pane_aggs = [
        *MERGED_COUNTS,
        *MERGED_SPAN,
        *(["flatten(collect_list(tally)) AS tally"] if tally else []),
    ]
    panes = _aggregate_windows(timed_events, _pane_settings(settings), keys, tally)
    return panes.groupBy(*keys, time_window("window", settings.windows)).agg(
        *map(expr, pane_aggs)
    )


def _digests(timed_events: DataFrame, settings: Settings) -> DataFrame:
    """Compute counts, click span and the ``digest`` of time-ordered events per ``window`` and uid."""
    window_start = _window_start(settings)
    # Event-time panes are consecutive, so a closed pane only needs to emit its digest. Panes of other clocks overlap.
    if settings.panes and settings.clock is Clock.EVENT:
        panes = _digests(timed_events, _pane_settings(settings)).selectExpr(
            "*", f"{window_start} AS stretch"
        )
        pane_aggs = (
            *MERGED_COUNTS,
            *MERGED_SPAN,
            "collect_list(struct(stretch, digest)) AS digests",
        )
        windows = panes.groupBy("uid", time_window("window", settings.windows)).agg(
            *map(expr, pane_aggs)
        )
        merged_digest = timelines.merge_digests(
            "digests", offset=f"(entry.stretch - {window_start})"
        )
        return windows.selectExpr("*", f"{merged_digest} AS digest")

    histogram_items = timed_events.selectExpr("*", timelines.HISTOGRAM_ITEM)
    digest = timelines.histogram_to_digest("tally", window_start)
    if (
        settings.clock is Clock.EVENT
        and settings.windows.size <= timelines.HISTOGRAM_SECONDS
    ):
        histograms = _aggregate_windows(histogram_items, settings, ["uid"], tally=True)
        return histograms.selectExpr("*", f"{digest} AS digest")

    # Events in these windows can span more time than one histogram covers, so build one histogram per time bucket.
    histogram_items = histogram_items.selectExpr(
        "*", f"floor(event_second / {timelines.HISTOGRAM_SECONDS}) AS stretch"
    )
    histograms = _aggregate_windows(
        histogram_items, settings, ["uid", "stretch"], tally=True
    )
    merged_digest = timelines.merge_digests("collect_list(struct(stretch, digest))")
    grouped_buckets = histograms.selectExpr("*", f"{digest} AS digest").groupBy(
        "uid", "window"
    )
    return grouped_buckets.agg(
        *map(expr, [*MERGED_COUNTS, *MERGED_SPAN, f"{merged_digest} AS digest"])
    )
