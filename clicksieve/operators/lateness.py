"""Simulate the effect of a lateness bound on archived events using their arrival times.

An event's watermark is the maximum event time of all strictly earlier arrivals, across users, minus the bound.
Windows that end at or before the watermark are closed, and the event is dropped from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from clicksieve.config import Settings, Windows
from clicksieve.functions.events import EVENT_COUNTS, MERGED_COUNTS
from clicksieve.functions.times import (
    DAY,
    EARLIEST_SECOND,
    MINUTE,
    RECEIVED_SECOND,
    floor_to,
)
from clicksieve.operators.arrivals import with_prior_max_event_time
from clicksieve.operators.frames import aggregate_totals
from clicksieve.operators.skew import with_running_aggregate
from clicksieve.operators.sliding import BlockLayout, last_closed_start, pane_start
from clicksieve.operators.summaries import BY_USER
from clicksieve.schemas import USER_WINDOW_FIELDS

CANDIDATE_BOUNDS = (0, 5, 30, 300, 1800, 7200)


def _last_missed_window_sql(watermark: str, windows: Windows) -> str:
    """Return SQL for the start of the latest window that ended before the event or was closed when it arrived."""
    closed_start = last_closed_start(f"greatest({watermark}, event_second)", windows)
    return f"least({closed_start}, {floor_to('event_second', windows.slide)})"


def _lost_window_count_sql(watermark: str, windows: Windows) -> str:
    """Return SQL counting the event's windows that end at or before ``watermark`` (0 if the watermark is null)."""
    return f"(({_last_missed_window_sql(watermark, windows)} - {last_closed_start('event_second', windows)}) div {windows.slide})"


def late_events(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return the events that arrived behind the watermark, with their lateness and number of missed windows."""
    watermark = f"newest_before - {settings.lateness}"
    return (
        with_prior_max_event_time(events)
        .selectExpr(
            "uid",
            "event_type",
            "event_second",
            "received_at",
            f"{watermark} AS watermark",
        )
        .filter("event_second < watermark")
        .selectExpr(
            "*",
            "watermark - event_second AS seconds_late",
            f"int({_lost_window_count_sql('watermark', settings.windows)}) AS windows_lost",
        )
    )


def losses_by_bound(
    events: DataFrame,
    bounds: Sequence[int] = CANDIDATE_BOUNDS,
    windows: Windows = Windows(),
) -> DataFrame:
    """For each lateness bound, count events missing any window, events missing all, and total missed windows."""
    last_window_end = f"{floor_to('event_second', windows.slide)} + {windows.size}"

    def loss_aggregates_sql(bound: int) -> str:
        lost_windows = _lost_window_count_sql(f"newest_before - {bound}", windows)
        return f"""{bound} AS bound_seconds, count(*) AS events, count_if({lost_windows} > 0) AS events_hit,
            count_if(newest_before - {bound} >= {last_window_end}) AS events_lost, nvl(sum({lost_windows}), 0) AS windows_lost"""

    return aggregate_totals(
        with_prior_max_event_time(events), map(loss_aggregates_sql, bounds)
    )


def compare_live_and_full_ctr(
    events: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Compare the CTR anomalies found when late events are dropped with those found in the complete data."""
    windows = settings.windows
    threshold = settings.thresholds.ctr_above
    pane = expr(f"{pane_start('event_second', windows)} AS second")
    last_missed = expr(
        f"{_last_missed_window_sql(f'newest_before - {settings.lateness}', windows)} AS last_missed"
    )
    panes = (
        with_prior_max_event_time(events)
        .groupBy("uid", pane, last_missed)
        .agg(*map(expr, EVENT_COUNTS))
    )
    on_time_filter = "FILTER (WHERE window_start > last_missed)"
    layout = BlockLayout(BY_USER, windows)
    rates = layout.aggregate(
        layout.gather(panes),
        per_pane=MERGED_COUNTS,
        per_window=[
            f"try_divide(sum(clicks) {on_time_filter}, sum(displays) {on_time_filter}) AS live_value",
            "try_divide(sum(clicks), sum(displays)) AS full_value",
        ],
        split_by=["last_missed"],
    )
    is_live_anomaly = col("live_value") > threshold
    is_full_anomaly = col("full_value") > threshold
    outcome = (
        when(is_live_anomaly & is_full_anomaly, "both")
        .when(is_full_anomaly, "missed")
        .otherwise("false_alarm")
    )
    return rates.filter(is_live_anomaly | is_full_anomaly).select(
        *USER_WINDOW_FIELDS, "live_value", "full_value", outcome.alias("outcome")
    )


def detect_clock_skew(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Find uids whose event times exceed arrival time by more than the lateness bound, and the losses they cause.

    A missed window of any user counts if it would still have been open without these future-dated events. It is
    attributed to the uid that first sent the event time that set the actual watermark; ties go to the smallest uid.
    """
    clock_skew = f"event_second - {RECEIVED_SECOND}"
    future_events = events.selectExpr("*", f"{clock_skew} AS lead").filter(
        f"lead > {settings.lateness}"
    )
    first_sender = expr("min(struct(received_at, uid)).uid AS uid")
    senders = future_events.groupBy(expr("event_second AS newest_before")).agg(
        first_sender
    )
    baseline_loss = _lost_window_count_sql(
        f"newest_sound - {settings.lateness}", settings.windows
    )
    excess_loss = f"{_lost_window_count_sql(f'newest_before - {settings.lateness}', settings.windows)} - {baseline_loss}"
    impact_by_uid = (
        with_prior_max_event_time(
            events,
            newest_sound=f"if({clock_skew} > {settings.lateness}, {EARLIEST_SECOND}L, event_second)",
        )
        .groupBy("newest_before")
        .agg(
            expr(f"count_if({excess_loss} > 0) AS events_hit"),
            expr(f"sum({excess_loss}) AS windows_lost"),
        )
        .join(senders, "newest_before")
        .groupBy("uid")
        .agg(
            expr("sum(events_hit) AS events_hit"),
            expr("sum(windows_lost) AS windows_lost"),
        )
    )
    skew_by_uid = future_events.groupBy("uid").agg(
        expr("count(*) AS events_ahead"), expr("max(lead) AS max_lead")
    )
    return skew_by_uid.join(impact_by_uid, "uid", "left").fillna(0)


def watermark_by_minute(
    events: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the watermark, its lag and the latest closed window's end, as of the end of each arrival minute."""
    per_minute = (
        events.groupBy(expr(f"{floor_to(RECEIVED_SECOND, MINUTE)} AS minute_start"))
        .agg(expr("count(*) AS events"), expr("max(event_second) AS newest"))
        .selectExpr("*", f"{floor_to('minute_start', DAY)} AS day")
    )
    return (
        with_running_aggregate(
            per_minute, "max", ["newest"], order="minute_start", chunk="day"
        )
        .selectExpr(
            "minute_start",
            "events",
            f"greatest(newest, newest_before) - {settings.lateness} AS watermark",
        )
        .selectExpr(
            "*",
            f"minute_start + {MINUTE} - watermark AS lag_seconds",
            f"{last_closed_start('watermark', settings.windows)} + {settings.windows.size} AS closed_until",
        )
    )
