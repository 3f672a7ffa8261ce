"""Rule-based anomaly detection over events."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from clicksieve.config import Settings
from clicksieve.functions.events import IS_CLICK, MERGED_COUNTS
from clicksieve.functions.measures import CLICK_RATE
from clicksieve.functions.rules import get_active_rules, get_required_measures
from clicksieve.operators.skew import join_lookup, join_salted
from clicksieve.operators.sliding import BlockLayout, pane_start, window_pane_starts
from clicksieve.operators.summaries import (
    BY_USER,
    count_per_pane,
    build_summaries_for_measures,
)
from clicksieve.schemas import WINDOW_FIELDS
from clicksieve.storage import materialize


def detect(
    events: DataFrame, settings: Settings = Settings(), keys: Sequence[str] = BY_USER
) -> DataFrame:
    """Return one row per anomaly, with its keys, window, ``kind`` and measured ``value``."""
    return find_window_anomalies(
        build_summaries_for_measures(
            get_required_measures(settings), events, settings.windows, keys
        ),
        settings,
        keys,
    )


def find_window_anomalies(
    summaries: DataFrame, settings: Settings, keys: Sequence[str] = BY_USER
) -> DataFrame:
    """Find anomalies in batch or streaming window summaries."""
    value_cols = [
        rule.abnormal_value(settings.thresholds).alias(rule.kind)
        for rule in get_active_rules(settings)
    ]
    id_cols = [*keys, *WINDOW_FIELDS]
    unpivoted = summaries.select(*id_cols, *value_cols).unpivot(
        id_cols, list(settings.kinds), "kind", "value"
    )
    return unpivoted.filter("value IS NOT NULL")


def rule_flags(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return one row per uid and non-empty window, with a boolean column for each anomaly kind."""
    flag_cols = [
        rule.fires(settings.thresholds).alias(rule.kind)
        for rule in get_active_rules(settings)
    ]
    summaries = build_summaries_for_measures(
        [CLICK_RATE, *get_required_measures(settings)], events, settings.windows
    )
    return summaries.select("uid", *WINDOW_FIELDS, *flag_cols)


def detect_by_address(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Detect anomalies per ``ip``, adding the exact count of distinct ``uids`` for that IP and window."""
    anomalies = materialize(detect(events, settings, keys=("ip",)))
    panes = count_per_pane(events, settings.windows, keys=("ip", "uid"))
    layout = BlockLayout(("ip", "uid"), settings.windows)
    flagged_ip_panes = layout.gather(
        join_lookup(panes, anomalies.select("ip").distinct(), ["ip"], "left_semi")
    )
    uid_counts = (
        layout.aggregate(flagged_ip_panes, MERGED_COUNTS)
        .groupBy("ip", "window_start")
        .agg(expr("count(uid) AS uids"))
    )
    return anomalies.join(uid_counts, ["ip", "window_start"]).select(
        *anomalies.columns, "uids"
    )


def flag_anomalous_clicks(
    events: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return every click with the count of its uid's anomalous windows containing it, marked ``suspect`` if any do."""
    anomalous_windows = rule_flags(events, settings).filter(
        reduce(or_, map(col, settings.kinds))
    )
    flagged_panes = (
        anomalous_windows.select(
            "uid", explode(window_pane_starts(settings.windows)).alias("pane")
        )
        .groupBy("uid", "pane")
        .agg(expr("int(count(*)) AS flagged_windows"))
    )
    clicks = events.filter(IS_CLICK).withColumn(
        "pane", expr(pane_start("event_second", settings.windows))
    )
    return join_salted(clicks, flagged_panes, ["uid", "pane"], "left").selectExpr(
        "uid",
        "event_second",
        "impression_id",
        "nvl(flagged_windows, 0) AS flagged_windows",
        "flagged_windows IS NOT NULL AS suspect",
    )
