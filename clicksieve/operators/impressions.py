"""Rules that match clicks to displays of the same impression.

A bot may replay a single impression indefinitely, causing skew. Clicks are therefore pre-aggregated to one row
per impression and second, and no single task has to process an impression's entire history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clicksieve.config import Settings
from clicksieve.functions.events import IS_CLICK
from clicksieve.functions.times import DAY, floor_to
from clicksieve.operators.skew import join_lookup, with_running_aggregate
from clicksieve.operators.sliding import BlockLayout, pane_start
from clicksieve.operators.summaries import BY_USER, DISPLAY_SECOND, count_per_second
from clicksieve.schemas import USER_WINDOW_FIELDS
from clicksieve.storage import materialize

IMPRESSION_KEYS = ["uid", "impression_id"]


def impression_delays(events: DataFrame) -> DataFrame:
    """Return ``clicks`` per impression and ``second``, with the ``delay`` since its latest display as of then.

    Most impressions are never clicked and are filtered out before sorting.
    """
    per_second = materialize(
        count_per_second(events.filter("impression_id IS NOT NULL"), IMPRESSION_KEYS)
    )
    clicked_keys = per_second.filter("clicks > 0").select(*IMPRESSION_KEYS).distinct()
    clicked_impressions = materialize(
        join_lookup(per_second, clicked_keys, IMPRESSION_KEYS, "left_semi")
    )
    with_display_times = clicked_impressions.selectExpr(
        "*", f"{DISPLAY_SECOND} AS shown", f"{floor_to('second', DAY)} AS day"
    )
    return (
        with_running_aggregate(
            with_display_times,
            "max",
            ["shown"],
            order="second",
            chunk="day",
            keys=IMPRESSION_KEYS,
        )
        .selectExpr(
            *IMPRESSION_KEYS,
            "second",
            "clicks",
            "second - coalesce(shown, shown_before) AS delay",
        )
        .filter("clicks > 0 AND delay IS NOT NULL")
    )


def detect_fast_clicks(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return user windows whose mean display-to-click delay, matched by impression, is below the threshold."""
    panes = (
        impression_delays(events)
        .groupBy("uid", expr(f"{pane_start('second', settings.windows)} AS second"))
        .agg(
            expr("sum(clicks) AS clicks"),
            expr("sum(clicks * double(delay)) AS delay_sum"),
        )
    )
    layout = BlockLayout(BY_USER, settings.windows)
    window_totals = layout.aggregate(
        layout.gather(panes), ["sum(clicks) AS clicks", "sum(delay_sum) AS delay_sum"]
    )
    mean_delays = window_totals.selectExpr(
        *USER_WINDOW_FIELDS, "clicks AS matched_clicks", "delay_sum / clicks AS value"
    )
    return mean_delays.filter(col("value") < settings.thresholds.delay_below)


def find_clicks_without_display(events: DataFrame) -> DataFrame:
    """Return uids with clicks that have no matching display or precede the first one, with counts for each case."""
    displays = events.filter(f"NOT {IS_CLICK}")
    first_displays = displays.groupBy(*IMPRESSION_KEYS).agg(
        expr("min(event_second) AS first_display")
    )
    conditions = {
        "clicks": "true",
        "no_impression": "impression_id IS NULL",
        "never_shown": "impression_id IS NOT NULL AND first_display IS NULL",
        "before_display": "second < first_display",
    }
    return (
        join_lookup(
            count_per_second(events.filter(IS_CLICK), IMPRESSION_KEYS),
            first_displays,
            IMPRESSION_KEYS,
            "left",
        )
        .groupBy("uid")
        .agg(
            *(
                expr(f"sum(if({condition}, clicks, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .filter("never_shown > 0 OR before_display > 0")
    )
