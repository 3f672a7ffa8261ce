"""Per-user features derived from the counts and timing of clicks and displays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicksieve.config import Windows
from clicksieve.functions.events import IS_CLICK
from clicksieve.functions.measures import (
    CLICK_RATE,
    MEAN_DELAY,
    MEAN_GAP,
    gap_variance_sql,
)
from clicksieve.operators.summaries import build_ordered_summaries

# Smooth shares with two normal pseudo-events so one click cannot dominate. Each event counts once per window.
_SMOOTHING_PRIOR = 2 * Windows().size // Windows().slide


def _click_share_sql(window_condition: str) -> str:
    return (
        f"sum(if({window_condition}, clicks, 0)) / (sum(clicks) + {_SMOOTHING_PRIOR})"
    )


# Aggregates over a user's windows. All are built from integer sums, so they do not depend on row order.
# Raw volume is excluded because it would put low-traffic users outside the training distribution.
BOT_FEATURES = {
    "log_peak_clicks": "ln(1 + max(clicks))",
    "click_share": f"sum(clicks) / (sum(clicks + displays) + {_SMOOTHING_PRIOR})",
    "unprompted_share": f"sum(greatest(clicks - displays, 0)) / (sum(clicks) + {_SMOOTHING_PRIOR})",
    "high_rate_share": _click_share_sql(f"{CLICK_RATE.formula} > 0.3"),
    "rapid_share": _click_share_sql(f"clicks >= 2 AND {MEAN_GAP.formula} < 2"),
    "instant_share": _click_share_sql(f"abs({MEAN_DELAY.formula}) < 2"),
    "steady_share": _click_share_sql(
        f"clicks >= 3 AND {gap_variance_sql('clicks - 1')} < 1"
    ),
}

BEHAVIOUR_FEATURES = ("log_events", "click_share", "rapid_share")


def bot_features(events_df: DataFrame) -> DataFrame:
    """Return one row per uid with the ``BOT_FEATURES`` columns."""
    feature_exprs = (
        expr(f"{formula} AS {name}") for name, formula in BOT_FEATURES.items()
    )
    return (
        build_ordered_summaries(events_df, Windows()).groupBy("uid").agg(*feature_exprs)
    )


def behaviour_features(events_df: DataFrame) -> DataFrame:
    """Return each uid's log event count, click share and share of clicks within a second of the previous click.

    In a run of consecutive seconds with clicks, every click except the first is rapid. Each click emits a marker
    for the next second, and a marked second with no clicks ends a run, so runs can be counted without sorting.
    """
    markers_sql = f"""inline(if({IS_CLICK},
        array(struct(event_second AS second, 1 AS events, 1 AS clicks),
              struct(event_second + 1L AS second, 0 AS events, 0 AS clicks)),
        array(struct(NULL AS second, 1 AS events, 0 AS clicks))))"""
    sum_exprs = expr("sum(events) AS events"), expr("sum(clicks) AS clicks")
    return (
        events_df.selectExpr("uid", markers_sql)
        .groupBy("uid", "second")
        .agg(*sum_exprs)
        .groupBy("uid")
        .agg(*sum_exprs, expr("count_if(events = 0) AS runs"))
        .selectExpr(
            "uid",
            "ln(events) AS log_events",
            "clicks / events AS click_share",
            "nvl(try_divide(clicks - runs, clicks), 0) AS rapid_share",
        )
    )
