"""Click spacing rules that use only the n - 1 actual gaps between n clicks.

The default rules include an extra gap of 0, which lowers the mean and inflates the variance of regular clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clicksieve.config import CLICK_GAP, Settings
from clicksieve.functions.measures import CLICK_GAP_VARIANCE, MEAN_GAP, gap_variance_sql
from clicksieve.functions.rules import RULES
from clicksieve.operators.summaries import build_summaries_for_measures
from clicksieve.schemas import WINDOW_FIELDS

TRUE_MEAN_GAP = "try_divide(last_click - first_click, clicks - 1)"


def fast_clicking(
    events: DataFrame, settings: Settings = Settings(), gap_below: float = 2.0
) -> DataFrame:
    """Return windows with a true mean gap above 0 and below ``gap_below``, and whether the default rule flags them."""
    gaps = build_summaries_for_measures([MEAN_GAP], events, settings.windows).select(
        "uid",
        *WINDOW_FIELDS,
        "clicks",
        expr(f"{TRUE_MEAN_GAP} AS value"),
        RULES[CLICK_GAP].fires(settings.thresholds).alias("default_flags"),
    )
    return gaps.filter((col("value") > 0) & (col("value") < gap_below))


def detect_regular_clicks(
    events: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return windows with at least three clicks and a gap variance below the threshold, regardless of gap length."""
    gaps = build_summaries_for_measures(
        [CLICK_GAP_VARIANCE], events, settings.windows
    ).selectExpr(
        "uid",
        *WINDOW_FIELDS,
        "clicks",
        f"{TRUE_MEAN_GAP} AS mean_gap",
        f"{gap_variance_sql('clicks - 1')} AS value",
    )
    return gaps.filter("clicks >= 3").filter(
        col("value") < settings.thresholds.variance_below
    )
