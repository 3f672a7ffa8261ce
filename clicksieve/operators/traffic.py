"""Baseline traffic statistics for interpreting thresholds and anomaly counts."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clicksieve.config import CLICK_DELAY, CLICK_GAP, CTR, Windows
from clicksieve.functions.events import EVENT_COUNTS, IS_CLICK, MERGED_COUNTS
from clicksieve.functions.measures import CLICK_RATE, MEAN_DELAY, POSITIVE_GAP
from clicksieve.functions.times import HOUR, floor_to, utc_date
from clicksieve.operators.frames import aggregate_totals
from clicksieve.operators.sliding import explode_windows, pane_start
from clicksieve.operators.summaries import build_ordered_summaries

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A percentile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000

# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def hourly_click_rates(events: DataFrame) -> DataFrame:
    """Compute each hour's overall click rate, and the mean and exact median of the per-user rates.

    Rates are ratios of small counts shared by many users, so the median is computed from a histogram of distinct rates.
    """
    per_user = events.groupBy(
        expr(f"{floor_to('event_second', HOUR)} AS hour_start"), "uid"
    )
    per_rate = (
        per_user.agg(*map(expr, EVENT_COUNTS))
        .groupBy("hour_start", CLICK_RATE.column("rate"))
        .agg(
            *map(expr, MERGED_COUNTS),
            expr("count(*) AS uids"),
            expr("count_if(displays > 0) AS rated"),
        )
    )
    ranked = per_rate.selectExpr(
        "*",
        "sum(rated) OVER (PARTITION BY hour_start ORDER BY rate ROWS UNBOUNDED PRECEDING) AS up_to",
        "sum(rated) OVER (PARTITION BY hour_start) / 2 AS half",
    )
    return ranked.groupBy("hour_start").agg(
        *map(expr, MERGED_COUNTS),
        expr("sum(uids) AS uids"),
        expr("try_divide(sum(clicks), sum(displays)) AS ctr"),
        expr("try_divide(sum(rate * rated), sum(rated)) AS mean_uid_ctr"),
        expr(
            "avg(rate) FILTER (WHERE half BETWEEN up_to - rated AND up_to) AS median_uid_ctr"
        ),
    )


def measure_percentiles(
    events: DataFrame,
    windows: Windows = Windows(),
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of click rate, positive mean gap and mean delay over all uids and windows."""
    formulas = {
        CTR: CLICK_RATE.formula,
        CLICK_GAP: POSITIVE_GAP,
        CLICK_DELAY: MEAN_DELAY.formula,
    }
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    agg_exprs = (
        f"""'{kind}' AS kind, count({formula}) AS n,
            percentile_approx({formula}, array({probabilities}), {QUANTILE_ACCURACY}) AS quantiles"""
        for kind, formula in formulas.items()
    )
    return (
        aggregate_totals(build_ordered_summaries(events, windows), agg_exprs)
        .selectExpr("kind", "n", "posexplode(quantiles) AS (position, value)")
        .selectExpr(
            "kind",
            f"array({', '.join(map(str, percentiles))})[position] AS pct",
            "n",
            "value",
        )
    )


def estimate_audience(events: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return each window's event count and approximate distinct counts of uids, clicking uids and IP addresses.

    Only one sketch per task and pane is shuffled. Values are hashed first because HLL sketches ignore empty strings.
    """
    sketch_inputs = {
        "uids": "xxhash64(uid)",
        "clicking_uids": f"if({IS_CLICK}, xxhash64(uid), NULL)",
        "ips": "if(ip IS NULL, NULL, xxhash64(ip))",
    }
    panes = events.groupBy(
        expr(f"{pane_start('event_second', windows)} AS second")
    ).agg(
        expr("count(*) AS events"),
        *(
            expr(f"hll_sketch_agg({value}, {SKETCH_BITS}) AS {name}")
            for name, value in sketch_inputs.items()
        ),
    )
    return (
        explode_windows(panes, windows)
        .groupBy("window_start", "window_end")
        .agg(
            expr("sum(events) AS events"),
            *(
                expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in sketch_inputs
            ),
        )
    )


def find_heavy_clickers(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find daily heavy hitters: every uid with at least ``min_share`` of the clicks, and none with under half of that.

    Counts come from a frequent-items sketch, so the uids are never shuffled. With m counters, the error is at most
    3.5 / m of the day's clicks, kept below a quarter of ``min_share``. The cutoff is midway between the two bounds.
    """
    top_k_expr = f"approx_top_k(uid, {ceil(2 / min_share)}, {ceil(20 / min_share)})"
    per_day = (
        events.filter(IS_CLICK)
        .groupBy(expr(f"{utc_date('event_second')} AS event_date"))
        .agg(expr("count(*) AS day_clicks"), expr(f"{top_k_expr} AS top"))
    )
    candidates = per_day.selectExpr(
        "event_date", "inline(top) AS (uid, clicks)", "day_clicks"
    )
    return candidates.filter(col("clicks") >= col("day_clicks") * (0.75 * min_share))
