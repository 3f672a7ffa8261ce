"""Estimate detection thresholds from data."""

from __future__ import annotations

from itertools import count
from math import inf, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from clicksieve.config import CLICK_GAP, CTR, Windows
from clicksieve.functions.events import EVENT_COUNTS
from clicksieve.functions.measures import CLICK_RATE, POSITIVE_GAP
from clicksieve.operators.skew import prefilter_by_users, with_running_aggregate
from clicksieve.operators.summaries import build_basic_summaries
from clicksieve.storage import materialize

# Prevents floating-point error from removing a rate that is mathematically equal to the threshold.
ROUNDING_TOLERANCE = 1e-12

# Number of chunks per unit of asinh(score), used to rank scores in parallel.
SCORE_CHUNKS = 256

_TRIMMING_STEP_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "uids": pa.int64(),
        "mean_ctr": pa.float64(),
        "stddev_ctr": pa.float64(),
        "threshold": pa.float64(),
        "removed": pa.int64(),
    }
)


def trim_click_rates(
    events_df: DataFrame, min_displays: int = 10, num_stddevs: float = 3.0
) -> DataFrame:
    """Iteratively remove users with click rates far above the mean (sigma clipping) until convergence.

    Returns one row per iteration; the last has the baseline click rate and its threshold. Events are read once:
    each iteration aggregates the distinct rates, weighted by user count.
    """
    rates_df = materialize(
        events_df.groupBy("uid")
        .agg(*map(expr, EVENT_COUNTS))
        .filter(col("displays") >= max(min_displays, 1))
        .groupBy(CLICK_RATE.column("rate"))
        .agg(expr("count(*) AS uids"))
    )
    (min_rate,) = rates_df.agg(F.min("rate")).first()
    if min_rate is None:
        return events_df.sparkSession.createDataFrame(
            _TRIMMING_STEP_SCHEMA.empty_table()
        )

    # Compute moments around the minimum rate, which is never removed, so equal rates have exactly zero variance.
    shifted_rate = col("rate") - min_rate
    weight = col("uids")
    moments = (
        F.sum(weight),
        F.sum(weight * shifted_rate) / F.sum(weight),
        F.sum(weight * shifted_rate * shifted_rate) / F.sum(weight),
    )

    def compute_stats(cutoff: float) -> tuple[int, float, float, float]:
        num_users, first_moment, second_moment = (
            rates_df.filter(col("rate") <= cutoff).agg(*moments).first()
        )
        mean = min_rate + first_moment
        stddev = sqrt(max(second_moment - first_moment * first_moment, 0.0))
        return num_users, mean, stddev, mean + num_stddevs * stddev

    steps, cutoff, current_stats = [], inf, compute_stats(inf)
    for round_no in count(1):
        num_users, _, _, threshold = current_stats
        cutoff = min(cutoff, threshold * (1 + ROUNDING_TOLERANCE))
        trimmed_stats = compute_stats(cutoff)
        num_removed = num_users - trimmed_stats[0]
        steps.append((round_no, *current_stats, num_removed))
        if not num_removed:
            return events_df.sparkSession.createDataFrame(
                pa.table(list(zip(*steps)), schema=_TRIMMING_STEP_SCHEMA)
            )
        current_stats = trimmed_stats


def find_best_thresholds(
    events_df: DataFrame, labels_df: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Find the click rate and click gap thresholds that maximize F1 on the labels, preferring the stricter on ties.

    Each user is scored by their most extreme window. Every distinct score is evaluated using cumulative sums.
    """
    scores_df = materialize(
        build_basic_summaries(prefilter_by_users(events_df, labels_df), windows)
        .groupBy("uid")
        .agg(
            expr(f"max({CLICK_RATE.formula}) AS {CTR}"),
            expr(f"min({POSITIVE_GAP}) AS {CLICK_GAP}"),
        )
        .join(labels_df, "uid")
        .unpivot("is_bot", [CTR, CLICK_GAP], "kind", "threshold")
        .groupBy("kind", "threshold")
        .agg(expr("count(*) AS uids"), expr("count_if(is_bot) AS bots"))
    )
    (total_bots,) = (
        scores_df.filter(col("kind") == CTR).selectExpr("nvl(sum(bots), 0)").first()
    )

    # ``leniency`` sorts the candidate thresholds from strictest to most lenient.
    candidates_df = (
        scores_df.filter("threshold IS NOT NULL")
        .selectExpr("*", f"if(kind = '{CTR}', -threshold, threshold) AS leniency")
        .selectExpr("*", f"floor(asinh(leniency) * {SCORE_CHUNKS}) AS chunk")
    )
    return (
        with_running_aggregate(
            candidates_df,
            "sum",
            ["uids", "bots"],
            order="leniency",
            chunk="chunk",
            keys=["kind"],
        )
        .selectExpr(
            "*",
            "nvl(uids_before, 0) + uids AS flagged",
            "nvl(bots_before, 0) + bots AS caught",
        )
        .groupBy("kind")
        .agg(
            expr(
                f"max(struct(2 * caught / (flagged + {total_bots}) AS f1, -flagged AS fewest, threshold)) AS best"
            )
        )
        .selectExpr("kind", "best.threshold", "best.f1", "-best.fewest AS flagged")
    )
