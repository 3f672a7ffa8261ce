"""Compare detector configurations by anomaly count and by agreement with the manual verdicts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr

from clicksieve.config import DEFAULT_KINDS, Settings, Windows
from clicksieve.functions.rules import RULES
from clicksieve.operators.anomalies import rule_flags
from clicksieve.operators.frames import empty_dataframe, aggregate_totals
from clicksieve.operators.skew import prefilter_by_users
from clicksieve.operators.summaries import (
    build_ordered_summaries,
    build_basic_summaries,
)

CTR_PERCENTS = tuple(range(5, 101, 5))

# Maximum number of (setting, rule) pairs evaluated in one pass over the events.
TRIALS_PER_PASS = 64

_TRIAL_RESULT_SCHEMA = "setting_id bigint, kind string, anomalies bigint, uids bigint"

_REJECTION_REASON_EXPR = """
    CASE WHEN window_seconds IS NULL OR slide_seconds IS NULL THEN 'window or slide is missing'
         WHEN slide_seconds <= 0 THEN 'slide is not positive'
         WHEN slide_seconds > window_seconds THEN 'slide is longer than the window'
    END"""


class _Trial(NamedTuple):
    windows: Windows
    setting_id: int
    kind: str
    threshold: float


def get_rejected_candidates(candidates: DataFrame) -> DataFrame:
    """Return the invalid candidate settings, each with its rejection ``reason``."""
    return candidates.selectExpr("*", f"{_REJECTION_REASON_EXPR} AS reason").filter(
        "reason IS NOT NULL"
    )


def sweep_settings(
    events: DataFrame, candidates: DataFrame, trials_per_pass: int = TRIALS_PER_PASS
) -> DataFrame:
    """Count ``anomalies`` and distinct ``uids`` for every valid candidate setting and each rule it enables.

    The settings are collected and inlined as literals in the query plan, so events are not replicated per setting.
    """
    thresholds = ", ".join(
        f"'{kind}', {RULES[kind].threshold}" for kind in DEFAULT_KINDS
    )
    trials = (
        candidates.filter(f"{_REJECTION_REASON_EXPR} IS NULL")
        .selectExpr(
            "*", f"stack({len(DEFAULT_KINDS)}, {thresholds}) AS (kind, threshold)"
        )
        .filter("threshold IS NOT NULL")
        .selectExpr(
            "struct(window_seconds, slide_seconds)", "setting_id", "kind", "threshold"
        )
    )
    sorted_trials = sorted(
        _Trial(Windows(*spec), *rest) for spec, *rest in trials.collect()
    )
    results = (
        _run_trials(events, batch) for batch in batched(sorted_trials, trials_per_pass)
    )
    return reduce(
        DataFrame.unionByName,
        results,
        empty_dataframe(events.sparkSession, _TRIAL_RESULT_SCHEMA),
    )


def _run_trials(events: DataFrame, trials: Sequence[_Trial]) -> DataFrame:
    """Evaluate the trials in one pass. All share the shuffles, and those with the same windows share summaries."""

    def is_flagged(trial: _Trial) -> Column:
        matches_spec = expr(
            f"size = {trial.windows.size} AND slide = {trial.windows.slide}"
        )
        return matches_spec & RULES[trial.kind].fires_at(trial.threshold)

    per_user = (
        build_ordered_summaries(events, *sorted({trial.windows for trial in trials}))
        .groupBy("uid")
        .agg(
            *(
                count_if(is_flagged(trial)).alias(f"flagged_{index}")
                for index, trial in enumerate(trials)
            )
        )
    )
    agg_exprs = (
        f"""{trial.setting_id}L AS setting_id, '{trial.kind}' AS kind,
            nvl(sum(flagged_{index}), 0) AS anomalies, count_if(flagged_{index} > 0) AS uids"""
        for index, trial in enumerate(trials)
    )
    return aggregate_totals(per_user, agg_exprs)


def compute_ctr_curve(
    events: DataFrame,
    windows: Windows = Windows(),
    percents: Sequence[int] = CTR_PERCENTS,
) -> DataFrame:
    """Count the windows and uids flagged by the click-through rule at each threshold, in a single pass."""
    per_user = (
        build_basic_summaries(events, windows)
        .filter("displays > 0")
        .groupBy("uid")
        .agg(
            expr("count(*) AS windows"),
            *(
                expr(
                    f"count_if(100 * clicks > {percent} * displays) AS above_{percent}"
                )
                for percent in percents
            ),
        )
    )
    agg_exprs = (
        f"""{percent} AS threshold_percent, nvl(sum(above_{percent}), 0) AS flagged_windows,
            count_if(above_{percent} > 0) AS flagged_uids,
            try_divide(sum(above_{percent}), sum(windows)) AS flagged_share"""
        for percent in percents
    )
    return aggregate_totals(per_user, agg_exprs)


def evaluate_rules(
    events: DataFrame, verdicts: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Compute the bot detection confusion matrix, precision and recall for each rule and for ``any`` of them."""
    user_flags = (
        rule_flags(prefilter_by_users(events, verdicts), settings)
        .groupBy("uid")
        .agg(*(expr(f"any({kind}) AS {kind}") for kind in settings.kinds))
    )
    flag_exprs = {kind: kind for kind in settings.kinds} | {
        "any": f"({' OR '.join(settings.kinds)})"
    }
    agg_exprs = (
        f"""'{kind}' AS kind,
            count_if(is_bot AND {flag}) AS bots_flagged, count_if(is_bot AND NOT {flag}) AS bots_missed,
            count_if(NOT is_bot AND {flag}) AS people_flagged, count_if(NOT is_bot AND NOT {flag}) AS people_passed"""
        for kind, flag in flag_exprs.items()
    )
    return aggregate_totals(user_flags.join(verdicts, "uid"), agg_exprs).selectExpr(
        "*",
        "try_divide(bots_flagged, bots_flagged + bots_missed) AS bot_recall",
        "try_divide(bots_flagged, bots_flagged + people_flagged) AS bot_precision",
    )
