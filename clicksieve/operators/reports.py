"""Aggregate anomalies into episodes, review queues and totals for reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clicksieve.config import ALL_KINDS, CTR
from clicksieve.functions.times import utc_date


def merge_anomaly_episodes(anomalies: DataFrame) -> DataFrame:
    """Merge overlapping windows per uid and kind. Adjacent windows that do not overlap stay separate.

    A uid has at most one anomaly per kind and slide, so the number of rows sorted does not grow with its traffic.
    """
    window_spec = "PARTITION BY uid, kind ORDER BY window_start"
    return (
        anomalies.selectExpr(
            "*",
            f"if(window_start < lag(window_end) OVER ({window_spec}), NULL, window_start) AS opens",
        )
        .selectExpr(
            "*",
            f"max(opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS episode_start",
        )
        .groupBy("uid", "kind", "episode_start")
        .agg(
            expr("max(window_end) AS episode_end"),
            expr("count(*) AS windows"),
            expr(f"if(kind = '{CTR}', max(value), min(value)) AS worst_value"),
        )
    )


def count_flag_combinations(flags: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Count ``windows`` and distinct ``uids`` for each combination of rule flags."""
    per_user = flags.groupBy(*kinds, "uid").agg(expr("count(*) AS windows"))
    return per_user.groupBy(*kinds).agg(
        expr("sum(windows) AS windows"), expr("count(*) AS uids")
    )


def rank_top_suspects(anomalies: DataFrame, top_n: int) -> DataFrame:
    """Return each day's ``top_n`` uids by anomaly count. Each task keeps only its local top N before final ranking."""
    kind_count_sql = " + ".join(f"int(any(kind = '{kind}'))" for kind in ALL_KINDS)
    rank_sql = (
        "row_number() OVER (PARTITION BY report_date ORDER BY anomalies DESC, uid)"
    )
    return (
        anomalies.groupBy(expr(f"{utc_date('window_end')} AS report_date"), "uid")
        .agg(expr("count(*) AS anomalies"), expr(f"{kind_count_sql} AS kinds"))
        .selectExpr("report_date", f"{rank_sql} AS place", "uid", "anomalies", "kinds")
        .filter(col("place") <= top_n)
    )


def summarize_anomaly_lines(imported_lines: DataFrame) -> DataFrame:
    """Summarize imported anomaly lines per uid: line count, maximum value, and first and last bucket."""
    return imported_lines.groupBy("uid").agg(
        expr("count(*) AS line_count"),
        expr("max(value) AS max_value"),
        expr("min(bucket) AS first_bucket"),
        expr("max(bucket) AS last_bucket"),
    )
