"""Equivalent DuckDB queries for the jobs in ``reports``, excluding the approximate ones."""

from clicksieve.plans import common_sql as sql
from clicksieve.plans.common_sql import (
    ARCHIVE_ANOMALIES,
    ARCHIVE_WINDOWS,
    ARCHIVED_EVENTS,
)

ANOMALY_EPISODES = f"""
    WITH marked AS (
        SELECT *, coalesce(window_start >= lag(window_end) OVER (PARTITION BY uid, kind ORDER BY window_start), true)
                  AS opens
        FROM ({ARCHIVE_ANOMALIES})
    )
    SELECT uid, kind, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
           if(kind = 'ctr', max(value), min(value)) AS worst_value
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY uid, kind ORDER BY window_start) AS episode FROM marked)
    GROUP BY uid, kind, episode"""

ANOMALY_KIND_OVERLAP = f"""
    SELECT ctr, avg_time_diff, click_delay, count(*) AS windows, count(DISTINCT uid) AS uids
    FROM (SELECT uid, (ctr > 0.3) IS TRUE AS ctr, (avg_time_diff > 0 AND avg_time_diff < 1.5) IS TRUE AS avg_time_diff,
                 (avg_click_delay < 2) IS TRUE AS click_delay
          FROM ({sql.measures(ARCHIVE_WINDOWS)}))
    GROUP BY ALL"""

DAILY_TOP_SUSPECTS = f"""
    SELECT report_date, (row_number() OVER (PARTITION BY report_date ORDER BY anomalies DESC, uid))::INTEGER AS place,
           uid, anomalies, kinds
    FROM (SELECT {sql.date_of("window_end")} AS report_date, uid, count(*) AS anomalies,
                 count(DISTINCT kind)::INTEGER AS kinds
          FROM ({ARCHIVE_ANOMALIES}) GROUP BY ALL)
    QUALIFY place <= 20"""

HOURLY_CTR_BASELINE = f"""
    SELECT window_start AS hour_start, sum(u.clicks)::BIGINT AS clicks, sum(u.displays)::BIGINT AS displays,
           count(*) AS uids, sum(u.clicks) / nullif(sum(u.displays), 0) AS ctr,
           avg(u.ctr) AS mean_uid_ctr, median(u.ctr) AS median_uid_ctr
    FROM ({sql.counts(sql.windowed(ARCHIVED_EVENTS, 3600, 3600))}) u GROUP BY window_start"""
