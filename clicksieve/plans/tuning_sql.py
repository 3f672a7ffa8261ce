"""DuckDB equivalents of the jobs in ``tuning``."""

from clicksieve.plans import common_sql as sql
from clicksieve.plans.common_sql import (
    ARCHIVE_ANOMALIES,
    ARCHIVE_WINDOWS,
    ARCHIVED_EVENTS,
    IS_CLICK,
)

_VALID_SETTINGS = "SELECT * FROM detector_settings WHERE slide_seconds > 0 AND slide_seconds <= window_seconds"
_TRIALS = f"""
    SELECT *, struct_pack(setting_id, uid) AS trial FROM ({ARCHIVED_EVENTS}) CROSS JOIN ({_VALID_SETTINGS})"""
SETTINGS_SWEEP = f"""
    WITH switched_on AS (
        SELECT setting_id, unnest(['ctr', 'avg_time_diff', 'click_delay']) AS kind,
               unnest([ctr_above, gap_below, delay_below]) AS threshold
        FROM ({_VALID_SETTINGS})
    ),
    judged AS (
        SELECT setting_id, kind, trial.uid,
               CASE kind WHEN 'ctr' THEN ctr > threshold
                         WHEN 'avg_time_diff' THEN avg_time_diff > 0 AND avg_time_diff < threshold
                         ELSE avg_click_delay < threshold END AS flagged
        FROM switched_on
        LEFT JOIN ({sql.measures(sql.windowed(_TRIALS, "window_seconds", "slide_seconds"), key="trial")})
          ON trial.setting_id = switched_on.setting_id
        WHERE threshold IS NOT NULL
    )
    SELECT setting_id, kind, count(*) FILTER (flagged) AS anomalies, count(DISTINCT uid) FILTER (flagged) AS uids
    FROM judged GROUP BY ALL"""

CTR_THRESHOLD_CURVE = f"""
    WITH considered AS MATERIALIZED (SELECT * FROM ({sql.counts(ARCHIVE_WINDOWS)}) WHERE displays > 0)
    SELECT threshold_percent::INTEGER AS threshold_percent, count(uid) AS flagged_windows,
           count(DISTINCT uid) AS flagged_uids,
           count(uid) / (SELECT nullif(count(*), 0) FROM considered) AS flagged_share
    FROM range(5, 101, 5) AS thresholds(threshold_percent)
    LEFT JOIN considered ON 100 * clicks > threshold_percent * displays
    GROUP BY threshold_percent"""

_LABELED_USERS = f"SELECT * FROM uid_reviews WHERE is_bot IS NOT NULL AND uid IN (SELECT uid FROM ({ARCHIVED_EVENTS}))"

RULE_EVALUATION = f"""
    WITH caught AS (
        SELECT uid, list_append(list(DISTINCT kind), 'any') AS kinds FROM ({ARCHIVE_ANOMALIES}) GROUP BY uid
    ),
    judged AS (
        SELECT kind, is_bot, list_contains(kinds, kind) IS TRUE AS flagged
        FROM unnest(['ctr', 'avg_time_diff', 'click_delay', 'any']) AS rules(kind)
        LEFT JOIN (({_LABELED_USERS}) LEFT JOIN caught USING (uid)) ON true
    )
    SELECT kind,
           count(*) FILTER (is_bot AND flagged) AS bots_flagged,
           count(*) FILTER (is_bot AND NOT flagged) AS bots_missed,
           count(*) FILTER (NOT is_bot AND flagged) AS people_flagged,
           count(*) FILTER (NOT is_bot AND NOT flagged) AS people_passed,
           bots_flagged / nullif(bots_flagged + bots_missed, 0) AS bot_recall,
           bots_flagged / nullif(bots_flagged + people_flagged, 0) AS bot_precision
    FROM judged GROUP BY kind"""

TRIMMED_NORMAL_CTR = f"""
    WITH RECURSIVE rates AS MATERIALIZED (
        SELECT count(*) FILTER ({IS_CLICK}) / count(*) FILTER (NOT {IS_CLICK}) AS rate
        FROM ({ARCHIVED_EVENTS}) GROUP BY uid HAVING count(*) FILTER (NOT {IS_CLICK}) >= 10
    ),
    steps AS (
        SELECT 1 AS round_no, count(*) AS uids, avg(rate) AS mean_ctr, stddev_pop(rate) AS stddev_ctr, max(rate) AS top
        FROM rates HAVING count(*) > 0
        UNION ALL
        SELECT round_no + 1, count(*), avg(rate), stddev_pop(rate), max(rate)
        FROM steps JOIN rates ON rate <= least(top, (mean_ctr + 3 * stddev_ctr) * (1 + 1e-12))
        GROUP BY round_no, uids HAVING count(*) < uids
    )
    SELECT * EXCLUDE (top), mean_ctr + 3 * stddev_ctr AS threshold,
           coalesce(uids - lead(uids) OVER (ORDER BY round_no), 0) AS removed
    FROM steps"""

FIT_THRESHOLDS = f"""
    WITH scores AS MATERIALIZED (
        SELECT is_bot, unnest(['ctr', 'avg_time_diff']) AS kind, unnest([ctr, gap]) AS score
        FROM (SELECT uid, max(ctr) AS ctr, min(avg_time_diff) FILTER (avg_time_diff > 0) AS gap
              FROM ({sql.counts(ARCHIVE_WINDOWS)}) GROUP BY uid)
        JOIN ({_LABELED_USERS}) USING (uid) WHERE NOT held_out
    ),
    tried AS (
        SELECT kind, threshold, is_bot, if(kind = 'ctr', score >= threshold, score <= threshold) AS hit
        FROM (SELECT DISTINCT kind, score AS threshold FROM scores WHERE score IS NOT NULL) JOIN scores USING (kind)
    )
    SELECT kind, threshold,
           2 * count(*) FILTER (hit AND is_bot) / (count(*) FILTER (hit) + count(*) FILTER (is_bot)) AS f1,
           count(*) FILTER (hit) AS flagged
    FROM tried GROUP BY kind, threshold
    QUALIFY row_number() OVER (PARTITION BY kind ORDER BY f1 DESC, flagged) = 1"""
