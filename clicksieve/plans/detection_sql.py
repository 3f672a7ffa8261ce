"""Equivalent DuckDB queries for the jobs in ``detection``."""

from clicksieve.plans import common_sql as sql
from clicksieve.plans.common_sql import (
    ARCHIVE_ANOMALIES,
    ARCHIVE_WINDOWS,
    ARCHIVED_EVENTS,
    IS_CLICK,
)

ANOMALY_BACKFILL = f"""
    SELECT *, {sql.bucket_of("window_end")} AS bucket FROM ({sql.anomalies(ARCHIVE_WINDOWS, *sql.RULES)})"""

_SHORTEST_SCIENTIFIC = """
    list_filter([printf('%.' || digits || 'E', value) FOR digits IN range(1, 17)],
                lambda text: text::DOUBLE = value)[1]"""
ANOMALY_TEXT_EXPORT = f"""
    SELECT kind, {sql.bucket_of("window_end")} AS bucket,
           '(' || uid || ',' ||
           CASE WHEN value = 0 OR (abs(value) >= 0.001 AND abs(value) < 1e7) THEN value::VARCHAR
                ELSE regexp_replace({_SHORTEST_SCIENTIFIC}, 'E[+]?(-?)0*', 'E\\1')
           END || ')' AS line
    FROM ({ARCHIVE_ANOMALIES})"""

_DISTINCT_EVENTS = f"SELECT DISTINCT * EXCLUDE (received_at) FROM ({ARCHIVED_EVENTS})"
DEDUPLICATED_ANOMALIES = sql.anomalies(sql.windowed(_DISTINCT_EVENTS))

_IP_WINDOWS = sql.windowed(
    f"{sql.ARCHIVE} WHERE ip IS NOT NULL AND event_second IS NOT NULL"
)
IP_ANOMALIES = f"""
    SELECT * FROM ({sql.anomalies(_IP_WINDOWS, key="ip")})
    JOIN (SELECT ip, window_start, count(DISTINCT uid) AS uids FROM ({_IP_WINDOWS}) GROUP BY ALL)
    USING (ip, window_start)"""

_CLICKS = f"SELECT * FROM ({ARCHIVED_EVENTS}) WHERE {IS_CLICK}"
_DISPLAYS = f"SELECT * FROM ({ARCHIVED_EVENTS}) WHERE NOT {IS_CLICK}"

_MATCHED_CLICKS = f"""
    SELECT c.*, c.event_second - d.event_second AS delay
    FROM ({_CLICKS}) c ASOF JOIN ({_DISPLAYS}) d
      ON c.uid = d.uid AND c.impression_id = d.impression_id AND c.event_second >= d.event_second"""
IMPRESSION_DELAY_ANOMALIES = f"""
    SELECT uid, window_start, window_end, count(*) AS matched_clicks, sum(delay) / count(*) AS value
    FROM ({sql.windowed(_MATCHED_CLICKS)}) GROUP BY ALL HAVING value < 2"""

TRUE_CLICK_GAP_ANOMALIES = f"""
    SELECT uid, window_start, window_end, clicks, span / (clicks - 1) AS value, span / clicks < 1.5 AS default_flags
    FROM ({sql.counts(ARCHIVE_WINDOWS)}) WHERE clicks >= 2 AND value > 0 AND value < 2"""

REGULAR_CLICK_ANOMALIES = f"""
    WITH listed AS ({ARCHIVE_WINDOWS})
    SELECT uid, window_start, window_end, count(*) AS clicks, sum(gap) / count(gap) AS mean_gap,
           {sql.variance("count(gap)")} AS value
    FROM ({sql.click_gaps("listed")}) GROUP BY ALL HAVING clicks >= 3 AND value < 1"""

CLICKS_WITHOUT_DISPLAY = f"""
    SELECT uid, count(*) AS clicks, count(*) FILTER (impression_id IS NULL) AS no_impression,
           count(*) FILTER (impression_id IS NOT NULL AND shown IS NULL) AS never_shown,
           count(*) FILTER (event_second < shown) AS before_display
    FROM ({_CLICKS})
    LEFT JOIN (SELECT uid, impression_id, min(event_second) AS shown FROM ({_DISPLAYS}) GROUP BY ALL)
    USING (uid, impression_id)
    GROUP BY uid HAVING never_shown > 0 OR before_display > 0"""

FLAG_SUSPECT_CLICKS = f"""
    WITH anomalous AS MATERIALIZED (SELECT DISTINCT uid, window_start, window_end FROM ({ARCHIVE_ANOMALIES}))
    SELECT *, flagged_windows > 0 AS suspect
    FROM (SELECT uid, event_second, impression_id,
                 (SELECT count(*) FROM anomalous a
                  WHERE a.uid = c.uid AND c.event_second >= a.window_start AND c.event_second < a.window_end
                 )::INTEGER AS flagged_windows
          FROM ({_CLICKS}) c)"""
