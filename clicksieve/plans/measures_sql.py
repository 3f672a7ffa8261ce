"""Equivalent DuckDB queries for the jobs in ``measures``."""

from clicksieve.plans import common_sql as sql
from clicksieve.plans.common_sql import ARCHIVE_WINDOWS, ARCHIVED_EVENTS

WINDOW_MEASURES = sql.measures(ARCHIVE_WINDOWS)

SLIDING_WINDOW_COUNTS = f"SELECT uid, window_start, window_end, clicks, displays FROM ({sql.counts(ARCHIVE_WINDOWS)})"


def _build_measure_query(name: str) -> str:
    return f"SELECT uid, window_start, window_end, {name} AS value FROM ({WINDOW_MEASURES}) WHERE {name} IS NOT NULL"


WINDOW_CTR = _build_measure_query("ctr")
WINDOW_AVG_CLICK_GAP = _build_measure_query("avg_time_diff")
WINDOW_AVG_CLICK_DELAY = _build_measure_query("avg_click_delay")
WINDOW_CLICK_GAP_VARIANCE = _build_measure_query("var_time_diff")

FIVE_MINUTE_ROLLUP = f"""
    SELECT uid, window_start AS slot_start,
           count(*) FILTER (is_click) AS clicks, count(*) FILTER (NOT is_click) AS displays,
           min(event_second) FILTER (is_click) AS first_click, max(event_second) FILTER (is_click) AS last_click,
           min(event_second) FILTER (NOT is_click) AS first_display,
           max(event_second) FILTER (NOT is_click) AS last_display,
           coalesce(sum(gap * gap) FILTER (is_click), 0)::BIGINT AS gap_square_sum
    FROM (SELECT *, event_second - lag(event_second) OVER same_sort AS gap
          FROM ({sql.windowed(ARCHIVED_EVENTS, 300, 300)})
          WINDOW same_sort AS (PARTITION BY uid, window_start, is_click ORDER BY event_second))
    GROUP BY ALL"""

ROLLUP_WINDOW_MEASURES = f"""
    SELECT * EXCLUDE (avg_click_delay) FROM ({sql.measures(sql.windowed(ARCHIVED_EVENTS, 21600, 3600))})"""

_SITE_EVENTS = """
    SELECT user_id, event_type, floor(epoch_us(ts) / 1e6)::BIGINT AS event_second
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL"""
SITE_EVENT_MEASURES = sql.measures(
    sql.windowed(_SITE_EVENTS, 86400, 14400), key="user_id"
)

WINDOW_EVENT_TIMELINES = f"""
    SELECT uid, window_start, window_end, list(event_second ORDER BY event_second) AS seconds,
           list(clicks ORDER BY event_second) AS click_counts, list(displays ORDER BY event_second) AS display_counts
    FROM (SELECT uid, window_start, window_end, event_second,
                 count(*) FILTER (is_click) AS clicks, count(*) FILTER (NOT is_click) AS displays
          FROM ({ARCHIVE_WINDOWS}) GROUP BY ALL)
    GROUP BY ALL HAVING sum(clicks) / nullif(sum(displays), 0) > 0.3"""

WINDOW_CLICK_GAPS = f"""
    WITH listed AS ({ARCHIVE_WINDOWS}) SELECT * REPLACE (coalesce(gap, 0) AS gap) FROM ({sql.click_gaps("listed")})"""

WINDOW_CLICK_DELAYS = (
    f"WITH listed AS MATERIALIZED ({ARCHIVE_WINDOWS}) {sql.click_delays('listed')}"
)
