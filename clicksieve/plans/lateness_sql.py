"""Equivalent DuckDB queries for the jobs in ``lateness``."""

from clicksieve.plans import common_sql as sql
from clicksieve.plans.common_sql import ARCHIVED_EVENTS, RECEIVED_SECOND

_OVER_EARLIER_ARRIVALS = "OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_ARRIVALS = f"SELECT *, max(event_second) {_OVER_EARLIER_ARRIVALS} AS newest FROM ({ARCHIVED_EVENTS})"

_WINDOW_ENDS = f"range({sql.floor_to('event_second', 300)} + 1800, event_second, -300)"
_CLOSED_WINDOW_COUNT = (
    f"len(list_filter({_WINDOW_ENDS}, lambda window_end: window_end <= watermark))"
)

WATERMARK_PROGRESS = f"""
    SELECT minute_start, events, max(newest) OVER (ORDER BY minute_start) - 5 AS watermark,
           minute_start + 60 - watermark AS lag_seconds, {sql.floor_to("watermark", 300)} AS closed_until
    FROM (SELECT {sql.floor_to(RECEIVED_SECOND, 60)} AS minute_start, count(*) AS events, max(event_second) AS newest
          FROM ({ARCHIVED_EVENTS}) GROUP BY ALL)"""

LATE_EVENT_REPORT = f"""
    SELECT uid, event_type, event_second, make_timestamp(epoch_us(received_at)) AS received_at, watermark,
           watermark - event_second AS seconds_late, {_CLOSED_WINDOW_COUNT}::INTEGER AS windows_lost
    FROM (SELECT *, newest - 5 AS watermark FROM ({_ARRIVALS})) WHERE event_second < watermark"""

LATE_DROP_CTR_IMPACT = f"""
    SELECT *, CASE WHEN live_value > 0.3 AND full_value > 0.3 THEN 'both'
                   WHEN full_value > 0.3 THEN 'missed' ELSE 'false_alarm' END AS outcome
    FROM (SELECT uid, window_start, window_end,
                 count(*) FILTER (live AND is_click) / nullif(count(*) FILTER (live AND NOT is_click), 0) AS live_value,
                 count(*) FILTER (is_click) / nullif(count(*) FILTER (NOT is_click), 0) AS full_value
          FROM (SELECT *, newest IS NULL OR window_end > newest - 5 AS live FROM ({sql.windowed(_ARRIVALS)}))
          GROUP BY ALL)
    WHERE live_value > 0.3 OR full_value > 0.3"""

WATERMARK_DELAY_TRADEOFF = " UNION ALL ".join(
    f"""SELECT {bound} AS bound_seconds, count(*) AS events, count(*) FILTER (lost > 0) AS events_hit,
               count(*) FILTER (lost = 6) AS events_lost, coalesce(sum(lost), 0)::BIGINT AS windows_lost
        FROM (SELECT {_CLOSED_WINDOW_COUNT} AS lost FROM (SELECT *, newest - {bound} AS watermark FROM ({_ARRIVALS})))"""
    for bound in (0, 5, 30, 300, 1800, 7200)
)

FAST_CLOCK_REPORT = f"""
    WITH ahead AS (SELECT *, event_second - {RECEIVED_SECOND} AS lead FROM ({ARCHIVED_EVENTS}) WHERE lead > 5),
    senders AS (SELECT DISTINCT ON (newest) event_second AS newest, uid AS sender FROM ahead ORDER BY received_at, uid),
    watermarks AS (
        SELECT *, max(event_second) FILTER (event_second - {RECEIVED_SECOND} <= 5) {_OVER_EARLIER_ARRIVALS} - 5 AS sound
        FROM ({_ARRIVALS})
    ),
    losses AS (
        SELECT sender, len(list_filter({_WINDOW_ENDS}, lambda e: e <= newest - 5 AND coalesce(e > sound, true))) AS lost
        FROM watermarks JOIN senders USING (newest)
    )
    SELECT uid, count(*) AS events_ahead, max(lead) AS max_lead,
           (SELECT count(*) FROM losses WHERE sender = uid AND lost > 0) AS events_hit,
           (SELECT coalesce(sum(lost), 0)::BIGINT FROM losses WHERE sender = uid) AS windows_lost
    FROM ahead GROUP BY uid"""
