"""DuckDB equivalents of the jobs in ``streams``, assuming the message tables are read as a single backlog."""

from clicksieve.plans import common_sql as sql
from clicksieve.plans.common_sql import (
    IS_CLICK,
    MESSAGE_EVENTS,
    COMMITTED_OFFSETS,
    RECEIVED_SECOND,
    IS_UNCONSUMED,
)

_ALL_WINDOWS = sql.windowed(MESSAGE_EVENTS)
_CLOSED_WINDOWS = f"SELECT * FROM ({_ALL_WINDOWS}) QUALIFY window_end <= max(event_second) OVER () - 5"

ANOMALY_DETECTION_STREAM = sql.anomalies(_CLOSED_WINDOWS)
ANOMALY_DETECTION_PANES = sql.anomalies(_CLOSED_WINDOWS, *sql.RULES)

_UNCONSUMED_EVENTS = f"SELECT * FROM ({MESSAGE_EVENTS}) LEFT JOIN ({COMMITTED_OFFSETS}) USING (topic, partition_no) WHERE {IS_UNCONSUMED}"
GROUP_TAKEOVER_STREAM = sql.anomalies(
    f"SELECT * FROM ({sql.windowed(_UNCONSUMED_EVENTS)}) QUALIFY window_end <= max(event_second) OVER () - 5"
)

_EARLIER_HOURS_WINDOW_SPEC = f"ORDER BY {sql.floor_to(RECEIVED_SECOND, 3600)} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
LATE_EVENT_STREAM = sql.anomalies(
    f"{_CLOSED_WINDOWS} AND coalesce(window_end > max(event_second) OVER ({_EARLIER_HOURS_WINDOW_SPEC}) - 5, true)"
)

ANOMALY_DETECTION_ARRIVAL_TIME = sql.anomalies(
    f"""SELECT * FROM ({sql.windowed(MESSAGE_EVENTS, clock=RECEIVED_SECOND)})
        QUALIFY window_end <= max({RECEIVED_SECOND}) OVER ()"""
)


def _build_rule_query(kind: str) -> str:
    return f"SELECT * EXCLUDE (kind) FROM ({sql.anomalies(_CLOSED_WINDOWS, kind)})"


CTR_ANOMALY_STREAM = _build_rule_query("ctr")
CLICK_GAP_ANOMALY_STREAM = _build_rule_query("avg_time_diff")
CLICK_DELAY_ANOMALY_STREAM = _build_rule_query("click_delay")
CLICK_VARIANCE_ANOMALY_STREAM = _build_rule_query("var_time_diff")

INGEST_EVENTS_STREAM = f"""
    SELECT {sql.date_of("event_second")} AS event_date, event_type, count(*) AS events, count(DISTINCT uid) AS uids,
           min(event_second) AS first_second, max(event_second) AS last_second
    FROM (SELECT DISTINCT ON (topic, partition_no, log_offset) * FROM ({MESSAGE_EVENTS})) GROUP BY ALL"""

DEDUPE_EVENTS_STREAM = f"SELECT DISTINCT uid, event_type, event_second, ip, impression_id FROM ({MESSAGE_EVENTS})"

IMPRESSION_MATCH_STREAM = f"""
    WITH seen AS MATERIALIZED (SELECT *, {IS_CLICK} AS is_click FROM ({MESSAGE_EVENTS}))
    SELECT DISTINCT uid, impression_id, d.event_second AS display_second, c.event_second AS click_second,
           click_second - display_second AS delay
    FROM seen c JOIN seen d USING (uid, impression_id)
    WHERE c.is_click AND NOT d.is_click AND delay BETWEEN 0 AND 1800"""

LIVE_MEASURES_UPSERT_STREAM = (
    f"SELECT * EXCLUDE (span) FROM ({sql.counts(_ALL_WINDOWS)})"
)

ALERT_COOLDOWN_STREAM = f"""
    WITH RECURSIVE anomalous AS MATERIALIZED ({sql.ctr_anomalies(_CLOSED_WINDOWS)}),
    alerts AS (
        SELECT uid, min(window_start) AS window_start, 1 AS alert_no FROM anomalous GROUP BY uid
        UNION ALL
        SELECT later.uid, min(later.window_start), alerts.alert_no + 1
        FROM alerts JOIN anomalous later ON later.uid = alerts.uid AND later.window_start >= alerts.window_start + 1800
        GROUP BY later.uid, alerts.alert_no
    )
    SELECT * FROM anomalous JOIN alerts USING (uid, window_start)"""

SUSPECT_REGISTRY_STREAM = f"""
    SELECT uid, kind, count(*) AS anomalies, min(window_end) AS first_seen, max(window_end) AS last_seen
    FROM ({ANOMALY_DETECTION_STREAM}) GROUP BY ALL"""
