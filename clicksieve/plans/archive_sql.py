"""DuckDB reference queries for the jobs in ``archive``."""

from clicksieve.plans import common_sql as sql
from clicksieve.plans.common_sql import ARCHIVED_EVENTS, MESSAGE_EVENTS, RECEIVED_SECOND

_EVENT_COLUMNS = "uid, event_type, event_second, ip, impression_id"

ARCHIVE_QUALITY_REPORT = f"""
    SELECT {sql.date_of(RECEIVED_SECOND)} AS received_date, count(*) AS row_count,
           count(*) FILTER (uid IS NULL OR event_second IS NULL) AS unusable,
           count(*) FILTER (event_type IS NULL OR event_type NOT IN ('click', 'display')) AS odd_type,
           count(*) - count(DISTINCT row({_EVENT_COLUMNS})) AS repeated,
           count(*) FILTER (event_second > {RECEIVED_SECOND} + 5) AS ahead,
           count(*) FILTER (event_second < {RECEIVED_SECOND} - 5) AS behind
    FROM ad_events GROUP BY ALL"""

MERGE_MESSAGES_INTO_ARCHIVE = f"""
    SELECT {_EVENT_COLUMNS}, make_timestamp(epoch_us(min(received_at))) AS received_at,
           if(count(DISTINCT source) = 2, 'both', min(source)) AS origin
    FROM (SELECT *, 'archive' AS source FROM ({ARCHIVED_EVENTS})
          UNION ALL BY NAME
          SELECT *, 'messages' AS source FROM ({MESSAGE_EVENTS}))
    GROUP BY ALL"""

_OLD_AND_NEW_EVENTS = f"""
    {ARCHIVED_EVENTS}
    UNION ALL BY NAME
    SELECT * FROM ({MESSAGE_EVENTS}) WHERE coalesce(received_at > (SELECT max(received_at) FROM ad_events), true)"""
LATE_EVENT_ANOMALY_UPSERT = f"""
    SELECT uid, window_start, window_end, stored.value AS old_value, revised.value AS new_value,
           CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'deleted'
                WHEN old_value = new_value THEN 'unchanged' ELSE 'updated' END AS change_type
    FROM ({sql.ctr_anomalies(sql.ARCHIVE_WINDOWS)}) AS stored
    FULL JOIN ({sql.ctr_anomalies(sql.windowed(_OLD_AND_NEW_EVENTS))}) AS revised
    USING (uid, window_start, window_end)"""
