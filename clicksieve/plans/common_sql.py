"""Shared SQL fragments for the DuckDB reference queries, which expand each event into all of its windows."""

from __future__ import annotations

IS_CLICK = "(event_type IS NOT DISTINCT FROM 'click')"

ARCHIVE = "SELECT * REPLACE (event_second::BIGINT AS event_second) FROM ad_events"
ARCHIVED_EVENTS = f"{ARCHIVE} WHERE uid IS NOT NULL AND event_second IS NOT NULL"

MESSAGES = """
    SELECT 'clicks' AS topic, * FROM click_messages
    UNION ALL BY NAME
    SELECT 'displays' AS topic, * FROM display_messages"""

PARSED_MESSAGES = f"""
    WITH texts AS (SELECT *, try(decode(payload)) AS text FROM ({MESSAGES})),
    documents AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts)
    SELECT topic, partition_no, log_offset, received_at, payload,
           CASE WHEN json_type(doc, '$.eventType') = 'VARCHAR' THEN doc ->> '$.eventType' END AS event_type,
           CASE WHEN json_type(doc, '$.uid') = 'VARCHAR' THEN doc ->> '$.uid' END AS uid,
           CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.timestamp' AS INTEGER)::BIGINT END AS event_second,
           CASE WHEN json_type(doc, '$.ip') = 'VARCHAR' THEN doc ->> '$.ip' END AS ip,
           CASE WHEN json_type(doc, '$.impressionId') = 'VARCHAR' THEN doc ->> '$.impressionId' END AS impression_id,
           CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
                WHEN event_type IS NULL THEN 'bad_event_type'
                WHEN uid IS NULL THEN 'bad_uid'
                WHEN event_second IS NULL THEN 'bad_timestamp'
           END AS reason
    FROM documents"""

MESSAGE_EVENTS = (
    f"SELECT * EXCLUDE (payload, reason) FROM ({PARSED_MESSAGES}) WHERE reason IS NULL"
)

COMMITTED_OFFSETS = """
    SELECT topic, partition_no, next_offset FROM offset_commits WHERE group_id = 'test'
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY committed_at DESC, next_offset DESC) = 1"""
IS_UNCONSUMED = "next_offset IS NULL OR log_offset >= next_offset"

RECEIVED_SECOND = "floor(epoch_us(received_at) / 1e6)::BIGINT"

RULES = {
    "ctr": ("ctr", "ctr > 0.3"),
    "avg_time_diff": ("avg_time_diff", "avg_time_diff > 0 AND avg_time_diff < 1.5"),
    "click_delay": ("avg_click_delay", "avg_click_delay < 2"),
    "var_time_diff": ("var_time_diff", "clicks >= 2 AND var_time_diff < 1"),
}


def floor_to(second: str, step: int | str) -> str:
    return f"(floor(({second}) / {step})::BIGINT * {step})"


def date_of(second: str) -> str:
    return f"make_timestamp(({second}) * 1000000)::DATE"


def bucket_of(second: str) -> str:
    return f"strftime(make_timestamp(({second}) * 1000000), '%Y-%m-%d--%H')"


def windowed(
    events: str,
    size: int | str = 1800,
    slide: int | str = 300,
    clock: str = "event_second",
) -> str:
    """Return SQL that expands each event into every window containing its ``clock`` timestamp."""
    starts = f"range({floor_to(clock, slide)}, {clock} - {size}, -{slide})"
    return f"""
        SELECT *, window_start + {size} AS window_end
        FROM (SELECT *, {IS_CLICK} AS is_click, unnest({starts}) AS window_start FROM ({events}))"""


def click_gaps(table: str, key: str = "uid") -> str:
    """Return SQL for each click's gap to the next (null for the last). ``table`` holds the output of ``windowed``."""
    return f"""
        SELECT {key}, window_start, window_end, event_second AS click_second,
               lead(event_second) OVER (PARTITION BY {key}, window_start ORDER BY event_second) - event_second AS gap
        FROM {table} WHERE is_click"""


def click_delays(table: str, key: str = "uid") -> str:
    """Return SQL for each click's display-to-click delay, if defined. ``table`` holds the output of ``windowed``."""
    return f"""
        SELECT c.{key}, c.window_start, c.window_end, c.event_second AS click_second,
               coalesce(d.event_second, span.first_display) AS display_second, click_second - display_second AS delay
        FROM (SELECT * FROM {table} WHERE is_click) c
        JOIN (SELECT {key}, window_start, min(event_second) AS first_display, max(event_second) AS last_display
              FROM {table} WHERE NOT is_click GROUP BY ALL HAVING count(*) >= 2) span
          ON c.{key} = span.{key} AND c.window_start = span.window_start AND c.event_second <= span.last_display
        ASOF LEFT JOIN (SELECT * FROM {table} WHERE NOT is_click) d
          ON c.{key} = d.{key} AND c.window_start = d.window_start AND c.event_second > d.event_second"""


def variance(count: str) -> str:
    """Return SQL for the population variance of ``count`` gaps, treating missing gaps as 0."""
    return f"({count} * sum(gap * gap) - sum(gap) * sum(gap)) / ({count} * {count})"


def counts(query: str, key: str = "uid") -> str:
    """Return SQL for counts, click rate and mean click gap per window, given a ``query`` built by ``windowed``."""
    return f"""
        SELECT *, clicks / nullif(displays, 0) AS ctr, span / nullif(clicks, 0) AS avg_time_diff
        FROM (SELECT {key}, window_start, window_end,
                     count(*) FILTER (is_click) AS clicks, count(*) FILTER (NOT is_click) AS displays,
                     max(event_second) FILTER (is_click) - min(event_second) FILTER (is_click) AS span
              FROM ({query}) GROUP BY ALL)"""


def measures(query: str, key: str = "uid") -> str:
    """Return SQL for counts and all four measures per window, given a ``query`` built by ``windowed``."""
    return f"""
        WITH listed AS MATERIALIZED ({query})
        SELECT {key}, window_start, window_end, clicks, displays, ctr, avg_time_diff, var_time_diff, avg_click_delay
        FROM ({counts("SELECT * FROM listed", key)})
        LEFT JOIN (SELECT {key}, window_start, if(count(*) = 1, -1, {variance("count(*)")}) AS var_time_diff
                   FROM ({click_gaps("listed", key)}) GROUP BY ALL) USING ({key}, window_start)
        LEFT JOIN (SELECT {key}, window_start, sum(delay) / count(*) AS avg_click_delay
                   FROM ({click_delays("listed", key)}) GROUP BY ALL) USING ({key}, window_start)"""


def anomalies(query: str, *kinds: str, key: str = "uid") -> str:
    """Return SQL for the anomalies in a ``query`` built by ``windowed``, using the given rules or the default three."""
    union_query = " UNION ALL ".join(
        f"""SELECT {key}, window_start, window_end, '{kind}' AS kind, {RULES[kind][0]} AS value
            FROM measured WHERE {RULES[kind][1]}"""
        for kind in kinds or ("ctr", "avg_time_diff", "click_delay")
    )
    return f"WITH measured AS MATERIALIZED ({measures(query, key)}) {union_query}"


def ctr_anomalies(query: str) -> str:
    return f"SELECT uid, window_start, window_end, ctr AS value FROM ({counts(query)}) WHERE ctr > 0.3"


ARCHIVE_WINDOWS = windowed(ARCHIVED_EVENTS)
ARCHIVE_ANOMALIES = anomalies(ARCHIVE_WINDOWS)
