"""Equivalent DuckDB queries for the jobs in ``messages``."""

from clicksieve.plans.common_sql import (
    IS_CLICK,
    MESSAGE_EVENTS,
    MESSAGES,
    PARSED_MESSAGES,
    COMMITTED_OFFSETS,
    IS_UNCONSUMED,
)

DECODE_MESSAGES = f"""
    SELECT topic, partition_no, log_offset, uid, event_type, event_second,
           make_timestamp(event_second * 1000000) AS event_time, ip, impression_id
    FROM ({MESSAGE_EVENTS})"""

QUARANTINE_MESSAGES = f"""
    SELECT DISTINCT topic, partition_no, log_offset, reason, octet_length(payload) AS payload_bytes
    FROM ({PARSED_MESSAGES}) WHERE reason IS NOT NULL"""

REPAIR_QUARANTINED_MESSAGES = f"""
    SELECT DISTINCT topic, partition_no, log_offset, second IS NOT NULL AS repaired, if(repaired, uid, NULL) AS uid,
           if(repaired, event_type, NULL) AS event_type, second::BIGINT AS event_second
    FROM (SELECT *, CASE WHEN reason = 'bad_timestamp' THEN json_extract(decode(payload), '$.timestamp') END AS member,
                 member ->> '$' AS written,
                 CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR written SIMILAR TO '[0-9]+'
                      THEN written::DOUBLE END AS number,
                 CASE WHEN written SIMILAR TO '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]T([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}Z'
                      THEN epoch(try_strptime(written, '%Y-%m-%dT%H:%M:%SZ')) END AS instant,
                 try_cast(floor(coalesce(if(number >= 1e12, number / 1000, number), instant)) AS INTEGER) AS second
          FROM ({PARSED_MESSAGES}) WHERE reason IS NOT NULL)"""

STRICT_DECODE_GATE = f"""
    SELECT topic, partition_no, first_bad_offset,
           count(*) FILTER (first_bad_offset IS NULL OR log_offset < first_bad_offset) AS readable,
           count(*) FILTER (log_offset >= first_bad_offset) AS blocked, count(reason) AS invalid
    FROM (SELECT DISTINCT topic, partition_no, log_offset, reason,
                 min(log_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY topic, partition_no) AS first_bad_offset
          FROM ({PARSED_MESSAGES}))
    GROUP BY ALL"""

TOPIC_TYPE_MIX = f"""
    SELECT *, if({IS_CLICK}, 'click', 'display') AS counts_as, topic != counts_as || 's' AS misrouted
    FROM (SELECT topic, event_type, count(*) AS messages, count(DISTINCT uid) AS uids
          FROM ({MESSAGE_EVENTS}) GROUP BY ALL)"""

TOPIC_OFFSET_AUDIT = f"""
    SELECT topic, partition_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           count(DISTINCT log_offset) AS messages, count(*) - messages AS redelivered,
           last_offset - first_offset + 1 - messages AS missing, next_offset AS committed_offset,
           count(DISTINCT log_offset) FILTER ({IS_UNCONSUMED}) AS unread
    FROM ({MESSAGES}) LEFT JOIN ({COMMITTED_OFFSETS}) USING (topic, partition_no)
    GROUP BY topic, partition_no, next_offset"""

RESUME_FROM_COMMITTED_OFFSETS = f"""
    SELECT DISTINCT topic, partition_no, log_offset, if(reason IS NULL, uid, NULL) AS uid,
           if(reason IS NULL, event_type, NULL) AS event_type, if(reason IS NULL, event_second, NULL) AS event_second
    FROM ({PARSED_MESSAGES}) LEFT JOIN ({COMMITTED_OFFSETS}) USING (topic, partition_no) WHERE {IS_UNCONSUMED}"""
