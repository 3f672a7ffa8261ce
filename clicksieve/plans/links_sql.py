"""Equivalent DuckDB queries for the jobs in ``links``."""

_USER_IP_PAIRS = """
    SELECT DISTINCT uid, ip FROM ad_events WHERE event_type = 'click' AND uid != '' AND ip != '' AND ip != 'unknown'"""
_USER_EDGES = (
    "SELECT DISTINCT a.uid, b.uid AS other FROM pairs a JOIN pairs b USING (ip)"
)

SHARED_IP_RINGS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({_USER_IP_PAIRS}), links AS MATERIALIZED ({_USER_EDGES}),
    reached AS (
        SELECT uid, uid AS origin FROM pairs
        UNION
        SELECT other, origin FROM reached JOIN links USING (uid) WHERE origin < other
    ),
    members AS (SELECT uid, min(origin) AS ring_id FROM reached GROUP BY uid)
    SELECT * FROM members
    JOIN (SELECT ring_id, count(DISTINCT uid) AS ring_uids, count(DISTINCT ip) AS ring_ips
          FROM members JOIN pairs USING (uid) GROUP BY ring_id) USING (ring_id)"""

SUSPICION_HOPS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({_USER_IP_PAIRS}), links AS MATERIALIZED ({_USER_EDGES}),
    reached(uid, hops, nearest_bot) USING KEY (uid) AS (
        SELECT DISTINCT uid, 0, uid FROM pairs JOIN uid_reviews USING (uid) WHERE is_bot
        UNION ALL
        SELECT other, min(hops) + 1, min(nearest_bot) FROM reached JOIN links USING (uid)
        WHERE other NOT IN (SELECT uid FROM recurring.reached) GROUP BY other
    )
    SELECT * FROM reached"""
