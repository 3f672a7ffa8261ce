"""Track committed offsets, missing and duplicate offsets, and the invalid messages that block strict decoding.

Distinct offsets are counted using bitmaps of 64-bit words. Offsets are sequential, so map-side aggregation cuts
the row count by up to 64x before the shuffle, and a large topic partition is distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from clicksieve.operators.decode import parse
from clicksieve.operators.skew import broadcast_if_small, join_lookup
from clicksieve.schemas import POSITION_FIELDS
from clicksieve.storage import materialize

PARTITION_KEYS = ["topic", "partition_no"]

_OFFSET_BIT = "shiftleft(1L, int(log_offset & 63))"
_MESSAGE_COUNT = "sum(bit_count(seen))"


def get_committed_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Return the group's latest commit per partition, even if it rewinds. Ties go to the highest offset."""
    return (
        commits.filter(col("group_id") == group_id)
        .groupBy(*PARTITION_KEYS)
        .agg(expr("max(struct(committed_at, next_offset)) AS latest"))
        .select(*PARTITION_KEYS, "latest.next_offset", "latest.committed_at")
    )


def filter_from_offsets(messages: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Keep batch or streaming messages at or after their partition's committed offset, or all if it has none."""
    joined = messages.join(
        broadcast_if_small(committed_offsets), PARTITION_KEYS, "left"
    )
    return joined.filter("nvl(log_offset >= next_offset, true)").select(
        *messages.columns
    )


def get_unread_messages(messages: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Decode and deduplicate messages at or after the committed offsets. Invalid messages have null fields."""
    unread = filter_from_offsets(messages, committed_offsets)
    field_exprs = (
        f"if(reason IS NULL, {field}, NULL) AS {field}"
        for field in ("uid", "event_type", "event_second")
    )
    return (
        parse(unread.select(*POSITION_FIELDS, "payload"))
        .selectExpr(*POSITION_FIELDS, *field_exprs)
        .distinct()
    )


def build_offset_commits(
    consumed: DataFrame, committed_offsets: DataFrame, group_id: str
) -> DataFrame:
    """Build the commits that advance ``committed_offsets`` past the consumed messages."""
    next_offsets = consumed.groupBy(*PARTITION_KEYS).agg(
        expr("max(log_offset) + 1 AS reached")
    )
    return next_offsets.join(committed_offsets, PARTITION_KEYS, "left").select(
        lit(group_id).alias("group_id"),
        *PARTITION_KEYS,
        expr("reached AS next_offset"),
        expr("greatest(committed_at, current_timestamp()) AS committed_at"),
    )


def audit_offsets(messages: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Return each partition's offset range and its counts of redelivered, missing and unread messages."""
    bitmaps = _build_offset_bitmaps(
        messages,
        "count(*) AS rows",
        "min(log_offset) AS low",
        "max(log_offset) AS high",
    )
    aggregates = (
        "min(low) AS first_offset",
        "max(high) AS last_offset",
        f"{_MESSAGE_COUNT} AS messages",
        f"sum(rows) - {_MESSAGE_COUNT} AS redelivered",
        f"max(high) - min(low) + 1 - {_MESSAGE_COUNT} AS missing",
        "max(next_offset) AS committed_offset",
        f"nvl({_message_count_from_sql('next_offset')}, {_MESSAGE_COUNT}) AS unread",
    )
    return (
        join_lookup(bitmaps, committed_offsets, PARTITION_KEYS, "left")
        .groupBy(*PARTITION_KEYS)
        .agg(*map(expr, aggregates))
    )


def find_first_invalid_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's first invalid offset, with the message counts before it and at or after it."""
    bitmaps = materialize(
        _build_offset_bitmaps(
            parse(messages),
            f"bit_count(bit_or(if(reason IS NULL, 0, {_OFFSET_BIT}))) AS invalid",
            "min(if(reason IS NULL, NULL, log_offset)) AS bad_offset",
        )
    )
    first_invalid = bitmaps.groupBy(*PARTITION_KEYS).agg(
        expr("min(bad_offset) AS first_bad_offset")
    )
    blocked_count = f"nvl({_message_count_from_sql('first_bad_offset')}, 0)"
    aggregates = (
        f"{_MESSAGE_COUNT} - {blocked_count} AS readable",
        f"{blocked_count} AS blocked",
        "sum(invalid) AS invalid",
    )
    return (
        join_lookup(bitmaps, first_invalid, PARTITION_KEYS)
        .groupBy(*PARTITION_KEYS, "first_bad_offset")
        .agg(*map(expr, aggregates))
    )


def _build_offset_bitmaps(messages: DataFrame, *aggregates: str) -> DataFrame:
    """Return one row per partition and 64-offset ``word``, with a ``seen`` bitmap of the offsets present."""
    grouped = messages.groupBy(
        *PARTITION_KEYS, expr("shiftright(log_offset, 6) AS word")
    )
    return grouped.agg(expr(f"bit_or({_OFFSET_BIT}) AS seen"), *map(expr, aggregates))


def _message_count_from_sql(offset: str) -> str:
    """Return SQL counting the distinct offsets at or above ``offset`` (null if ``offset`` is null)."""
    return f"""sum(CASE WHEN word > shiftright({offset}, 6) THEN bit_count(seen)
                        WHEN word < shiftright({offset}, 6) THEN 0
                        ELSE bit_count(shiftrightunsigned(seen, int({offset} & 63))) END)"""
