"""Skew-resistant operators that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from clicksieve.session import get_shuffle_partitions
from clicksieve.storage import materialize

COPIES_PER_CHUNK = 4096

# Maximum number of rows to broadcast, assuming a few dozen bytes per row.
MAX_BROADCAST_ROWS = 1_000_000

# A key is hot if it has at least 0.1% of all rows and at least 100,000 rows. It is salted into up to 1024 buckets.
MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 100_000
NUM_SALT_BUCKETS = 1024

# SQL that combines the aggregate of preceding chunks with the running aggregate within a chunk. Either may be null.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({column}_carried + {column}_inside, {column}_carried, {column}_inside)",
    "max": "greatest({column}_carried, {column}_inside)",
}


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``limit`` rows. Expects a materialized DataFrame of narrow rows."""
    return broadcast(df) if df.count() <= limit else df


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one row per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed partitions
    of the facts. Splitting requires both sides to come directly from a shuffle, which is not the case for a lookup
    just aggregated on ``keys``. Adding a hash of the keys to the join keys forces that shuffle.
    """
    key_hash = _key_hash(lookup, keys).alias("key_hash")
    return (
        facts.select("*", key_hash)
        .join(lookup.select("*", key_hash), ["key_hash", *keys], how)
        .drop("key_hash")
    )


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Salted variant of ``join_lookup`` for raw events, whose duplicates compress so well that AQE misses the skew.

    Hot keys are detected in a pass that does not shuffle the facts. Their fact rows are salted by input
    partition ID, and only their lookup rows are replicated.
    """
    key_hash = _key_hash(lookup, keys)
    hashes = facts.select(key_hash.alias("key_hash"))
    total_rows, top_keys = hashes.selectExpr(
        "count(*)", f"approx_top_k(key_hash, {MAX_HOT_KEYS})"
    ).first()
    is_hot = key_hash.isin(
        [
            item
            for item, count in top_keys
            if count >= max(total_rows / MAX_HOT_KEYS, min_hot_rows)
        ]
    )
    buckets = when(is_hot, NUM_SALT_BUCKETS).otherwise(1)
    facts = facts.withColumns(
        {"key_hash": key_hash, "way": spark_partition_id() % buckets}
    )
    lookup = lookup.select(
        "*",
        key_hash.alias("key_hash"),
        explode(sequence(lit(0), buckets - 1)).alias("way"),
    )
    return facts.join(lookup, ["key_hash", "way", *keys], how).drop("key_hash", "way")


def _key_hash(lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to the lookup's types so that both sides match even if integer widths differ."""
    types = dict(lookup.dtypes)
    return xxhash64(*(col(key).cast(types[key]) for key in keys))


def prefilter_by_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop most non-matching rows at scan time to reduce the cost of a later join to ``lookup``.

    Returns ``df`` unchanged if ``lookup`` has more than ``limit`` rows, since filtering would need its own shuffle.
    """
    if lookup.count() > limit:
        return df
    key_hash = _key_hash(lookup, keys)
    hashes = broadcast(lookup.select(key_hash.alias("wanted_hash")))
    return df.join(hashes, key_hash == col("wanted_hash"), "left_semi")


def split_by_overlap(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_ROWS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split off unmatched rows before joining two materialized tables on wide keys. Only hashes are shuffled.

    Returns the ``left`` rows that definitely have no match, the remaining ``left`` rows, and the ``right`` rows
    they may match. Null keys compare equal. If more than ``limit`` rows may match, nothing is split off.
    """
    key_hash = _key_hash(right, keys)
    left_hashes, right_hashes = (
        df.select(key_hash.alias("shared_hash")) for df in (left, right)
    )
    shared_hashes = materialize(
        left_hashes.join(right_hashes, "shared_hash", "left_semi")
    )
    if shared_hashes.count() > limit:
        return left.limit(0), left, right

    def filter_by_hash(df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(shared_hashes), key_hash == col("shared_hash"), how)

    return (
        filter_by_hash(left, "left_anti"),
        filter_by_hash(left, "left_semi"),
        filter_by_hash(right, "left_semi"),
    )


def prefilter_by_users(
    events: DataFrame, users: DataFrame, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    return prefilter_by_keys(events, users, ["uid"], limit)


def replicate_rows(
    df: DataFrame, count_col: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row the number of times given in ``count_col``, adding a 1-based ``copy_no``.

    Counts are first split into chunks and repartitioned, so that no single task has to expand a very large count.
    """
    chunks = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {chunk_size}L)) AS chunk"
    )
    # Chunks are tiny until they are exploded; an explicit partition count stops AQE from coalescing them.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copy_numbers = f"sequence(chunk, least(chunk + {chunk_size - 1}, {count_col}))"
    return repartitioned.selectExpr(*df.columns, f"explode({copy_numbers}) AS copy_no")


def with_running_aggregate(
    df: DataFrame,
    agg: str,
    columns: Sequence[str],
    order: str,
    chunk: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute a running ``sum`` or ``max`` over a window partition that is too large for one task.

    Adds ``<column>_before``, aggregated over the key's preceding rows and null for the first. ``order`` must be
    unique within a key, and the ``chunk`` column must be non-decreasing in ``order`` with bounded cardinality.
    Chunks are scanned in parallel; only one aggregate per chunk passes through a single task. ``df`` is read twice.
    """
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    across_chunks = f"OVER ({partition_clause} ORDER BY {chunk} {frame})"
    within_chunk = (
        f"OVER (PARTITION BY {', '.join([*keys, chunk])} ORDER BY {order} {frame})"
    )

    chunk_prefixes = (
        df.groupBy(*keys, chunk)
        .agg(*(expr(f"{agg}({column}) AS {column}") for column in columns))
        .selectExpr(
            *keys,
            chunk,
            *(
                f"{agg}({column}) {across_chunks} AS {column}_carried"
                for column in columns
            ),
        )
        .dropna("all", subset=[f"{column}_carried" for column in columns])
    )
    partials = df.selectExpr(
        "*",
        *(f"{agg}({column}) {within_chunk} AS {column}_inside" for column in columns),
    )
    running_exprs = (
        f"{_COMBINE_TEMPLATES[agg].format(column=column)} AS {column}_before"
        for column in columns
    )
    return partials.join(chunk_prefixes, [*keys, chunk], "left").selectExpr(
        *df.columns, *running_exprs
    )
