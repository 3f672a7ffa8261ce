"""Small general-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

# Spark's size estimate defaults to exabytes when a source's size is unknown.
_UNKNOWN_BYTES = 2**56


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def estimate_source_bytes(df: DataFrame) -> int:
    """Sum the known storage sizes of the sources of ``df`` from plan statistics, without reading any data."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right`` on ``keys``, treating nulls as equal."""
    join_condition = expr(" AND ".join(f"own.{key} <=> other.{key}" for key in keys))
    return left.alias("own").join(right.alias("other"), join_condition, "left_anti")


def aggregate_totals(df: DataFrame, aggregate_lists: Iterable[str]) -> DataFrame:
    """Return one row per comma-separated list of SQL aggregates, in a single pass, even if ``df`` is empty."""
    structs = ", ".join(f"struct({aggregates})" for aggregates in aggregate_lists)
    return df.selectExpr(f"array({structs}) AS totals").selectExpr("inline(totals)")
