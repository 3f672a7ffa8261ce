"""Read and write helpers for plain Parquet tables, compatible with any Parquet reader."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from clicksieve.operators.frames import empty_dataframe, null_safe_anti_join
from clicksieve.operators.skew import prefilter_by_keys
from clicksieve.session import listing_defaults, session_defaults
from clicksieve.storage import (
    StoragePath,
    cached,
    list_paths_at_depth,
    for_each_parallel,
    swap_partitions,
)

# Opening a small file costs more than writing its contents, so even small writes benefit from many tasks.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}


def read_table(
    spark: SparkSession, schema: StructType | str, *paths: str | StoragePath
) -> DataFrame:
    """Read Parquet data from ``paths``, or return an empty DataFrame if no path is given."""
    if not paths:
        return empty_dataframe(spark, schema)
    with listing_defaults(spark):
        return spark.read.schema(schema).parquet(*map(str, paths))


def write_partitioned(
    df: DataFrame,
    path: str | StoragePath,
    partition_columns: Sequence[str],
    gather: bool = True,
) -> None:
    """Write a new table. ``gather`` adds a rebalance shuffle that coalesces small partitions and splits large ones."""
    with session_defaults(df.sparkSession, _PARALLEL_WRITE_CONF if gather else {}):
        (df.hint("rebalance", *partition_columns) if gather else df).write.partitionBy(
            *partition_columns
        ).parquet(str(path))


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    should_overwrite: Callable[[str], bool],
) -> DataFrame:
    """Overwrite the partitions present in ``df`` and return the table.

    Other partitions are cleared if their path satisfies ``should_overwrite``, and left unchanged otherwise.
    """
    table_path = StoragePath(df.sparkSession, path)
    with table_path.draft() as temp_dir:
        write_partitioned(df, temp_dir, partition_columns)
        swap_partitions(
            temp_dir,
            table_path,
            {
                *list_paths_at_depth(temp_dir, len(partition_columns)),
                *filter(
                    should_overwrite,
                    list_paths_at_depth(table_path, len(partition_columns)),
                ),
            },
        )
    return read_table(df.sparkSession, df.schema, path).select(*df.columns)


def append_missing(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    by_date: str,
    time_column: str,
    gather: bool = True,
) -> None:
    """Append the rows whose ``keys`` are not already in the table, which is partitioned on the ``by_date`` column.

    Retries are idempotent, even after a partial write. Duplicates must have the same date and ``time_column``
    value, because existing keys are only read for the dates and time range in ``df``.
    """
    table_path = StoragePath(df.sparkSession, path)
    existing_partitions = set(table_path.names())
    if not existing_partitions:
        append(df, table_path, by_date, gather)
        return
    with cached(df):
        # Collect via Arrow to keep timestamps timezone-aware; naive local times would be ambiguous.
        batch_stats = df.agg(
            collect_set(by_date), F.min(time_column), F.max(time_column)
        ).toArrow()
        dates, min_time, max_time = batch_stats.to_pylist()[0].values()
        if dates:
            overlapping_partitions = sorted(
                existing_partitions & {f"{by_date}={date}" for date in dates}
            )
            existing_rows = read_table(
                df.sparkSession,
                df.schema,
                *(table_path / name for name in overlapping_partitions),
            )
            candidate_rows = prefilter_by_keys(
                existing_rows.filter(col(time_column).between(min_time, max_time)),
                df,
                keys,
            )
            append(
                null_safe_anti_join(df, candidate_rows, keys),
                table_path,
                by_date,
                gather,
            )


def append(
    df: DataFrame, table_path: StoragePath, partition_column: str, gather: bool = True
) -> None:
    """Append via a temporary directory. Spark's append mode would also commit files left by a killed attempt."""
    with table_path.draft() as temp_dir:
        write_partitioned(df, temp_dir, [partition_column], gather)

        def publish_partition(partition: str) -> None:
            if (table_path / partition).exists():
                for name in (temp_dir / partition).names():
                    (temp_dir / partition / name).move_to(table_path / partition / name)
            else:
                (temp_dir / partition).move_to(table_path / partition)

        for_each_parallel(temp_dir.names(), publish_partition)


def append_batch(df: DataFrame, path: str, batch_id: int) -> str | None:
    """Atomically append a micro-batch unless it is already written. Return its directory, or None if it is empty.

    A replayed batch is still evaluated, because evaluating it is what commits the stream's state.
    """
    spark = df.sparkSession
    table_path = StoragePath(spark, path)
    batch_dir = table_path / f"batch={batch_id}"
    with table_path.draft() as temp_dir:
        df.write.parquet(str(temp_dir / "rows"))
        if (
            not batch_dir.exists()
            and not read_table(spark, df.schema, temp_dir / "rows").isEmpty()
        ):
            (temp_dir / "rows").move_to(batch_dir)
    return str(batch_dir) if batch_dir.exists() else None
