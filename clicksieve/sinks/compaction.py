"""Compaction of the many small files from a long run into fewer, larger files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import RollingPolicy
from clicksieve.session import listing_defaults
from clicksieve.sinks.lines import PARTITION_FIELDS, file_stem, write_lines
from clicksieve.sources.text import read_lines, stream_lines
from clicksieve.storage import StoragePath, cached, list_paths_at_depth, swap_partitions
from clicksieve.streaming.runner import run_each_batch


def compact_lines(
    spark: SparkSession,
    source: str,
    target: str,
    max_bytes: int = RollingPolicy().max_bytes,
) -> None:
    """Compact the lines under ``source`` into ``target``, with one file per kind and bucket up to ``max_bytes``.

    The source is read as a stream and never modified; the checkpoint tracks processed files. Each bucket with new
    files is merged with its existing lines in the target, fully rewritten, and swapped in. All rewritten buckets
    are staged by a single rename, so an interrupted compaction only has to finish the swap.
    """
    table_path = StoragePath(spark, target)

    def union_existing_lines(lines: DataFrame) -> DataFrame:
        existing_buckets = set(list_paths_at_depth(table_path, len(PARTITION_FIELDS)))
        affected_buckets = (
            map("/".join, lines.select(*PARTITION_FIELDS).distinct().collect())
            if existing_buckets
            else ()
        )
        merge_paths = [
            table_path / bucket
            for bucket in existing_buckets.intersection(affected_buckets)
        ]
        return (
            lines.unionByName(read_lines(lines.sparkSession, *merge_paths))
            if merge_paths
            else lines
        )

    def compact_batch(lines: DataFrame, batch_id: int) -> None:
        staging_dir = table_path / f"_staged/{batch_id}"
        if not staging_dir.exists():
            with cached(lines), table_path.draft() as temp_dir:
                stem_expr = file_stem(f"'{batch_id:06}'")
                salt_expr = "xxhash64(file_name) AS salt"
                write_lines(
                    union_existing_lines(lines).selectExpr(
                        stem_expr, "line", salt_expr
                    ),
                    str(temp_dir),
                    batch_id,
                    max_bytes,
                )
                temp_dir.move_to(staging_dir)
        swap_partitions(
            staging_dir,
            table_path,
            list_paths_at_depth(staging_dir, len(PARTITION_FIELDS)),
        )

    table_path.make_folder()
    with listing_defaults(spark):
        run_each_batch(
            stream_lines(spark, source), compact_batch, f"{target}/_checkpoint"
        ).wait()
