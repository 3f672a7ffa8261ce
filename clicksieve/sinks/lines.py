"""Text file sink for anomaly lines, laid out as ``<root>/<kind>/<bucket>/part-*.txt``.

External tools read these directories directly, so each file is published exactly once, when complete. A batch is
written to a temporary directory and staged by a single rename. Its files are then moved into place, a step that
resumes after a restart.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicksieve.config import RollingPolicy
from clicksieve.functions.lines import ANOMALY_LINE, escape_line
from clicksieve.functions.times import hour_bucket
from clicksieve.operators.skew import join_lookup
from clicksieve.session import get_shuffle_partitions
from clicksieve.storage import StoragePath, for_each_parallel

PARTITION_FIELDS = ["kind", "bucket"]

_LINE_BYTES = "(octet_length(line) + 1L)"


def format_anomaly_lines(anomalies: DataFrame, escape: bool = False) -> DataFrame:
    """Add the hourly ``bucket`` and formatted ``line`` columns. The uid is kept verbatim unless ``escape`` is set."""
    lines = anomalies.selectExpr(
        "*", f"{hour_bucket('window_end')} AS bucket", f"{ANOMALY_LINE} AS line"
    )
    return lines.withColumn("line", escape_line("line")) if escape else lines


def file_stem(label_expr: str) -> str:
    """Return a SQL expression for the file path prefix, built from ``kind``, ``bucket`` and ``label_expr``."""
    return f"concat_ws('/', kind, bucket, concat('part-', {label_expr})) AS stem"


def write_anomaly_lines(
    anomalies: DataFrame,
    root: str,
    batch_id: int,
    rolling: RollingPolicy = RollingPolicy(),
    escape: bool = False,
) -> None:
    """Append one batch of materialized anomalies as ``(uid,value)`` lines. Replaying a batch is idempotent."""
    lines = format_anomaly_lines(anomalies, escape).selectExpr(
        file_stem(f"'{batch_id:06}'"), "line", "window_end AS salt"
    )
    write_lines(lines, root, batch_id, rolling.max_bytes)


def write_lines(lines: DataFrame, root: str, batch_id: int, max_bytes: int) -> None:
    """Write each ``line`` to a file ``<stem>-*.txt``. Only single-line files can exceed ``max_bytes``.

    The ``salt`` column lets identical lines be distributed across tasks. ``lines`` is evaluated more than once.
    """
    output_dir = StoragePath(lines.sparkSession, root)
    batch_dir = output_dir / f"_batches/{batch_id}"
    is_new_batch = not batch_dir.exists()
    if is_new_batch:
        with output_dir.draft() as temp_dir:
            _assign_files(lines, max_bytes).write.partitionBy("file").text(
                str(temp_dir / "files")
            )
            batch_dir = temp_dir.move_to(batch_dir)
    staging_dir = batch_dir / "files"

    def publish_partition(partition: str) -> None:
        for name in (staging_dir / partition).names():
            (staging_dir / partition / name).move_to(
                output_dir / unquote(partition.removeprefix("file="))
            )

    for_each_parallel(staging_dir.names(), publish_partition)
    if is_new_batch:
        staging_dir.discard()


def _assign_files(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each line an output ``file``, and repartition so that each file is written by a single task.

    A stem whose lines fit in ``max_bytes`` gets one file. Larger stems are hash-partitioned into shards of about
    one file each, and an oversized shard rolls over to additional files.
    """
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    total_bytes, num_stems = lines.selectExpr(
        f"nvl(sum({_LINE_BYTES}), 0)", "approx_count_distinct(stem)"
    ).first()
    if total_bytes <= max_bytes:
        num_writers = max(1, min(num_partitions, num_stems))
        return lines.selectExpr("concat(stem, '-0-0.txt') AS file", "line").repartition(
            num_writers, "file"
        )

    stem_sizes = lines.groupBy("stem").agg(
        expr(f"ceil(sum({_LINE_BYTES}) / {max_bytes}) AS shards"),
        expr(f"greatest({max_bytes} - max({_LINE_BYTES}) + 1, 1) AS roll_at"),
    )
    sharded = join_lookup(lines, stem_sizes, ["stem"]).selectExpr(
        "*", "pmod(xxhash64(line, salt), shards) AS shard"
    )
    cumulative_bytes = f"sum({_LINE_BYTES}) OVER (PARTITION BY stem, shard ORDER BY line ROWS UNBOUNDED PRECEDING)"
    file_index = f"if(shards = 1, 0, ({cumulative_bytes} - {_LINE_BYTES}) div roll_at)"
    file_expr = (
        f"concat(stem, '-', string(shard), '-', string({file_index}), '.txt') AS file"
    )
    return sharded.repartition(num_partitions, "stem", "shard").selectExpr(
        file_expr, "line"
    )
