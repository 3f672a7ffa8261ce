"""Jobs that import, compact and list the detector's text output files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from clicksieve.functions.lines import line_fields, unescape_line
from clicksieve.operators.reports import summarize_anomaly_lines
from clicksieve.sinks.compaction import compact_lines
from clicksieve.sinks.lines import PARTITION_FIELDS
from clicksieve.sources.text import list_files, read_lines, split_anomaly_lines


def import_anomaly_lines(
    spark: SparkSession, root: str, rejects: str, escape: bool = False
) -> DataFrame:
    """Summarize the "(uid,value)" lines under ``root`` per user.

    Malformed lines go to the new directory ``rejects``. Set ``escape`` if the lines were written with that option.
    """
    anomalies, malformed = split_anomaly_lines(read_lines(spark, root))
    malformed.write.parquet(rejects)
    return summarize_anomaly_lines(
        anomalies.withColumn("uid", unescape_line("uid")) if escape else anomalies
    )


def compact_anomaly_files(
    spark: SparkSession,
    source: str,
    target: str,
    parse_line: Callable[[str], Column] = line_fields,
) -> DataFrame:
    """Compact the files under ``source`` into ``target`` and return per-partition totals for reconciliation.

    ``parse_line`` extracts the uid and value from a line. Compaction itself accepts any line format.
    """
    compact_lines(spark, source, target)
    files_before, files_after = (
        list_files(spark, root).groupBy(*PARTITION_FIELDS).agg(count("*").alias(name))
        for root, name in ((source, "files_before"), (target, "files_after"))
    )
    agg_exprs = (
        "count(*) AS anomalies",
        "count(DISTINCT fields.uid) AS uids",
        "sum(fields.value) AS value_sum",
    )
    grouped = (
        read_lines(spark, target)
        .withColumn("fields", parse_line("line"))
        .groupBy(*PARTITION_FIELDS)
    )
    return (
        grouped.agg(*map(expr, agg_exprs))
        .join(files_before, PARTITION_FIELDS, "left")
        .join(files_after, PARTITION_FIELDS)
    )


def list_anomaly_files(spark: SparkSession, root: str) -> DataFrame:
    """List each finalized file under ``root`` with its line count, size in bytes, close time and trigger number."""
    file_keys = [*PARTITION_FIELDS, "file_name"]
    return (
        read_lines(spark, root)
        .groupBy(*file_keys)
        .agg(
            expr("count(*) AS line_count"), expr("sum(octet_length(line) + 1) AS bytes")
        )
        .join(list_files(spark, root), file_keys)
        .selectExpr(
            "*", "try_cast(split_part(file_name, '-', 2) AS bigint) AS trigger_no"
        )
    )
