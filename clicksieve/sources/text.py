"""Readers for line-delimited text files: JSON topic dumps and anomaly output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clicksieve.functions.lines import is_anomaly_line, line_fields
from clicksieve.session import listing_defaults
from clicksieve.storage import StoragePath

_FILE_PATH_EXPRS = (
    "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 1) AS kind",
    "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1) AS bucket",
    "_metadata.file_name",
)


def read_dumps(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read JSON Lines dumps as raw messages, one row per line with its source ``file`` and ``payload``."""
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr("_metadata.file_path AS file", "binary(value) AS payload")


def read_lines(spark: SparkSession, *paths: str | StoragePath) -> DataFrame:
    """Read each ``line`` of the ``<kind>/<bucket>/<file_name>`` files under ``paths``, with those parts as columns."""
    with listing_defaults(spark):
        return _load_lines(spark.read, list(map(str, paths)))


def stream_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream lines from files as they arrive under ``root``, with the same schema as ``read_lines``."""
    with listing_defaults(spark):
        return _load_lines(spark.readStream, str(root))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List ``kind``, ``bucket``, ``file_name`` and ``closed_at`` for each file under ``root`` without opening it."""
    with listing_defaults(spark):
        files = spark.read.load(
            str(root), format="binaryFile", recursiveFileLookup=True
        )
    return files.selectExpr(*_FILE_PATH_EXPRS, "modificationTime AS closed_at")


def split_anomaly_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into parsed ``(uid,value)`` rows with their kind and bucket, and unchanged malformed rows."""
    is_valid = is_anomaly_line("line")
    parsed = lines.filter(is_valid).withColumn("fields", line_fields("line"))
    return parsed.select("kind", "bucket", "fields.*"), lines.filter(~is_valid)


def _load_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        *_FILE_PATH_EXPRS, "value AS line"
    )
