"""Corpus table readers and helpers shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    xxhash64,
)

from clicksieve.operators.skew import broadcast_if_small
from clicksieve.session import session_defaults
from clicksieve.sources.tables import table_path
from clicksieve.storage import materialize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages."""
    return spark.read.schema("page_id long, url string, html string").parquet(
        table_path(data_dir, "pages")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manual labels for a subset of documents as ``junk`` and ``toxic`` flags; missing labels are null."""
    labels_df = spark.read.parquet(table_path(data_dir, "labels"))
    return labels_df.selectExpr("doc_id", "quality = 0 AS junk", "toxic = 1 AS toxic")


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and immediately clean up its upstream shuffle files."""
    with session_defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid name collisions with an operator's own columns."""
    return documents_df.select(col("doc_id").cast("long"), sanitize_text())


def deduplicate_by_id(documents_df: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, preserving all columns.

    Rows with a null id are dropped. Among duplicates, the row with the lexicographically greatest text is kept.
    In the common case where ids are already unique, the check scans only ``doc_id``.
    """
    valid_df = documents_df.filter("doc_id IS NOT NULL")
    if valid_df.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return valid_df
    return (
        valid_df.groupBy("doc_id")
        .agg(max_by(struct("*"), sanitize_text()).alias("row"))
        .select("row.*")
    )


def filter_by_ids(documents_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids_df``. Text is shuffled only if the id set is too large to broadcast."""
    lookup_df = broadcast_if_small(store(ids_df.select("doc_id")))
    return documents_df.join(
        lookup_df, documents_df["doc_id"] == lookup_df["doc_id"], "left_semi"
    )


def sample_labels(labels_df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` label rows, selected by a hash of ``doc_id``."""
    return labels_df.orderBy(xxhash64("doc_id"), *labels_df.columns).limit(limit)
