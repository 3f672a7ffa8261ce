"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "a\x00b",
    "é 語 🙂",
    "two\u00a0odd\u2003gaps",
    "x" * 70_000,
]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "count key row size hash salt ways tile pivot class_id kept keep_id length ids piece start offset sequence_id "
    "shard rate copies weight host path rule template verdict position positions n_tokens"
).split()


def generate_words(rng: Random, num_words: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with up to three partitions. ``ids`` defaults to sequential ids from 0."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def read_sample_rows(data_dir: Path, table: str = "documents") -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def assert_matches_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(marker in plan for marker in ("Python", "InArrow", "Pandas"))
