"""Helpers for running NumPy and Arrow code over a corpus in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from io import BytesIO
from itertools import pairwise
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from clicksieve.storage import StoragePath, new_scratch_path

CHUNK_BYTES = 2 << 20

# Size limit for each Arrow batch sent from the JVM to Python. Both sides hold a few copies off-heap.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array | list]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each holding at most ``chunk_bytes`` of text plus one row."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch, chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column in chunks. Other columns never leave the JVM."""
    _configure_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(chunk["text"])
            for chunk in _iter_chunks(pa.record_batch({"text": texts}), CHUNK_BYTES)
        ]
        return pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return arrow_udf(process_batch, return_type)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    _configure_session(groups.session)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return groups.applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def _iter_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (pa.string(), pa.large_string()):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((row_bytes.cumsum() - row_bytes) // chunk_bytes, prepend=-1)
    )
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured, and distribute this package to the executors.

    The setting is never restored because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _distribute_package(spark.sparkContext)


@cache
def _distribute_package(context: SparkContext) -> None:
    """Ship this package as a zip file so executors can import it without installing it."""
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w", ZIP_DEFLATED) as archive:
        for name, module in _iter_modules(files("clicksieve"), "clicksieve"):
            archive.writestr(name, module.read_bytes())
    spark = SparkSession.active()
    zip_path = StoragePath(spark, f"{new_scratch_path(spark, 'library')}.zip")
    zip_path.write_bytes(zip_buffer.getvalue())
    context.addPyFile(str(zip_path))


def _iter_modules(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
