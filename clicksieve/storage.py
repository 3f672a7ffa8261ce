"""Utilities for shared storage paths, staging directories and scratch space."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from copy import copy
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clicksieve.session import is_local

PARALLEL_RENAMES = 8


class StoragePath:
    """A file or directory on a Hadoop file system. Requires atomic rename, as Spark checkpoints do."""

    def __init__(self, spark: SparkSession, location: str | StoragePath):
        self._location = str(location).rstrip("/")
        self._from_draft = False
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return self._at(f"{self._location}/{name}")

    def _at(self, location: str) -> StoragePath:
        new_path = copy(self)
        new_path._location = location
        return new_path

    @property
    def _path(self):
        return self._hadoop_path(self._location)

    @property
    def is_mounted(self) -> bool:
        """Whether this path uses the ``file`` scheme (a local disk or a shared mount)."""
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names visible to Spark readers, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)

    def add_text_file(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory. Never overwrites an existing file."""
        with self.draft() as staging_dir:
            (staging_dir / name).write_bytes(text.encode())
            (staging_dir / name).move_to(self / name)

    def move_to(self, target: StoragePath) -> StoragePath:
        """Rename this path to ``target``, which must not already exist, and return the new path."""
        destination = target._path
        if self._fs.exists(destination):
            raise FileExistsError(str(target))
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path, destination):
            raise OSError(f"cannot move {self} to {target}")
        return self._at(str(target))

    @contextmanager
    def draft(self) -> Iterator[StoragePath]:
        """Yield a new hidden staging subdirectory. Anything left in it is deleted on exit."""
        staging_dir = self / f"_draft-{uuid4().hex}"
        staging_dir._from_draft = True
        try:
            yield staging_dir
        finally:
            staging_dir.discard()

    def discard(self) -> None:
        """Delete this path. Only allowed for this run's staging directories and paths that came from them."""
        if not self._from_draft:
            raise PermissionError(f"{self} was not made by this run")
        self._fs.delete(self._path, True)


def for_each_parallel(names: Iterable[str], action: Callable[[str], None]) -> None:
    """Run a file system action for each name, using a thread pool because the work is I/O-bound."""
    with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        list(pool.map(action, names))


def list_paths_at_depth(root: StoragePath, depth: int) -> list[str]:
    """List the relative paths of the entries exactly ``depth`` levels below ``root``."""
    if depth == 1:
        return root.names()
    return [
        f"{name}/{subpath}"
        for name in root.names()
        for subpath in list_paths_at_depth(root / name, depth - 1)
    ]


def swap_partitions(
    staging_dir: StoragePath, table_dir: StoragePath, partitions: Iterable[str]
) -> None:
    """Replace the given table partitions with their staged versions, dropping any missing from ``staging_dir``.

    No files are deleted. Old partitions are backed up in the table's ``_replaced`` directory, which readers skip.
    """
    backup_dir = (
        table_dir / f"_replaced/{datetime.now(UTC):%Y-%m-%d--%H%M%S}-{uuid4().hex}"
    )

    def swap_partition(partition: str) -> None:
        for source, destination in ((table_dir, backup_dir), (staging_dir, table_dir)):
            if (source / partition).exists():
                (source / partition).move_to(destination / partition)

    for_each_parallel(partitions, swap_partition)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clicksieve-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/clicksieve/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size
    statistics, so the result is broadcast only when it is small. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = StoragePath(spark, new_scratch_path(spark, "intermediate"))
    rows.write.parquet(str(scratch_dir))
    scratch_dir._fs.deleteOnExit(scratch_dir._path)
    return spark.read.schema(rows.schema).parquet(str(scratch_dir))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
