"""Upserts into Parquet, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators.frames import null_safe_anti_join
from clicksieve.operators.skew import split_by_overlap
from clicksieve.session import session_defaults
from clicksieve.sinks.tables import read_table, write_partitioned
from clicksieve.storage import StoragePath

_VERSIONS_DIR = "_versions"
_MANIFEST_FILE = "_partitions.json"

# Keys are mostly random string IDs, which compress poorly with Spark's default codec.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

# Up to this many partitions, each task in a bulk write produces reasonably sized files without a rebalance.
MAX_PARTITIONS_PER_TASK = 32


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key columns, partition column, and the SQL expression that maps a key to its partition."""

    schema: str
    keys: tuple[str, ...]
    partition_name: str
    partition_value: str


class KeyedTable:
    """A single-writer table with one row per key.

    An upsert rewrites only the affected partitions, into ``_versions/version=<n>/<partition>``. The version directory
    holds a manifest mapping each partition to its current version and is committed by a single rename, so upserts
    are atomic for ``read``. Plain Parquet readers ignore ``_versions``, so they cannot mix old and new data.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self._spark = spark
        self._layout = layout
        self._root = StoragePath(spark, path) / _VERSIONS_DIR
        self.version = max(
            (int(name.removeprefix("version=")) for name in self._root.names()),
            default=-1,
        )
        self._versions: dict[str, int] = {}
        self._written_here: dict[int, StoragePath] = {}
        if not self.is_new:
            self._versions = json.loads(
                (self._folder(self.version) / _MANIFEST_FILE).read_text()
            )

    @property
    def is_new(self) -> bool:
        return self.version < 0

    def read(self) -> DataFrame:
        """Return the current snapshot, which remains readable after the next upsert."""
        return self._read(self._versions)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the keys in ``df`` map to."""
        return self._read(self._partitions_of(df)) if self._versions else self.read()

    def upsert(
        self,
        changes: DataFrame,
        version: int | None = None,
        delete_where: str = "false",
        bulk: bool = False,
    ) -> None:
        """Insert or replace rows, one per key. Changes that match ``delete_where`` delete their key instead.

        Streams pass their batch ID as ``version`` to make replays idempotent. Use ``bulk`` for large change sets
        read from stored tables: it trades extra scans for a much smaller shuffle.
        """
        version = self.version + 1 if version is None else version
        if version < self.version:
            raise ValueError(
                f"{self._root} is at version {self.version}; version {version} is from another history"
            )
        with self._root.draft() as temp_dir, session_defaults(
            changes.sparkSession, _COMPRESSION_CONF if bulk else {}
        ):
            # The merge reads the changes several times, so materialize them first. An initial load skips this step.
            affected_partitions = set()
            if self._versions:
                changes.write.parquet(str(temp_dir / "changes"))
                changes = read_table(
                    self._spark, self._layout.schema, temp_dir / "changes"
                )
                affected_partitions = self._partitions_of(changes)
                if version == self.version or not affected_partitions:
                    return
            output_rows = changes.filter(f"({delete_where}) IS NOT TRUE")
            if affected_partitions:
                output_rows = self._unchanged(
                    affected_partitions, changes, bulk
                ).unionByName(output_rows)

            staging_dir = temp_dir / "rows"
            partition_column = self._layout.partition_name
            should_rebalance = (
                not bulk
                or len(affected_partitions or self._partitions_of(changes))
                > MAX_PARTITIONS_PER_TASK
            )
            write_partitioned(
                output_rows.selectExpr(
                    "*", f"{self._layout.partition_value} AS {partition_column}"
                ),
                staging_dir,
                [partition_column],
                should_rebalance,
            )
            unchanged_entries = {
                partition: stored_version
                for partition, stored_version in self._versions.items()
                if partition not in affected_partitions
            }
            if version > self.version:
                self._publish(
                    staging_dir,
                    version,
                    unchanged_entries | dict.fromkeys(staging_dir.names(), version),
                )

    def _unchanged(
        self, partitions: Iterable[str], changes: DataFrame, bulk: bool
    ) -> DataFrame:
        """Return the existing rows in ``partitions`` whose keys are not in ``changes``."""
        existing_rows = self._read(partitions)
        keys = self._layout.keys
        if not bulk:
            return null_safe_anti_join(existing_rows, changes, keys)
        non_overlapping_rows, existing_rows, changes = split_by_overlap(
            existing_rows, changes, keys
        )
        return non_overlapping_rows.unionByName(
            null_safe_anti_join(existing_rows, changes, keys)
        )

    def _publish(
        self, staging_dir: StoragePath, version: int, manifest: dict[str, int]
    ) -> None:
        """Commit ``staging_dir``, then delete this writer's versions that the last two snapshots do not reference."""
        staging_dir.add_text_file(_MANIFEST_FILE, json.dumps(manifest))
        self._written_here[version] = staging_dir.move_to(self._folder(version))
        referenced_versions = {
            version,
            *manifest.values(),
            self.version,
            *self._versions.values(),
        }
        for expired_version in self._written_here.keys() - referenced_versions:
            self._written_here.pop(expired_version).discard()
        self.version, self._versions = version, manifest

    def _partitions_of(self, df: DataFrame) -> set[str]:
        values = (
            df.selectExpr(f"string({self._layout.partition_value})")
            .distinct()
            .collect()
        )
        return {f"{self._layout.partition_name}={value}" for (value,) in values}

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        paths = (
            self._folder(self._versions[name]) / name
            for name in sorted(self._versions.keys() & partitions)
        )
        return read_table(self._spark, self._layout.schema, *paths)

    def _folder(self, version: int) -> StoragePath:
        return self._root / f"version={version}"
