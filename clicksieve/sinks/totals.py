"""Running aggregates per key, for keys such as user IDs that have no time component to partition updates by."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clicksieve.operators.skew import prefilter_by_keys
from clicksieve.sinks.tables import read_table
from clicksieve.storage import StoragePath

SEGMENTS_PER_COMPACTION = 16


@dataclass(frozen=True)
class AggregateSpec:
    """A table's schema, key columns, and the aggregate expressions, such as sum and max, that merge a key's rows."""

    schema: str
    keys: tuple[str, ...]
    merges: tuple[str, ...]

    def merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*map(expr, self.merges))


class _Segment(NamedTuple):
    """The merged changes from batches ``first`` through ``last``, compacted ``level`` times."""

    first: int
    last: int
    level: int

    def __str__(self) -> str:
        return "-".join(map(str, self))


class AggregateTable:
    """A single-writer, merge-on-read table in which each batch appends its changes as a segment.

    Once a level has ``pieces_per_fold`` segments, they are compacted into one segment at the next level. This keeps
    both write and read amplification logarithmic. Segments are hidden from plain Parquet readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: AggregateSpec,
        pieces_per_fold: int = SEGMENTS_PER_COMPACTION,
    ):
        self._spark = spark
        self._totals = spec
        self._pieces_per_fold = pieces_per_fold
        self._root = StoragePath(spark, path) / "_pieces"
        self._written_here: dict[_Segment, StoragePath] = {}

    def read(self, of: DataFrame | None = None) -> DataFrame:
        """Return one row per key, for all keys or for a superset of those in the materialized DataFrame ``of``."""
        df = self._rows(self._pieces())
        return self._totals.merged(
            df if of is None else prefilter_by_keys(df, of, self._totals.keys)
        )

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch into the aggregates, unless it has already been applied."""
        segments = self._pieces()
        if segments and batch_id < segments[-1].last:
            raise ValueError(
                f"{self._root} is at batch {segments[-1].last}; batch {batch_id} is from another history"
            )
        # Delete the segments that the previous batch compacted; they were retained for in-flight readers.
        for obsolete_segment in self._written_here.keys() - segments:
            self._written_here.pop(obsolete_segment).discard()
        if not segments or batch_id > segments[-1].last:
            segments.append(self._write(changes, _Segment(batch_id, batch_id, 0)))
        while (
            len(
                level_segments := [
                    segment
                    for segment in segments
                    if segment.level == segments[-1].level
                ]
            )
            >= self._pieces_per_fold
        ):
            compacted_segment = _Segment(
                level_segments[0].first, batch_id, level_segments[0].level + 1
            )
            segments[-len(level_segments) :] = [
                self._write(self._rows(level_segments), compacted_segment)
            ]

    def _pieces(self) -> list[_Segment]:
        """Return the segments not superseded by compaction, oldest first."""
        all_segments = (
            _Segment(*map(int, name.split("-"))) for name in self._root.names()
        )
        active_segments = []
        for segment in sorted(
            all_segments, key=lambda segment: (segment.first, -segment.level)
        ):
            if not active_segments or segment.first > active_segments[-1].last:
                active_segments.append(segment)
        return active_segments

    def _rows(self, segments: Sequence[_Segment]) -> DataFrame:
        return read_table(
            self._spark,
            self._totals.schema,
            *(self._root / str(segment) for segment in segments),
        )

    def _write(self, df: DataFrame, segment: _Segment) -> _Segment:
        with self._root.draft() as temp_dir:
            self._totals.merged(df).write.parquet(str(temp_dir))
            self._written_here[segment] = temp_dir.move_to(self._root / str(segment))
        return segment
