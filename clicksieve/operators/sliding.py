"""Batch sliding-window aggregation that avoids shuffling each row once per window.

Rows are partitioned by key and day-long time block. A block owns the windows that start in it and also receives
the few rows of the next block that those windows overlap. After this single shuffle, sorting, window expansion
and aggregation all run within the partition.

Callers pre-aggregate events to at most a few rows per key and ``second``. Block size is then bounded by block
length alone, so a hot key with a third of all events costs no more than any other busy key.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr

from clicksieve.config import Windows
from clicksieve.functions.times import DAY, ceil_to, floor_to
from clicksieve.operators.frames import estimate_source_bytes
from clicksieve.session import get_shuffle_partitions

# Minimum block length in windows, which limits the fraction of rows duplicated across two blocks.
MIN_WINDOWS_PER_BLOCK = 8

# Target source bytes per task, counting each row once for every window that contains it.
SPREAD_BYTES_PER_TASK = 32 * 2**20

# Cap the task count to avoid overloading the driver. Beyond the cap, tasks get larger and may spill.
MAX_TASKS = 50_000

_WINDOW_STARTS = "explode(sequence(first_start, last_start, slide)) AS window_start"
_WINDOW_END = "window_start + size AS window_end"


def last_closed_start(second: str, windows: Windows) -> str:
    """Return SQL for the start of the latest window that has ended by ``second``."""
    return floor_to(f"{second} - {windows.size}L", windows.slide)


def pane_start(second: str, windows: Windows) -> str:
    """Return SQL for the latest window boundary at or before ``second``. A pane's seconds share the same windows."""
    latest_start = floor_to(second, windows.slide)
    latest_end = f"{last_closed_start(second, windows)} + {windows.size}"
    return (
        f"greatest({latest_start}, {latest_end})"
        if windows.size % windows.slide
        else latest_start
    )


def window_pane_starts(windows: Windows) -> Column:
    """Return an array of the pane start times between ``window_start`` and ``window_end``."""
    offsets = sorted({0, windows.size % windows.slide})
    return concat(
        *(
            expr(f"sequence(window_start + {offset}, window_end - 1, {windows.slide}L)")
            for offset in offsets
        )
    )


def explode_windows(rows: DataFrame, windows: Windows) -> DataFrame:
    """Explode each row into every window containing its ``second``. For inputs too small to partition into blocks."""
    first = ceil_to(f"second - {windows.size - 1}", windows.slide)
    last = floor_to("second", windows.slide)
    exploded = rows.selectExpr(
        "*", f"explode(sequence({first}, {last}, {windows.slide}L)) AS window_start"
    )
    return exploded.selectExpr("*", f"window_start + {windows.size} AS window_end")


class BlockLayout:
    """Block partitioning for the given keys and one or more window specs, identified by ``size`` and ``slide``."""

    def __init__(self, keys: Sequence[str], *window_specs: Windows):
        self._keys = [*keys, "block"]
        self._shapes = window_specs
        self._reach = max(spec.size for spec in window_specs)
        self._length = max(DAY, MIN_WINDOWS_PER_BLOCK * self._reach)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Assign each row to the blocks that need it, and repartition by key and block.

        A task holds all windows of its blocks in memory. Adaptive query execution sizes tasks by shuffle size and
        cannot predict the window fan-out, so for large inputs the task count scales with input size and fan-out.
        """
        first_block = f"floor((second - {self._reach - 1}) / {self._length})"
        last_block = f"floor(second / {self._length})"
        block_rows = rows.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS block"
        )
        windows_per_row = sum(ceil(spec.size / spec.slide) for spec in self._shapes)
        num_tasks = min(
            ceil(estimate_source_bytes(rows) * windows_per_row / SPREAD_BYTES_PER_TASK),
            MAX_TASKS,
        )
        spark = rows.sparkSession
        if num_tasks <= min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        ):
            return block_rows.repartition(*self._keys)
        return block_rows.repartition(num_tasks, *self._keys)

    @property
    def in_time_order(self) -> str:
        """The SQL ``OVER`` clause that partitions by key and block and orders by ``second``."""
        return f"OVER (PARTITION BY {', '.join(self._keys)} ORDER BY second)"

    def spread(self, block_rows: DataFrame) -> DataFrame:
        """Explode each row into every window that contains it, adding ``window_start`` and ``window_end``."""
        return (
            self._with_window_range(block_rows)
            .selectExpr("*", _WINDOW_STARTS)
            .selectExpr("*", _WINDOW_END)
        )

    def aggregate(
        self,
        block_rows: DataFrame,
        per_pane: Sequence[str],
        per_window: Sequence[str] = (),
        split_by: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate rows per pane and then panes per window, so that only the panes are exploded.

        ``per_window`` defaults to ``per_pane``. ``split_by`` adds grouping expressions that separate the rows of
        a pane which the window aggregation must treat differently.
        """
        keys = [*self._keys, "size", "slide"]
        panes = (
            self._with_window_range(block_rows)
            .groupBy(*keys, "first_start", "last_start", *map(expr, split_by))
            .agg(*map(expr, per_pane))
        )
        windows = panes.selectExpr("*", _WINDOW_STARTS).groupBy(*keys, "window_start")
        return windows.agg(*map(expr, per_window or per_pane)).selectExpr(
            "*", _WINDOW_END
        )

    def _with_window_range(self, block_rows: DataFrame) -> DataFrame:
        """Add ``first_start`` and ``last_start``, the range of windows that start in the block and contain the row."""
        specs = [
            (f"{spec.size}L AS size", f"{spec.slide}L AS slide")
            for spec in self._shapes
        ]
        spec_structs = ", ".join(f"struct({size}, {slide})" for size, slide in specs)
        block_start = f"block * {self._length}"
        first_start = ceil_to(f"greatest(second - size + 1, {block_start})", "slide")
        last_start = floor_to(
            f"least(second, {block_start} + {self._length - 1})", "slide"
        )
        return (
            block_rows.selectExpr(
                "*",
                *(specs[0] if len(specs) == 1 else [f"inline(array({spec_structs}))"]),
            )
            .selectExpr(
                "*", f"{first_start} AS first_start", f"{last_start} AS last_start"
            )
            .filter("first_start <= last_start")
        )
