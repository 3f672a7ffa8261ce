"""Helpers for building test tables and comparing results. All users, addresses and payloads are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from math import isclose
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from clicksieve.sources.topics import TOPIC_TABLES
from clicksieve.storage import StoragePath

# 2025-03-13 00:00 UTC
MIDNIGHT_EPOCH_SECONDS = 1741824000

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_REAL = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_MESSAGE_SCHEMA = {
    "partition_no": _LONG,
    "log_offset": _LONG,
    "received_at": _INSTANT,
    "payload": pa.binary(),
}
TABLE_SCHEMAS = {
    "ad_events": {
        "uid": _TEXT,
        "event_type": _TEXT,
        "event_second": _INT,
        "ip": _TEXT,
        "impression_id": _TEXT,
        "received_at": _INSTANT,
    },
    "click_messages": _MESSAGE_SCHEMA,
    "display_messages": _MESSAGE_SCHEMA,
    "offset_commits": {
        "group_id": _TEXT,
        "topic": _TEXT,
        "partition_no": _LONG,
        "next_offset": _LONG,
        "committed_at": _INSTANT,
    },
    "uid_reviews": {"uid": _TEXT, "is_bot": pa.bool_(), "held_out": pa.bool_()},
    "detector_settings": {
        "setting_id": _LONG,
        "setting_name": _TEXT,
        "window_seconds": _INT,
        "slide_seconds": _INT,
        "ctr_above": _REAL,
        "gap_below": _REAL,
        "delay_below": _REAL,
    },
    "events": {"user_id": _LONG, "event_type": _TEXT, "ts": pa.timestamp("us")},
}


def instant(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


class Event(NamedTuple):
    uid: str | None
    event_type: str | None
    event_second: int | None
    ip: str | None = "192.0.2.1"
    impression_id: str | None = "ad"
    received_at: datetime = instant(MIDNIGHT_EPOCH_SECONDS)

    @property
    def payload(self) -> bytes:
        fields = {
            "eventType": self.event_type,
            "uid": self.uid,
            "timestamp": self.event_second,
        }
        return json.dumps(
            fields | {"ip": self.ip, "impressionId": self.impression_id}
        ).encode()


def make_user_events(
    uid: str,
    clicks: Iterable[int] = (),
    displays: Iterable[int] = (),
    at: int = MIDNIGHT_EPOCH_SECONDS,
    **fields,
) -> list[Event]:
    """Build one user's click and display events, given as offsets in seconds from ``at``."""
    event_offsets = [("click", offset) for offset in clicks] + [
        ("display", offset) for offset in displays
    ]
    return [
        Event(uid, event_type, at + offset, **fields)
        for event_type, offset in event_offsets
    ]


def create_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows],
        pa.schema(TABLE_SCHEMAS[name]),
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], table: str = "ad_events"
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_tables(data_dir: Path, **rows: Iterable[tuple]) -> str:
    """Write every table as Parquet and return the directory path. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class MessageSource:
    """File-based test source that appends one Parquet file to a message table per delivery."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._offsets, self._files = count(), count()
        for table in TOPIC_TABLES.values():
            (data_dir / f"{table}.parquet").mkdir(parents=True)

    def deliver(
        self, messages: Iterable[Event | bytes | None], topic: str = "displays"
    ) -> list[tuple]:
        """Append events or raw payloads at new offsets, and return the rows so that they can be redelivered."""
        rows = [
            (
                0,
                next(self._offsets),
                *(
                    (message.received_at, message.payload)
                    if isinstance(message, Event)
                    else (instant(0), message)
                ),
            )
            for message in messages
        ]
        self.redeliver(rows, topic)
        return rows

    def redeliver(self, rows: Iterable[tuple], topic: str = "displays") -> None:
        table = TOPIC_TABLES[topic]
        file_index = next(self._files)
        file_path = f"{self.path}/{table}.parquet/{file_index}.parquet"
        pq.write_table(create_arrow_table(table, rows), file_path)
        # The streaming file source orders files by modification time, so each mtime must be unique.
        os.utime(file_path, (MIDNIGHT_EPOCH_SECONDS + file_index,) * 2)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, converting timestamp columns to naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = (
            (
                column.cast("timestamp[us]")
                if pa.types.is_timestamp(column.type)
                else column
            )
            for column in result.columns
        )
        result = zip(*(column.to_pylist() for column in columns))
    return sorted(
        map(tuple, result), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in table.schema
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected


def read_published_files(root: str | Path) -> dict[str, list[str]]:
    """Read the lines of each published file without Spark, keyed by relative path."""
    files = sorted(Path(root).glob("[!_]*/*/*.txt"))
    return {
        str(file.relative_to(root)): file.read_bytes().decode().split("\n")[:-1]
        for file in files
    }


def read_sorted_lines(root: str | Path) -> list[str]:
    return sorted(
        line for lines in read_published_files(root).values() for line in lines
    )


def get_file_mtimes(root: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each data file under ``root``."""
    return {file: file.stat().st_mtime_ns for file in Path(root).rglob("part-*")}


@contextmanager
def failing_rename(target_holds: str, after: int = 0) -> Iterator[None]:
    """Fail renames to paths containing ``target_holds`` once ``after`` of them have succeeded."""
    original_move_to = StoragePath.move_to
    attempts = count()

    def move_or_fail(path: StoragePath, target: StoragePath) -> StoragePath:
        if target_holds in str(target) and next(attempts) >= after:
            raise OSError("storage is unavailable")
        return original_move_to(path, target)

    with patch.object(StoragePath, "move_to", move_or_fail):
        yield
