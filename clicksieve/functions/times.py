"""Arithmetic on epoch seconds. Results are in UTC regardless of the session time zone, and are valid before 1970.

Arguments and results are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, TimestampNTZType

MINUTE = 60
HOUR = 3600
DAY = 86400

EARLIEST_SECOND = -(2**31)

RECEIVED_SECOND = "unix_seconds(received_at)"


def floor_to(epoch_seconds: str, step: int | str) -> str:
    """Round ``epoch_seconds`` down to a multiple of ``step``."""
    return f"(bigint({epoch_seconds}) - pmod({epoch_seconds}, {step}))"


def ceil_to(epoch_seconds: str, step: int | str) -> str:
    """Round ``epoch_seconds`` up to a multiple of ``step``."""
    return f"(({epoch_seconds}) + pmod(-bigint({epoch_seconds}), {step}))"


def utc_date(epoch_seconds: str) -> str:
    return f"date_from_unix_date(int(floor(({epoch_seconds}) / {DAY})))"


def hour_bucket(epoch_seconds: str) -> str:
    """Format ``epoch_seconds`` as the hourly output directory name, ``yyyy-MM-dd--HH``."""
    return f"concat(string({utc_date(epoch_seconds)}), '--', lpad(string(pmod({epoch_seconds}, {DAY}) div {HOUR}), 2, '0'))"


def epoch_second(timestamp: str, data_type: DataType) -> str:
    """Convert a timestamp to epoch seconds, rounding down. Timestamps without a time zone are treated as UTC."""
    if isinstance(data_type, TimestampNTZType):
        return (
            f"(unix_date(date({timestamp})) * {DAY}L"
            f" + hour({timestamp}) * {HOUR} + minute({timestamp}) * {MINUTE} + second({timestamp}))"
        )
    return f"unix_seconds({timestamp})"
