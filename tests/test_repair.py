"""Tests for repairing quarantined messages. All payloads are synthetic and intentionally corrupted."""

from __future__ import annotations

import pytest

from clicksieve.plans.messages import quarantine_messages, repair_quarantined_messages
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    failing_rename,
    get_file_mtimes,
    instant,
    to_sorted_rows,
    write_tables,
)

# Raw JSON timestamp values mapped to their expected epoch seconds.
REPAIRABLE_TIMESTAMPS = {
    '"1741860000"': 1741860000,
    '"000000000000000000000007"': 7,
    r'"4\u0032"': 42,
    "1741860000999": 1741860000,
    '"1000000000000"': 10**9,
    "1741860000.9999999999999999999999999": 1741860000,
    "1.7418600009e12": 1741860000,
    "17418600005E-1": 1741860000,
    "2147483647.5": 2**31 - 1,
    "-0.5": -1,
    "-3.000": -3,
    "-1e-999": -1,
    "0e999": 0,
    '"2025-03-13T08:05:09Z"': MIDNIGHT_EPOCH_SECONDS + 29109,
    '"1969-12-31T23:59:59Z"': -1,
}
UNREPAIRABLE_TIMESTAMPS = [
    *(
        "999999999999",
        "2147483648",
        "-2147483648.5",
        "-1741860000000",
        "1e999",
        "null",
        "true",
        "[5]",
        '{"a": 5}',
    ),
    *('""', '" 5"', '"-5"', '"5.5"', '"1e3"', r'"5\n"', '"٥"', '"_5"'),
    *('"2025-02-29T00:00:00Z"', '"2040-01-01T00:00:00Z"'),
    *(
        '"2025-03-13T24:00:00Z"',
        '"2025-03-13T23:59:60Z"',
        '"2025-03-13 08:05:09Z"',
        '"2025-03-13T08:05:09"',
        "05.5",
    ),
]


def make_message(offset: int, timestamp: str, uid: str = r'"a\"1"') -> tuple:
    payload = f'{{"eventType": "click", "uid": {uid}, "x": {{"timestamp": 1}}, "timestamp": {timestamp}, "ip": "::1"}}'
    return 0, offset, instant(offset), payload.encode()


def test_repairs_only_timestamp_format_errors(spark, tmp_path):
    invalid_messages = [
        make_message(offset, timestamp)
        for offset, timestamp in enumerate(
            [*REPAIRABLE_TIMESTAMPS, *UNREPAIRABLE_TIMESTAMPS]
        )
    ]
    invalid_messages += [make_message(98, '"5"', uid="7"), (0, 99, instant(0), None)]
    data_dir = write_tables(
        tmp_path,
        click_messages=[*invalid_messages, *invalid_messages, make_message(100, "5")],
    )
    actual = [
        row[3:] for row in to_sorted_rows(repair_quarantined_messages(spark, data_dir))
    ]
    expected_repaired = [
        (True, 'a"1', "click", second) for second in REPAIRABLE_TIMESTAMPS.values()
    ]
    assert actual == expected_repaired + [(False, None, None, None)] * (
        len(UNREPAIRABLE_TIMESTAMPS) + 2
    )


def test_stored_quarantine_repair_is_idempotent_after_partial_failure(
    spark, tmp_path, output
):
    messages = [
        make_message(1, "5.5"),
        make_message(2, f"{MIDNIGHT_EPOCH_SECONDS}000"),
        make_message(3, "true"),
    ]
    quarantine_messages(
        spark, write_tables(tmp_path, click_messages=messages), f"{tmp_path}/stored"
    )

    def run_repair():
        repair_quarantined_messages(
            spark, "no tables", output, quarantined=f"{tmp_path}/stored"
        )
        return get_file_mtimes(output)

    with failing_rename("events/event_date", after=1), pytest.raises(OSError):
        run_repair()
    assert run_repair() == run_repair()
    columns = ("log_offset", "event_second", "ip", "unix_seconds(received_at)")
    events_df = spark.read.parquet(f"{output}/events").selectExpr(*columns)
    assert to_sorted_rows(events_df) == [
        (1, 5, "::1", 1),
        (2, MIDNIGHT_EPOCH_SECONDS, "::1", 2),
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/unrepaired").select("payload")
    ) == [messages[2][-1:]]
