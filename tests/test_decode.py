"""Tests for strict payload decoding. All payloads are synthetic, and the invalid ones are deliberately malformed."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.errors import PySparkException

from clicksieve.operators.decode import decode, parse
from clicksieve.schemas import EVENT_FIELDS
from tests.support import create_dataframe, instant, to_sorted_rows

BASE_PAYLOAD = b'{"eventType":"click", "uid":"u1", "timestamp":1741824000, "ip":"192.0.2.1", "impressionId": "ad"}'
EVENT = {
    "uid": "u1",
    "event_type": "click",
    "event_second": 1741824000,
    "ip": "192.0.2.1",
    "impression_id": "ad",
}


def replace_in_payload(old: bytes, new: bytes) -> bytes:
    return BASE_PAYLOAD.replace(old, new, 1)


def make_payload_with_timestamp(timestamp: bytes) -> bytes:
    return replace_in_payload(b"1741824000", timestamp)


# Maps each payload to the expected fields that differ from EVENT.
VALID_PAYLOADS = {
    BASE_PAYLOAD: {},
    BASE_PAYLOAD.replace(b" ", b""): {},
    b" \n" + BASE_PAYLOAD.replace(b", ", b" ,\n\t") + b"\r\n": {},
    b'{"impressionId":"ad","ip":"192.0.2.1","timestamp":1741824000,"uid":"u1","eventType":"click"}': {},
    replace_in_payload(
        b"{", b'{"sdk":{"uid":"inner","timestamp":"x","tags":[1,{"a":1,"a":2}]},'
    ): {},
    replace_in_payload(b"{", b'{"seal":{"items":1},"bad":[],"UID":5,'): {},
    replace_in_payload(b'"uid"', b'"\\u0075id"'): {},
    replace_in_payload(b"u1", b'a\\"b\\\\\\n\\u00e9\\ud83d\\ude00'): {
        "uid": 'a"b\\\né😀'
    },
    replace_in_payload(b"u1", " Ü,$1 ".encode()): {"uid": " Ü,$1 "},
    replace_in_payload(b"u1", b""): {"uid": ""},
    replace_in_payload(b"click", b""): {"event_type": ""},
    replace_in_payload(b'"192.0.2.1"', b"null"): {"ip": None},
    replace_in_payload(b'"192.0.2.1"', b"17"): {"ip": None},
    replace_in_payload(b'"192.0.2.1"', b'{"a":1,"a":2}'): {"ip": None},
    replace_in_payload(b'"ad"', b'["ad"]'): {"impression_id": None},
    replace_in_payload(b', "impressionId": "ad"', b""): {"impression_id": None},
    make_payload_with_timestamp(b"0"): {"event_second": 0},
    make_payload_with_timestamp(b"-0"): {"event_second": 0},
    make_payload_with_timestamp(b"2147483647"): {"event_second": 2**31 - 1},
    make_payload_with_timestamp(b"-2147483648"): {"event_second": -(2**31)},
}

INVALID_PAYLOADS = {
    "empty": [None, b""],
    "not_json_object": [
        b" ",
        b"null",
        b'""',
        b"17",
        b"plain text",
        BASE_PAYLOAD[:-1],
        BASE_PAYLOAD + b" x",
        BASE_PAYLOAD + BASE_PAYLOAD,
        BASE_PAYLOAD + b"," + BASE_PAYLOAD,
        BASE_PAYLOAD + b',{"seal":"0"}]}',
        b"[" + BASE_PAYLOAD + b"]",
        b"\xef\xbb\xbf" + BASE_PAYLOAD,
        BASE_PAYLOAD.replace(b'"', b"'"),
        BASE_PAYLOAD.decode().encode("utf-16"),
        replace_in_payload(b"}", b",}"),
        replace_in_payload(b"u1", b"\xff"),
        replace_in_payload(b"u1", b"a\tb"),
        replace_in_payload(b"u1", b"\\x"),
        make_payload_with_timestamp(b"017"),
        make_payload_with_timestamp(b"NaN"),
    ],
    "bad_event_type": [
        b"{}",
        replace_in_payload(b"eventType", b"eventtype"),
        replace_in_payload(b'"click"', b"null"),
        replace_in_payload(b'"click"', b"true"),
    ],
    "bad_uid": [
        replace_in_payload(b'"u1"', b"12"),
        replace_in_payload(b'"u1"', b"null"),
        replace_in_payload(b'"uid":"u1"', b'"sdk":{"uid":"u1"}'),
    ],
    "bad_timestamp": [
        make_payload_with_timestamp(text)
        for text in (
            b"null",
            b'"17"',
            b"17.0",
            b"17.5",
            b"1e3",
            b"2147483648",
            b"-2147483649",
            b"9" * 50,
        )
    ],
}


def parse_payloads(spark, payloads) -> dict[bytes | None, str | dict]:
    """Map each payload to its rejection reason, or to its parsed event if it is valid."""
    messages_df = create_dataframe(
        spark, [(0, 0, instant(0), payload) for payload in payloads], "click_messages"
    )
    rows = (
        parse(messages_df)
        .select("payload", "reason", *EVENT_FIELDS)
        .toArrow()
        .to_pylist()
    )
    return {row.pop("payload"): row.pop("reason") or row for row in rows}


def parse_in_python(payload: bytes) -> str | dict:
    try:
        record = json.loads(payload.decode())
    except ValueError:
        return "not_json_object"
    if not isinstance(record, dict):
        return "not_json_object"
    string_fields = {
        name: value for name, value in record.items() if isinstance(value, str)
    }
    timestamp = record.get("timestamp")
    error_conditions = {
        "bad_event_type": "eventType" not in string_fields,
        "bad_uid": "uid" not in string_fields,
        "bad_timestamp": type(timestamp) is not int
        or not -(2**31) <= timestamp < 2**31,
    }
    values = (
        string_fields.get("uid"),
        string_fields.get("eventType"),
        timestamp,
        string_fields.get("ip"),
        string_fields.get("impressionId"),
    )
    return next(
        (reason for reason, failed in error_conditions.items() if failed),
        dict(zip(EVENT_FIELDS, values)),
    )


@pytest.fixture(scope="module")
def parsed(spark):
    return parse_payloads(
        spark,
        [
            *VALID_PAYLOADS,
            *(
                payload
                for payloads in INVALID_PAYLOADS.values()
                for payload in payloads
            ),
        ],
    )


@pytest.mark.parametrize("payload", VALID_PAYLOADS)
def test_valid_payload(parsed, payload):
    assert parsed[payload] == EVENT | VALID_PAYLOADS[payload]


@pytest.mark.parametrize(
    "reason, payload",
    [
        (reason, payload)
        for reason in INVALID_PAYLOADS
        for payload in INVALID_PAYLOADS[reason]
    ],
)
def test_invalid_payload(parsed, reason, payload):
    assert parsed[payload] == reason


def test_fuzzed_payloads_match_python_json_parser(spark):
    rng, payloads = Random(1), set()
    fragments = [bytes([byte]) for byte in b'{}[]",:\\ \n\x00\x7f\xc3-+.0eE/'] + [
        b"",
        b"",
        b"null",
        b'"x":1,',
        "é".encode(),
    ]
    while len(payloads) < 20000:
        payload = BASE_PAYLOAD
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(payload))
            payload = (
                payload[:position]
                + rng.choice(fragments)
                + payload[position + rng.randint(0, 2) :]
            )
        payloads.add(payload)
    actual = parse_payloads(spark, payloads)
    assert [
        payload for payload in payloads if actual[payload] != parse_in_python(payload)
    ] == []


def test_strict_mode_error_identifies_invalid_message(spark):
    rows = [(3, 40, instant(0), BASE_PAYLOAD), (3, 41, instant(0), b"junk")]
    messages_df = create_dataframe(spark, rows, "click_messages").selectExpr(
        "'clicks' AS topic", "*"
    )
    assert to_sorted_rows(decode(messages_df).select("log_offset")) == [(40,)]
    assert to_sorted_rows(
        decode(messages_df.filter("log_offset = 40"), strict=True).select("log_offset")
    ) == [(40,)]
    with pytest.raises(
        PySparkException, match="topic clicks, partition 3, offset 41: not_json_object"
    ):
        decode(messages_df, strict=True).count()
