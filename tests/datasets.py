"""Synthetic dataset covering edge cases that are missing from the sample tables."""

from __future__ import annotations

from pathlib import Path
from random import Random

from tests.brute_force import generate_random_events
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    Event,
    instant,
    make_user_events,
    write_tables,
)

# Intentionally corrupt payloads.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"junk",
    b"\xff\xfe",
    b"[1]",
    b'{"uid": "u"',
    b'{"eventType": "click", "uid": 7}',
]

SETTINGS = [
    (1, "usual", 1800, 300, 0.3, 1.5, 2.0),
    (2, "same windows", 1800, 300, -1.0, None, -1e9),
    (3, "uneven", 1000, 700, 0.5, 3.0, 0.0),
    (4, "longer than a day", 200000, 50000, 0.3, 500.0, 50.0),
    (5, "one second", 1, 1, 0.3, 1.5, 2.0),
    (6, "all rules off", 600, 600, None, None, None),
    (7, "draft", 300, 600, 0.3, 1.5, 2.0),
    (8, "draft", 300, -5, 0.3, 1.5, 2.0),
    (9, "draft", None, None, 0.3, 1.5, 2.0),
]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = Random(1)
    invalid_events = [
        Event(None, "click", MIDNIGHT_EPOCH_SECONDS),
        Event("a", "click", None),
        Event("a", None, MIDNIGHT_EPOCH_SECONDS),
    ]
    hot_key_events = make_user_events(
        "flood", clicks=[-1] * 5000 + [0, 1], displays=[-2, -1, 1]
    )
    max_timestamp_events = make_user_events(
        "end",
        [0, -1],
        [0, -1],
        at=2**31 - 1,
        received_at=instant(MIDNIGHT_EPOCH_SECONDS + 1000),
    )
    archived_events = [
        event
        for event in generate_random_events(1)
        if event.received_at <= instant(MIDNIGHT_EPOCH_SECONDS + 1000)
    ]
    archived_events += invalid_events + hot_key_events + max_timestamp_events

    topics = {"click_messages": [], "display_messages": []}
    messages = [
        (event.received_at, event.payload)
        for event in generate_random_events(2) + archived_events[:50] + invalid_events
    ]
    messages += [
        (instant(MIDNIGHT_EPOCH_SECONDS + 1500), payload)
        for payload in MALFORMED_PAYLOADS
    ]
    for offset, message in enumerate(sorted(messages, key=lambda message: message[0])):
        row = (rng.randrange(3), offset - 100, *message)
        topics[rng.choice(list(topics))] += [row] * rng.choice([1] * 9 + [3])

    commits = [
        ("test", "clicks", 0, 500, instant(1)),
        ("test", "clicks", 0, 128, instant(2)),
        ("test", "clicks", 1, -3, instant(1)),
        ("test", "displays", 0, 63, instant(1)),
        ("test", "displays", 0, 191, instant(1)),
        ("test", "displays", 1, 10**12, instant(1)),
        ("test", "displays", 9, 5, instant(1)),
        ("Test", "displays", 2, 300, instant(9)),
    ]
    uids = sorted({event.uid for event in archived_events} - {None}) + ["never seen"]
    reviews = [
        (uid, rng.choice([True, False, False, False, None]), rng.random() < 0.3)
        for uid in uids
    ]
    site_events = [
        (
            rng.choice([1, 2, None]),
            event.event_type,
            instant(event.event_second + 0.75).replace(tzinfo=None),
        )
        for event in generate_random_events(3, bursts=30)
    ]
    return write_tables(
        data_dir,
        ad_events=archived_events,
        offset_commits=commits,
        uid_reviews=reviews,
        detector_settings=SETTINGS,
        events=[*site_events, (1, "click", None)],
        **topics,
    )
