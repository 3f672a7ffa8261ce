"""Tests that compare jobs with hand-calculated results, to catch bugs shared by a job and its SQL definition.

Times are in seconds relative to midnight. Events in the first five minutes of the day fall into the six sliding
windows that start from -1500 to 0.
"""

from __future__ import annotations

from datetime import date

import pytest

from clicksieve.plans import (
    archive,
    detection,
    lateness,
    measures,
    messages,
    reports,
    tuning,
)
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    Event,
    assert_same_rows,
    instant,
    make_user_events,
    write_tables,
)

TODAY = date(2025, 3, 13)


def windows(first: int = -1500, last: int = 0) -> list[tuple[int, int]]:
    return [
        (MIDNIGHT_EPOCH_SECONDS + start, MIDNIGHT_EPOCH_SECONDS + start + 1800)
        for start in range(first, last + 1, 300)
    ]


def make_events_received_at(
    arrival_second: float, uid: str, **event_kwargs
) -> list[Event]:
    return make_user_events(
        uid,
        **event_kwargs,
        received_at=instant(MIDNIGHT_EPOCH_SECONDS + arrival_second),
    )


def make_message(
    offset: int, event_type: str | None, uid: str = "a", partition: int = 0
) -> tuple:
    """Build a message row. The payload is invalid if `event_type` is None."""
    return (
        partition,
        offset,
        instant(MIDNIGHT_EPOCH_SECONDS),
        Event(uid, event_type, MIDNIGHT_EPOCH_SECONDS).payload,
    )


# "bot" has a CTR of 1, a mean click gap of 0.5 and a mean click delay of 1.5. "keen" has a CTR of 0.5.
# "calm" has a CTR of 0.25 and a click delay of 10. "idle" never clicks.
USER_TABLES = {
    "ad_events": make_user_events("bot", [1, 2], [0, 3])
    + make_user_events("keen", [50], [0, 20])
    + make_user_events("calm", [10], [0, 20, 30, 40])
    + make_user_events("idle", displays=[5]),
    "uid_reviews": [
        ("bot", True, False),
        ("keen", False, False),
        ("calm", True, False),
        ("idle", False, True),
    ],
    "detector_settings": [
        (1, "short", 600, 300, 0.2, None, 11.0),
        (2, "lax", 60, 60, 1.0, 0.6, None),
    ],
}

# The clock of "fast" is 605 seconds ahead, which advances the watermark past the windows ending at 300 and 600.
# Later arrivals are dropped from these two windows. "stale" is dropped from all six of its windows, and would be
# even without the clock skew.
ARRIVAL_TABLES = {
    "ad_events": make_events_received_at(0, "hidden", displays=[0])
    + make_events_received_at(0, "framed", clicks=[0], displays=[0])
    + make_events_received_at(1, "fast", displays=[606])
    + make_events_received_at(61, "hidden", clicks=[61])
    + make_events_received_at(62, "framed", displays=[62] * 3)
    + make_events_received_at(63, "stale", displays=[-7200])
}

MESSAGE_TABLES = {
    "click_messages": [
        make_message(3, "click"),
        make_message(3, "click"),
        make_message(4, None),
        make_message(70, "Click", "b"),
    ],
    "display_messages": [
        make_message(0, "click", partition=1),
        make_message(1, "click", "b", partition=1),
    ],
    "offset_commits": [
        ("test", "clicks", 0, 71, instant(1)),
        ("test", "clicks", 0, 4, instant(2)),
    ],
}

CASES = {
    reports.anomaly_episodes: (
        {"ad_events": make_user_events("a", [0, 900, 4200], [0, 4200])},
        [
            (
                "a",
                "ctr",
                MIDNIGHT_EPOCH_SECONDS - 1500,
                MIDNIGHT_EPOCH_SECONDS + 1800,
                6,
                2.0,
            ),
            (
                "a",
                "ctr",
                MIDNIGHT_EPOCH_SECONDS + 2700,
                MIDNIGHT_EPOCH_SECONDS + 6000,
                6,
                1.0,
            ),
        ],
    ),
    reports.anomaly_kind_overlap: (
        USER_TABLES,
        [
            (True, True, True, 6, 1),
            (True, False, False, 6, 1),
            (False, False, False, 12, 2),
        ],
    ),
    reports.daily_top_suspects: (
        USER_TABLES,
        [(TODAY, 1, "bot", 18, 3), (TODAY, 2, "keen", 6, 1)],
    ),
    reports.hourly_ctr_baseline: (
        USER_TABLES,
        [(MIDNIGHT_EPOCH_SECONDS, 4, 9, 4, 4 / 9, 1.75 / 4, 0.375)],
    ),
    tuning.ctr_threshold_curve: (
        USER_TABLES,
        [(percent, 18, 3, 0.75) for percent in range(5, 25, 5)]
        + [(percent, 12, 2, 0.5) for percent in range(25, 50, 5)]
        + [(percent, 6, 1, 0.25) for percent in range(50, 100, 5)]
        + [(100, 0, 0, 0.0)],
    ),
    tuning.rule_evaluation: (
        USER_TABLES,
        [(kind, 1, 1, 1, 1, 0.5, 0.5) for kind in ("ctr", "any")]
        + [(kind, 1, 1, 0, 2, 0.5, 1.0) for kind in ("avg_time_diff", "click_delay")],
    ),
    tuning.fit_thresholds: (
        USER_TABLES,
        [("ctr", 0.25, 4 / 5, 3), ("avg_time_diff", 0.5, 2 / 3, 1)],
    ),
    tuning.settings_sweep: (
        USER_TABLES,
        [
            (1, "ctr", 6, 3),
            (1, "click_delay", 4, 2),
            (2, "ctr", 0, 0),
            (2, "avg_time_diff", 1, 1),
        ],
    ),
    detection.ip_anomalies: (
        {
            "ad_events": make_user_events("a", [9])
            + make_user_events(None, [], [0])
            + make_user_events("b", [], [1])
            + make_user_events("c", [0], ip="::1")
        },
        [("192.0.2.1", *window, "ctr", 0.5, 2) for window in windows()],
    ),
    detection.deduplicated_anomalies: (
        {
            "ad_events": make_user_events("retry", [9] * 5, range(4))
            + make_user_events("a", [9], [0, 0])
            + make_user_events("a", [9], ip=None) * 2
        },
        [("a", *window, "ctr", 2.0) for window in windows()],
    ),
    detection.impression_delay_anomalies: (
        {
            "ad_events": make_user_events("a", [0, 2], [-9, -1, 2])
            + make_user_events("a", [1], impression_id="unseen")
            + make_user_events("b", [2], [0])
        },
        [("a", *window, 2, 0.5) for window in windows()],
    ),
    detection.clicks_without_display: (
        {
            "ad_events": make_user_events("a", [0, 5], [5])
            + make_user_events("a", [1], impression_id=None)
            + make_user_events("b", [9, 9])
            + make_user_events("c", [1], [0])
        },
        [("a", 3, 1, 0, 1), ("b", 2, 0, 2, 0)],
    ),
    measures.window_event_timelines: (
        {
            "ad_events": make_user_events("a", [7, 7, 2], [7])
            + make_user_events("b", [0], range(4))
        },
        [
            (
                "a",
                *window,
                [MIDNIGHT_EPOCH_SECONDS + 2, MIDNIGHT_EPOCH_SECONDS + 7],
                [1, 2],
                [0, 1],
            )
            for window in windows()
        ],
    ),
    measures.site_event_measures: (
        {
            "events": [
                (
                    1,
                    event_type,
                    instant(MIDNIGHT_EPOCH_SECONDS + second).replace(tzinfo=None),
                )
                for event_type, second in [
                    ("view", 0.9),
                    ("click", 4.9),
                    ("click", 10),
                    (None, 20),
                ]
            ]
        },
        [
            (1, start, start + 86400, 2, 2, 1.0, 3.0, 9.0, 7.0)
            for start in range(
                MIDNIGHT_EPOCH_SECONDS - 72000, MIDNIGHT_EPOCH_SECONDS + 1, 14400
            )
        ],
    ),
    messages.topic_type_mix: (
        MESSAGE_TABLES,
        [
            ("clicks", "click", 2, 1, "click", False),
            ("clicks", "Click", 1, 1, "display", True),
            ("displays", "click", 2, 2, "click", True),
        ],
    ),
    messages.topic_offset_audit: (
        MESSAGE_TABLES,
        [("clicks", 0, 3, 70, 3, 1, 65, 4, 2), ("displays", 1, 0, 1, 2, 0, 0, None, 2)],
    ),
    messages.strict_decode_gate: (
        MESSAGE_TABLES,
        [("clicks", 0, 4, 1, 2, 1), ("displays", 1, None, 2, 0, 0)],
    ),
    archive.archive_quality_report: (
        {
            "ad_events": [
                *make_user_events("a", [5, 6, 6], [-5, -6]),
                Event(None, "Click", None),
                *make_events_received_at(-0.5, "a", clicks=[5]),
            ]
        },
        [(TODAY, 6, 1, 1, 1, 2, 1), (date(2025, 3, 12), 1, 0, 0, 0, 1, 0)],
    ),
    lateness.watermark_progress: (
        ARRIVAL_TABLES,
        [
            (
                MIDNIGHT_EPOCH_SECONDS,
                4,
                MIDNIGHT_EPOCH_SECONDS + 601,
                -541,
                MIDNIGHT_EPOCH_SECONDS + 600,
            ),
            (
                MIDNIGHT_EPOCH_SECONDS + 60,
                5,
                MIDNIGHT_EPOCH_SECONDS + 601,
                -481,
                MIDNIGHT_EPOCH_SECONDS + 600,
            ),
        ],
    ),
    lateness.watermark_delay_tradeoff: (
        ARRIVAL_TABLES,
        [(0, 9, 5, 1, 14), (5, 9, 5, 1, 14), (30, 9, 5, 1, 10), (300, 9, 5, 1, 10)]
        + [(1800, 9, 1, 1, 6), (7200, 9, 1, 0, 2)],
    ),
    lateness.late_drop_ctr_impact: (
        ARRIVAL_TABLES,
        [("hidden", *window, 0.0, 1.0, "missed") for window in windows(last=-1200)]
        + [("hidden", *window, 1.0, 1.0, "both") for window in windows(first=-900)]
        + [
            ("framed", *window, 1.0, 0.25, "false_alarm")
            for window in windows(last=-1200)
        ],
    ),
    lateness.fast_clock_report: (ARRIVAL_TABLES, [("fast", 1, 605, 4, 8)]),
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_result(spark, tmp_path, job):
    tables, expected = CASES[job]
    assert_same_rows(job(spark, write_tables(tmp_path, **tables)), expected)
