"""Brute-force reference implementations of the measures over event lists, plus a random event generator."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import pairwise
from random import Random
from statistics import fmean, pvariance

from clicksieve import Settings, Windows
from tests.support import MIDNIGHT_EPOCH_SECONDS, Event, instant

# Synthetic uids that exercise edge cases in keys, JSON encoding and line-delimited text.
EDGE_CASE_UIDS = [
    "",
    "a",
    "A",
    "a ",
    "(x,1.0)",
    'quote"back\\slash',
    "two\nlines",
    "访客😀",
    "￮",
    "u" * 1500,
]
EVENT_TYPES = ["click"] * 7 + ["display"] * 8 + ["Click", "click ", "view", ""]


def event_second(event: Event) -> int:
    return event.event_second


def group_by_window(
    events: Iterable[Event],
    windows: Windows = Windows(),
    clock: Callable[[Event], int] = event_second,
) -> dict[tuple, tuple[list[int], list[int]]]:
    """Return the sorted click and display timestamps, in epoch seconds, for each uid and window."""
    groups = defaultdict(lambda: ([], []))
    for event in sorted(events, key=event_second):
        timestamp = clock(event)
        for start in range(
            timestamp - timestamp % windows.slide,
            timestamp - windows.size,
            -windows.slide,
        ):
            groups[event.uid, start, start + windows.size][
                event.event_type != "click"
            ].append(event.event_second)
    return groups


def gaps(clicks: list[int]) -> list[int]:
    return [later - earlier for earlier, later in pairwise(clicks + clicks[-1:])]


def timed_clicks(clicks: list[int], displays: list[int]) -> list[tuple[int, int]]:
    """Return a (click, matched display) timestamp pair for each click whose delay is defined."""
    eligible_clicks = [
        click for click in clicks if len(displays) >= 2 and click <= displays[-1]
    ]
    return [
        (
            click,
            max(
                (display for display in displays if display < click),
                default=displays[0],
            ),
        )
        for click in eligible_clicks
    ]


def measures(clicks: list[int], displays: list[int]) -> tuple:
    """Return the click-through rate, mean click gap, gap variance and mean click delay."""
    delays = [click - display for click, display in timed_clicks(clicks, displays)]
    variance = float(pvariance(gaps(clicks))) if len(clicks) >= 2 else -1.0
    return (
        len(clicks) / len(displays) if displays else None,
        fmean(gaps(clicks)) if clicks else None,
        variance if clicks else None,
        fmean(delays) if delays else None,
    )


def expected_measure_rows(
    events: Iterable[Event], windows: Windows = Windows()
) -> list[tuple]:
    return [
        (*key, *map(len, timestamps), *measures(*timestamps))
        for key, timestamps in group_by_window(events, windows).items()
    ]


def expected_anomaly_rows(
    events: Iterable[Event],
    settings: Settings = Settings(),
    clock: Callable[[Event], int] = event_second,
) -> list[tuple]:
    thresholds = settings.thresholds
    rules = {
        "ctr": lambda value: value > thresholds.ctr_above,
        "avg_time_diff": lambda value: 0 < value < thresholds.gap_below,
        "var_time_diff": lambda value: 0 <= value < thresholds.variance_below,
        "click_delay": lambda value: value < thresholds.delay_below,
    }
    return [
        (*key, kind, value)
        for key, timestamps in group_by_window(events, settings.windows, clock).items()
        for (kind, is_anomalous), value in zip(rules.items(), measures(*timestamps))
        if kind in settings.kinds and value is not None and is_anomalous(value)
    ]


def generate_random_events(seed: int, bursts: int = 120) -> list[Event]:
    """Generate out-of-order event bursts of varying density near midnight, the Unix epoch and the minimum timestamp."""
    rng, events = Random(seed), []
    for _ in range(bursts):
        uid = rng.choice(EDGE_CASE_UIDS + [f"user-{i}" for i in range(20)])
        centre = rng.choice(
            [MIDNIGHT_EPOCH_SECONDS] * 4
            + [MIDNIGHT_EPOCH_SECONDS - 86400, 0, -(2**31) + 4000]
        ) + 100 * rng.randint(-20, 20)
        max_jitter = rng.choice([1, 3, 10, 300, 2000])
        for _ in range(rng.randint(1, 14)):
            event_time = centre + rng.randint(-max_jitter, max_jitter)
            arrival_time = (
                event_time
                if abs(event_time - MIDNIGHT_EPOCH_SECONDS) <= 4000
                else MIDNIGHT_EPOCH_SECONDS + rng.randint(-4000, 4000)
            )
            events.append(
                Event(
                    uid,
                    rng.choice(EVENT_TYPES),
                    event_time,
                    rng.choice(
                        [None, "", "unknown", "2001:db8::1"]
                        + [f"192.0.2.{rng.randrange(250)}"] * 30
                    ),
                    rng.choice([None, "", "ad-1", "ad-1", "ad-2", f"ad-{event_time}"]),
                    instant(
                        arrival_time + rng.choice([0, 0, 0, 0.25, 2, -20, 400, 2500])
                    ),
                )
            )
    return events + rng.sample(events, len(events) // 10)
