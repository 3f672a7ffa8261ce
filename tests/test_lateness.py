"""Tests comparing the replayed watermark with brute force for non-default windows and bursts of arrivals."""

from __future__ import annotations

from itertools import groupby
from operator import attrgetter
from random import Random

from clicksieve import Settings, Windows
from clicksieve.operators.arrivals import with_prior_max_event_time
from clicksieve.operators.lateness import late_events
from tests import brute_force
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    Event,
    assert_same_rows,
    create_dataframe,
    instant,
)


def newest_before(events: list[Event]) -> list[tuple[Event, int | None]]:
    pairs, max_event_time = [], None
    for _, group in groupby(
        sorted(events, key=attrgetter("received_at")), attrgetter("received_at")
    ):
        arrival_batch = list(group)
        pairs += [(event, max_event_time) for event in arrival_batch]
        max_event_time = max(
            second
            for second in [
                max_event_time,
                *map(brute_force.event_second, arrival_batch),
            ]
            if second is not None
        )
    return pairs


def test_prior_max_event_time_for_burst_of_arrivals(spark):
    rng = Random(1)
    arrival_times = [
        instant(MIDNIGHT_EPOCH_SECONDS - 4 + i // 3 * 0.003) for i in range(20000)
    ]
    events = [
        Event(str(i), "click", i + rng.randint(-9, 9), received_at=arrival_time)
        for i, arrival_time in enumerate(arrival_times)
    ]
    actual_df = with_prior_max_event_time(create_dataframe(spark, events)).select(
        "uid", "newest_before"
    )
    assert_same_rows(
        actual_df,
        [
            (event.uid, max_event_time)
            for event, max_event_time in newest_before(events)
        ],
    )


def test_lost_windows_when_slide_does_not_divide_window_size(spark):
    events = brute_force.generate_random_events(seed=2)
    settings = Settings(Windows(1000, 300), lateness=60)
    expected = [
        (
            event.uid,
            max_event_time - 60,
            sum(
                end <= max_event_time - 60
                for _, _, end in brute_force.group_by_window([event], settings.windows)
            ),
        )
        for event, max_event_time in newest_before(events)
        if max_event_time is not None and event.event_second < max_event_time - 60
    ]
    assert_same_rows(
        late_events(create_dataframe(spark, events), settings).select(
            "uid", "watermark", "windows_lost"
        ),
        expected,
    )
