"""Tests for the error bounds of sketch-based reports, using enough data to make the sketches approximate."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest

from clicksieve.operators import traffic
from tests import brute_force
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    Event,
    create_dataframe,
    instant,
    to_sorted_rows,
)


@pytest.fixture(scope="module")
def events() -> list[Event]:
    rng = Random(1)
    background_events = [
        Event(
            f"user-{rng.randrange(9000)}",
            rng.choice(brute_force.EVENT_TYPES),
            MIDNIGHT_EPOCH_SECONDS + rng.randrange(900),
            f"ip-{i}",
        )
        for i in range(40000)
    ]
    return [
        *background_events,
        *brute_force.generate_random_events(seed=1),
        Event("", None, 10**6, None),
        Event("", "click", 10**7, ""),
    ]


def test_percentiles_are_observed_values_within_rank_error(spark, events):
    measure_rows = brute_force.expected_measure_rows(events)
    values = {
        "ctr": sorted(row[5] for row in measure_rows if row[5] is not None),
        "avg_time_diff": sorted(row[6] for row in measure_rows if row[6]),
        "click_delay": sorted(row[8] for row in measure_rows if row[8] is not None),
    }
    actual = to_sorted_rows(
        traffic.measure_percentiles(create_dataframe(spark, events))
    )
    assert [row[:2] for row in actual] == [
        (kind, pct) for kind in sorted(values) for pct in traffic.PERCENTILES
    ]
    for kind, pct, n, value in actual:
        min_rank = bisect_left(values[kind], value) + 1
        max_rank = bisect_right(values[kind], value)
        assert n == len(values[kind]) and min_rank <= max_rank
        assert min_rank - (n / 1000 + 1) <= n * pct / 100 <= max_rank + (n / 1000 + 1)


def test_percentiles_omit_measures_without_values(spark):
    percentiles_df = traffic.measure_percentiles(
        create_dataframe(spark, [Event("a", "display", 0)])
    )
    assert {row.kind for row in percentiles_df.collect()} == {"ctr"}


def test_audience_estimates_are_within_five_percent(spark, events):
    events_by_window = defaultdict(list)
    for event in events:
        for start in range(
            event.event_second // 300 * 300, event.event_second - 1800, -300
        ):
            events_by_window[start].append(event)
    actual = to_sorted_rows(traffic.estimate_audience(create_dataframe(spark, events)))
    assert [row[:3] for row in actual] == [
        (start, start + 1800, len(events_by_window[start]))
        for start in sorted(events_by_window)
    ]
    for start, _, _, *estimates in actual:
        uids = {event.uid for event in events_by_window[start]}
        clickers = {
            event.uid
            for event in events_by_window[start]
            if event.event_type == "click"
        }
        ips = {event.ip for event in events_by_window[start]} - {None}
        for estimate, exact in zip(estimates, map(len, (uids, clickers, ips))):
            assert abs(estimate - exact) <= 0.05 * exact


def test_finds_heavy_clickers_when_cardinality_exceeds_sketch_capacity(spark):
    clicks = [
        Event(f"light-{i}", "click", MIDNIGHT_EPOCH_SECONDS) for i in range(100000)
    ]
    clicks += [
        Event(f"heavy-{count}", "click", MIDNIGHT_EPOCH_SECONDS)
        for count in (*range(100, 400, 7), 50000)
        for _ in range(count)
    ]
    clicks += [Event("", "click", MIDNIGHT_EPOCH_SECONDS - 1)]
    Random(1).shuffle(clicks)
    exact_counts = Counter(
        (instant(click.event_second).date(), click.uid) for click in clicks
    )
    daily_totals = Counter(day for day, _ in exact_counts.elements())

    actual = to_sorted_rows(
        traffic.find_heavy_clickers(
            create_dataframe(
                spark, clicks + [Event("viewer", "Click", MIDNIGHT_EPOCH_SECONDS)] * 999
            )
        )
    )
    assert {row[:2] for row in actual} >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * daily_totals[key[0]]
    }
    for day, uid, estimate, day_clicks in actual:
        assert day_clicks == daily_totals[day]
        assert (
            exact_counts[day, uid]
            >= 0.001 * day_clicks
            >= abs(estimate - exact_counts[day, uid])
        )
