"""Tests for the four measures and their anomaly rules, using worked examples and brute-force checks on random traffic."""

from __future__ import annotations

import pytest

from clicksieve import Settings, Thresholds, Windows
from clicksieve.config import ALL_KINDS
from clicksieve.operators.anomalies import detect, flag_anomalous_clicks
from clicksieve.operators.evidence import click_delays, click_gaps
from clicksieve.operators.rollup import compute_measures_from_slots, roll_up
from clicksieve.operators.spacing import fast_clicking, detect_regular_clicks
from clicksieve.operators.summaries import compute_all_measures, build_basic_summaries
from tests import brute_force
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    Event,
    assert_same_rows,
    create_dataframe,
    to_sorted_rows,
    make_user_events,
)

COLUMN_BY_KIND = {kind: kind for kind in ALL_KINDS} | {"click_delay": "avg_click_delay"}

# (kind, click seconds, display seconds, expected value, is_anomaly)
MEASURE_CASES = [
    ("ctr", [1], [], None, False),
    ("ctr", [], [1, 2, 3, 4], 0.0, False),
    ("ctr", [1], [1, 2, 3], 1 / 3, True),
    ("ctr", [1] * 3, [1] * 10, 0.3, False),
    ("ctr", [1] * 5, [1, 2], 2.5, True),
    ("avg_time_diff", [100], [], 0.0, False),
    ("avg_time_diff", [100, 100], [], 0.0, False),
    ("avg_time_diff", [100, 101], [], 0.5, True),
    ("avg_time_diff", [100, 103], [], 1.5, False),
    ("avg_time_diff", [104, 100, 102], [], 4 / 3, True),
    ("var_time_diff", [], [5], None, False),
    ("var_time_diff", [100], [], -1.0, False),
    ("var_time_diff", [100, 100], [], 0.0, True),
    ("var_time_diff", [100, 101], [], 0.25, True),
    ("var_time_diff", [100, 102], [], 1.0, False),
    ("var_time_diff", [100, 110, 120], [], 200 / 9, False),
    ("var_time_diff", [-7, 100, 101, 1800], [], 0.25, True),
    ("click_delay", [3], [], None, False),
    ("click_delay", [10], [5], None, False),
    ("click_delay", [10], [10], None, False),
    ("click_delay", [10], [5, 12], 5.0, False),
    ("click_delay", [10], [5, 10], 5.0, False),
    ("click_delay", [10], [8, 12], 2.0, False),
    ("click_delay", [10], [10, 20], 0.0, True),
    ("click_delay", [10], [10, 10], 0.0, True),
    ("click_delay", [3], [5, 9], -2.0, True),
    ("click_delay", [3], [-1, 5, 9], -2.0, True),
    ("click_delay", [10], [5, 9, 1800], None, False),
    ("click_delay", [6], [5, 5, 9], 1.0, True),
    ("click_delay", [10, 10], [9, 11], 1.0, True),
    ("click_delay", [3, 6, 8, 30], [5, 8], 2 / 3, True),
]

WINDOW_CONFIGS = [
    Windows(),
    Windows(1000, 300),
    Windows(60, 60),
    Windows(7, 3),
    Windows(200000, 70000),
]


@pytest.fixture(scope="module")
def example_results(spark):
    events_df = create_dataframe(
        spark,
        [
            event
            for example in MEASURE_CASES
            for event in make_user_events(str(example), *example[1:3])
        ],
    )
    window_filter = f"window_start = {MIDNIGHT_EPOCH_SECONDS}"
    measures_by_uid = {
        row.uid: row
        for row in compute_all_measures(events_df).filter(window_filter).collect()
    }
    anomaly_keys = {
        (row.uid, row.kind)
        for row in detect(events_df, Settings().with_variance())
        .filter(window_filter)
        .collect()
    }
    return measures_by_uid, anomaly_keys


@pytest.mark.parametrize("example", MEASURE_CASES, ids=str)
def test_measure_value_and_anomaly_flag(example_results, example):
    kind, _, _, expected_value, is_anomaly = example
    measures_by_uid, anomaly_keys = example_results
    assert measures_by_uid[str(example)][COLUMN_BY_KIND[kind]] == expected_value
    assert ((str(example), kind) in anomaly_keys) == is_anomaly


def test_click_event_type_requires_exact_match(spark):
    events = [
        Event("u", event_type, MIDNIGHT_EPOCH_SECONDS)
        for event_type in ("click", "Click", "click ", "view", "", None)
    ]
    assert set(
        to_sorted_rows(
            compute_all_measures(create_dataframe(spark, events)).select(
                "clicks", "displays"
            )
        )
    ) == {(1, 5)}


@pytest.mark.parametrize(
    "second, first_start",
    [
        (MIDNIGHT_EPOCH_SECONDS, MIDNIGHT_EPOCH_SECONDS - 1500),
        (MIDNIGHT_EPOCH_SECONDS - 1, MIDNIGHT_EPOCH_SECONDS - 1800),
        (-1, -1800),
    ],
)
def test_event_is_assigned_to_six_half_open_windows(spark, second, first_start):
    windows_df = build_basic_summaries(
        create_dataframe(spark, [Event("u", "click", second)])
    ).select("window_start", "window_end")
    assert to_sorted_rows(windows_df) == [
        (start, start + 1800) for start in range(first_start, first_start + 1800, 300)
    ]


@pytest.mark.parametrize("windows", WINDOW_CONFIGS, ids=str)
class TestRandomTraffic:
    @pytest.fixture
    def events(self, windows):
        return brute_force.generate_random_events(seed=windows.size)

    def test_measures_match_brute_force(self, spark, events, windows):
        assert_same_rows(
            compute_all_measures(create_dataframe(spark, events), windows),
            brute_force.expected_measure_rows(events, windows),
        )

    def test_per_click_gaps_and_delays_match_brute_force(self, spark, events, windows):
        groups = brute_force.group_by_window(events, windows).items()
        expected_gaps = [
            (*key, *pair)
            for key, (clicks, _) in groups
            for pair in zip(clicks, brute_force.gaps(clicks))
        ]
        expected_delays = [
            (*key, click_time, display_time, click_time - display_time)
            for key, event_times in groups
            for click_time, display_time in brute_force.timed_clicks(*event_times)
        ]
        assert_same_rows(
            click_gaps(create_dataframe(spark, events), windows), expected_gaps
        )
        assert_same_rows(
            click_delays(create_dataframe(spark, events), windows), expected_delays
        )

    def test_flagged_clicks_match_brute_force(self, spark, events, windows):
        settings = Settings(windows)
        anomalous_windows = {
            row[:3] for row in brute_force.expected_anomaly_rows(events, settings)
        }
        expected = [
            (
                click.uid,
                click.event_second,
                sum(
                    uid == click.uid and start <= click.event_second < end
                    for uid, start, end in anomalous_windows
                ),
            )
            for click in events
            if click.event_type == "click"
        ]
        assert_same_rows(
            flag_anomalous_clicks(create_dataframe(spark, events), settings).select(
                "uid", "event_second", "flagged_windows"
            ),
            expected,
        )


@pytest.mark.parametrize(
    "kinds", [*((kind,) for kind in ALL_KINDS), ALL_KINDS], ids="+".join
)
def test_rules_use_configured_thresholds(spark, kinds):
    events = brute_force.generate_random_events(seed=5)
    settings = Settings(thresholds=Thresholds(0.9, 40.0, -3.0, 25.0), kinds=kinds)
    assert_same_rows(
        detect(create_dataframe(spark, events), settings),
        brute_force.expected_anomaly_rows(events, settings),
    )


def test_measures_for_dense_activity_across_midnight(spark):
    events = make_user_events(
        "bot",
        clicks=[s for s in range(-6000, 6000) if s % 7],
        displays=range(-6001, 6000, 14),
    )
    windows = Windows(300, 100)
    assert_same_rows(
        compute_all_measures(create_dataframe(spark, events), windows),
        brute_force.expected_measure_rows(events, windows),
    )


def test_rollup_measures_match_raw_event_measures(spark):
    events = brute_force.generate_random_events(seed=6)
    windows = Windows(1500, 600)
    measures_df = compute_measures_from_slots(
        roll_up(create_dataframe(spark, events)), windows
    )
    assert_same_rows(
        measures_df,
        [row[:-1] for row in brute_force.expected_measure_rows(events, windows)],
    )


def test_rollup_rejects_windows_not_aligned_to_slots(spark):
    with pytest.raises(ValueError, match="slots of 300"):
        compute_measures_from_slots(
            roll_up(create_dataframe(spark, [])), Windows(1000, 300)
        )


def test_spacing_rules_use_gaps_between_consecutive_clicks(spark):
    clicks = {
        "steady": [100, 110, 120],
        "pair": [100, 101],
        "edge": [100, 101, 104],
        "brisk": [0, 2, 4, 6, 8, 9],
    }
    events_df = create_dataframe(
        spark,
        [
            event
            for uid, seconds in clicks.items()
            for event in make_user_events(uid, seconds)
        ],
    )

    def filter_to_midnight_window(df):
        return df.filter(f"window_start = {MIDNIGHT_EPOCH_SECONDS}").drop(
            "window_start", "window_end"
        )

    assert_same_rows(
        filter_to_midnight_window(fast_clicking(events_df)),
        [("pair", 2, 1.0, True), ("brisk", 6, 1.8, False)],
    )
    assert_same_rows(
        filter_to_midnight_window(detect_regular_clicks(events_df)),
        [("steady", 3, 10.0, 0.0), ("brisk", 6, 1.8, 0.16)],
    )
