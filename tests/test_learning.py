"""Tests for the machine learning jobs: held-out accuracy and model invariants."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from math import isfinite, log
from random import Random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from clicksieve.learning.clusters import assign_clusters
from clicksieve.learning.features import BEHAVIOUR_FEATURES, behaviour_features
from clicksieve.learning.thresholds import trim_click_rates
from clicksieve.plans import models
from tests import brute_force
from tests.support import (
    Event,
    assert_same_rows,
    create_dataframe,
    to_sorted_rows,
    run_sql,
    make_user_events,
    write_tables,
)


def compute_roc_auc(scores: dict[str, float], labels: list[tuple[str, bool]]) -> float:
    """Return ROC AUC: the fraction of (bot, human) pairs in which the bot scores higher, counting ties as half."""
    bot_scores, human_scores = (
        np.array(
            [scores[uid] for uid, is_bot in labels if is_bot == label and uid in scores]
        )
        for label in (True, False)
    )
    return float(np.mean(np.sign(bot_scores[:, None] - human_scores[None, :]) + 1) / 2)


def make_sample_events() -> list[Event]:
    rng = Random(1)
    events = [
        Event(None, "click", 5),
        Event("no time", "click", None),
        Event("", None, 0),
    ]
    for i in range(60):
        displays = rng.sample(range(1500), 25)
        events += make_user_events(
            f"person-{i}",
            [
                display_time + rng.randint(4, 20)
                for display_time in displays[: rng.randint(0, 4)]
            ],
            displays,
        )
    for i in range(4):
        events += make_user_events(f"bot-{i}", range(1, 60 + i), range(0, 60, 3))
    return events


class TestClassifier:
    def test_held_out_roc_auc_meets_threshold(self, spark, samples):
        predictions = models.bot_classifier(spark, str(samples / "sf0.1")).collect()
        held_out_labels = to_sorted_rows(
            run_sql(
                samples / "sf0.1", "SELECT uid, is_bot FROM uid_reviews WHERE held_out"
            )
        )
        assert (
            compute_roc_auc(
                {row.uid: row.score for row in predictions}, held_out_labels
            )
            >= 0.9
        )
        assert all(
            0 <= row.score <= 1 and row.predicted_bot == (row.score >= 0.5)
            for row in predictions
        )

    def test_scores_ignore_held_out_labels_and_match_saved_model(
        self, spark, tmp_path, output
    ):
        events = make_sample_events()
        training_labels = [
            ("bot-0", True, False),
            ("bot-1", True, False),
            ("bot-2", None, False),
        ]
        training_labels += [(f"person-{i}", False, False) for i in range(20)]
        data_dir = write_tables(
            tmp_path / "one",
            ad_events=events,
            uid_reviews=[*training_labels, ("bot-3", True, True)],
        )
        flipped_label_dir = write_tables(
            tmp_path / "other",
            ad_events=events[::-1],
            uid_reviews=[*training_labels, ("bot-3", False, True)],
        )

        scores = to_sorted_rows(models.bot_classifier(spark, data_dir, output))
        assert [uid for uid, _, predicted_bot in scores if predicted_bot] == [
            f"bot-{i}" for i in range(4)
        ]
        assert len(scores) == 65
        assert (
            to_sorted_rows(models.bot_classifier(spark, flipped_label_dir, output))
            == scores
        )
        assert (
            to_sorted_rows(models.stored_model_scores(spark, data_dir, output))
            == scores
        )

    @pytest.mark.parametrize("verdicts", [[], [("a", False, False)]])
    def test_predicts_no_bots_without_positive_labels(self, spark, tmp_path, verdicts):
        data_dir = write_tables(
            tmp_path,
            ad_events=make_user_events("a", [0]) + make_user_events("b", [0, 1]),
            uid_reviews=verdicts,
        )
        assert to_sorted_rows(
            models.bot_classifier(spark, data_dir).select("uid", "predicted_bot")
        ) == [("a", False), ("b", False)]


class TestClusters:
    def test_features_match_brute_force(self, spark):
        events = brute_force.generate_random_events(seed=3)
        events_by_user = defaultdict(list)
        expected = []
        for event in events:
            events_by_user[event.uid].append(event)
        for uid, user_events in events_by_user.items():
            clicks = sorted(
                event.event_second
                for event in user_events
                if event.event_type == "click"
            )
            rapid_click_count = sum(
                later - earlier < 2 for earlier, later in pairwise(clicks)
            )
            expected.append(
                (
                    uid,
                    log(len(user_events)),
                    len(clicks) / len(user_events),
                    rapid_click_count / max(len(clicks), 1),
                )
            )
        assert_same_rows(behaviour_features(create_dataframe(spark, events)), expected)

    def test_produces_five_compact_clusters(self, spark, samples):
        users_pdf = models.behaviour_clusters(spark, str(samples / "sf0.01")).toPandas()
        points, cluster_ids = (
            users_pdf[list(BEHAVIOUR_FEATURES)].to_numpy(),
            users_pdf["cluster_no"].to_numpy(),
        )
        points = points / points.std(axis=0)
        assert set(cluster_ids) == set(range(5))
        centroids = np.array(
            [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
        )
        nearest_cluster_ids = (
            ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert np.mean(nearest_cluster_ids == cluster_ids) >= 0.98
        assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.6 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()

    def test_keeps_and_logs_lowest_cost_fit_when_all_initializations_fit_poorly(
        self, spark, caplog, monkeypatch
    ):
        points = np.random.default_rng(0).normal(size=(200, 3))
        points_df = spark.createDataFrame(
            points.tolist(), "x double, y double, z double"
        )
        original_fit = KMeans.fit
        costs = []

        def fit_and_record_cost(kmeans, dataset):
            model = original_fit(kmeans, dataset)
            costs.append(model.summary.trainingCost)
            return model

        monkeypatch.setattr(KMeans, "fit", fit_and_record_cost)
        clustered_pdf = assign_clusters(
            points_df, points_df.columns, clusters=2
        ).toPandas()
        scaled_pdf = clustered_pdf[points_df.columns] / points.std(axis=0)
        cost = (
            (
                (
                    scaled_pdf
                    - scaled_pdf.groupby(clustered_pdf["cluster_no"]).transform("mean")
                )
                ** 2
            )
            .to_numpy()
            .sum()
        )
        assert cost == pytest.approx(min(costs)) and min(costs) < max(costs)
        assert caplog.messages == [
            f"the best of 5 starts leaves {cost / 600:.0%} of the spread"
        ]

    @pytest.mark.parametrize(
        "volumes, clusters", [([], 0), ([2, 2], 1), ([1, 1, 5, 30], 3)]
    )
    def test_fewer_distinct_users_than_clusters(
        self, spark, tmp_path, volumes, clusters
    ):
        events = [
            event
            for i, volume in enumerate(volumes)
            for event in make_user_events(str(i), displays=range(volume))
        ]
        assignments = models.behaviour_clusters(
            spark, write_tables(tmp_path, ad_events=events)
        ).collect()
        assert (len(assignments), len({row.cluster_no for row in assignments})) == (
            len(volumes),
            clusters,
        )


class TestOutliers:
    def test_synthetic_bots_score_highest(self, spark, tmp_path):
        events = make_sample_events()
        scored_windows = models.outlier_scores(
            spark, write_tables(tmp_path, ad_events=events)
        ).collect()
        assert len(scored_windows) == len(brute_force.group_by_window(events[2:]))
        assert all(isfinite(row.score) and row.score >= 0 for row in scored_windows)
        bot_scores, other_scores = (
            [row.score for row in scored_windows if row.uid.startswith("bot") == is_bot]
            for is_bot in (True, False)
        )
        assert min(bot_scores) > max(other_scores)

    def test_unsupervised_roc_auc_meets_threshold(self, spark, samples):
        max_scores_df = (
            models.outlier_scores(spark, str(samples / "sf0.1"))
            .groupBy("uid")
            .max("score")
        )
        labels = to_sorted_rows(
            run_sql(samples / "sf0.1", "SELECT uid, is_bot FROM uid_reviews")
        )
        assert compute_roc_auc(dict(to_sorted_rows(max_scores_df)), labels) >= 0.8

    @pytest.mark.parametrize(
        "events, windows",
        [([], 0), (make_user_events("a", [0]) + make_user_events("b", [0]), 12)],
    )
    def test_uniform_traffic_scores_zero(self, spark, tmp_path, events, windows):
        scores_df = models.outlier_scores(
            spark, write_tables(tmp_path, ad_events=events)
        ).select("score")
        assert to_sorted_rows(scores_df) == [(0.0,)] * windows


@pytest.mark.parametrize(
    "clicks, sizes",
    [
        ([1] * 7, [(7, 0)]),
        ([1] * 9 + [8], [(10, 0)]),
        ([1] * 10 + [8], [(11, 1), (10, 0)]),
    ],
    ids=["equal rates", "exactly three deviations", "just beyond"],
)
def test_trimming_is_robust_to_rounding_error(spark, clicks, sizes):
    events = [
        event
        for i, count in enumerate(clicks)
        for event in make_user_events(str(i), range(count), range(10))
    ]
    iterations_df = trim_click_rates(
        create_dataframe(
            spark, events + make_user_events("too few displays", range(50), range(9))
        )
    )
    assert [(row.uids, row.removed) for row in iterations_df.collect()] == sizes
