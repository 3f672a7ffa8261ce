"""Machine learning jobs that detect traffic patterns the fixed rules miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import Windows
from clicksieve.learning.classifier import BotModel
from clicksieve.learning.clusters import assign_clusters
from clicksieve.learning.features import (
    BEHAVIOUR_FEATURES,
    behaviour_features,
    bot_features,
)
from clicksieve.learning.outliers import score_outliers
from clicksieve.operators.summaries import compute_all_measures
from clicksieve.sources.tables import read_events, read_training_verdicts
from clicksieve.storage import materialize, new_scratch_path


def bot_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a bot classifier on manual review labels, save it to ``output`` and score every user."""
    features = materialize(bot_features(read_events(spark, data_dir)))
    model = BotModel.fit(features, read_training_verdicts(spark, data_dir))
    model.save(spark, output or new_scratch_path(spark, "models"))
    return model.score(features)


def stored_model_scores(
    spark: SparkSession, data_dir: str, models_dir: str
) -> DataFrame:
    """Score every user with the latest model in ``models_dir``, without retraining."""
    return BotModel.load(spark, models_dir).score(
        bot_features(read_events(spark, data_dir))
    )


def behaviour_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster users by event volume, click share and rapid clicking."""
    return assign_clusters(
        behaviour_features(read_events(spark, data_dir)),
        BEHAVIOUR_FEATURES,
        num_clusters,
    )


def outlier_scores(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Return the four measures and their multivariate outlier score for each user and window."""
    return score_outliers(compute_all_measures(read_events(spark, data_dir), windows))
