"""Bot classifier trained on manual fraud labels."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, expr, lit

from clicksieve.learning.features import BOT_FEATURES
from clicksieve.storage import StoragePath, materialize

REG_PARAM = 0.01

# Task completion order affects the last bits of floating-point sums. Rounding keeps models reproducible.
WEIGHT_DIGITS = 5


@dataclass(frozen=True)
class BotModel:
    """Logistic regression model over ``bot_features``, evaluated as a plain SQL expression."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, features_df: DataFrame, labels_df: DataFrame) -> BotModel:
        """Fit the model to labelled users. If either class is missing, all users get the same smoothed prior."""
        examples_df = materialize(
            features_df.join(labels_df, "uid").select("is_bot", *BOT_FEATURES)
        )
        num_bots, num_humans = examples_df.selectExpr(
            "count_if(is_bot)", "count_if(NOT is_bot)"
        ).first()
        if not num_bots or not num_humans:
            return cls(log((num_bots + 1) / (num_humans + 2)), {})
        feature_vector = array_to_vector(array(*BOT_FEATURES))
        training_df = examples_df.select(
            expr("double(is_bot) AS label"), feature_vector.alias("features")
        )
        model = LogisticRegression(regParam=REG_PARAM).fit(training_df)
        weights = (
            round(float(weight), WEIGHT_DIGITS)
            for weight in model.coefficients.toArray()
        )
        return cls(
            round(model.intercept, WEIGHT_DIGITS), dict(zip(BOT_FEATURES, weights))
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each uid's ``score`` between 0 and 1, with ``predicted_bot`` true for scores of at least 0.5."""
        margin = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        scores_df = features_df.select("uid", (1 / (1 + exp(-margin))).alias("score"))
        return scores_df.selectExpr("*", "score >= 0.5 AS predicted_bot")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as the next version in ``model_dir``."""
        models_path = StoragePath(spark, model_dir)
        version = (
            max(
                (int(name.removesuffix(".json")) for name in models_path.names()),
                default=0,
            )
            + 1
        )
        models_path.add_text_file(
            f"{version:06}.json", json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> BotModel:
        """Load the latest model version from ``model_dir``."""
        models_path = StoragePath(spark, model_dir)
        file_names = models_path.names()
        if not file_names:
            raise FileNotFoundError(f"no model in {model_dir}")
        return cls(**json.loads((models_path / file_names[-1]).read_text()))
