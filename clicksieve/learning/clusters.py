"""Unsupervised clustering of user behaviour."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from clicksieve.storage import materialize

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 300

# Maximum number of seeds to try. Training stops at the first model that passes diagnostics.
NUM_RESTARTS = 5


def assign_clusters(
    df: DataFrame, feature_cols: Sequence[str], clusters: int
) -> DataFrame:
    """Add ``cluster_no`` using k-means, with each feature scaled to unit standard deviation.

    Many users have identical features, so the model is fitted to the distinct points, weighted by user count.
    If no restart passes diagnostics, the best model is used and its issues are logged.
    """
    df = materialize(df)
    stddevs = df.selectExpr(
        *(
            f"if(min({name}) < max({name}), stddev_pop({name}), 0)"
            for name in feature_cols
        )
    ).first()
    scaled_features = [
        col(name) / stddev for name, stddev in zip(feature_cols, stddevs) if stddev
    ]
    if not scaled_features or clusters == 1:
        return df.withColumn("cluster_no", lit(0))

    feature_vector = array_to_vector(array(*scaled_features))
    distinct_df = materialize(
        df.groupBy(*feature_cols).count().sortWithinPartitions(*feature_cols)
    )
    num_points, num_users = distinct_df.selectExpr("count(*)", "sum(count)").first()
    kmeans = KMeans(
        k=min(clusters, num_points),
        weightCol="count",
        predictionCol="cluster_no",
        maxIter=MAX_ITERATIONS,
    )
    total_sum_squares = num_users * len(scaled_features)
    models = []
    for seed in range(NUM_RESTARTS):
        models.append(
            kmeans.setSeed(seed).fit(
                distinct_df.select(feature_vector.alias("features"), "count")
            )
        )
        if not _diagnose_model(models[-1], total_sum_squares):
            break
    best_model = min(
        models,
        key=lambda model: (
            len(_diagnose_model(model, total_sum_squares)),
            model.summary.trainingCost,
        ),
    )
    if issues := _diagnose_model(best_model, total_sum_squares):
        logger.warning("the best of %d starts %s", NUM_RESTARTS, " and ".join(issues))
    return best_model.transform(df.withColumn("features", feature_vector)).drop(
        "features"
    )


def _diagnose_model(model: KMeansModel, total_sum_squares: float) -> list[str]:
    summary = model.summary
    checks = {
        "leaves a cluster empty": not all(summary.clusterSizes),
        f"leaves {summary.trainingCost / total_sum_squares:.0%} of the spread": summary.trainingCost
        > total_sum_squares / 2,
        f"has not settled after {MAX_ITERATIONS} iterations": summary.numIter
        >= MAX_ITERATIONS,
    }
    return [issue for issue, failed in checks.items() if failed]
