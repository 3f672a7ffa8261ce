"""Multivariate outlier scoring of window measures, without labels or rule thresholds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from clicksieve.storage import materialize

# The measures span many orders of magnitude and can be negative, so they are compared on an asinh scale.
# Gap and variance are undefined for a single click.
_SCALED_FEATURES = (
    "asinh(ctr)",
    "if(clicks >= 2, asinh(avg_time_diff), NULL)",
    "if(clicks >= 2, asinh(sqrt(var_time_diff)), NULL)",
    "asinh(avg_click_delay)",
)

# 97.5th percentile of the Mahalanobis distance for a four-dimensional normal distribution.
TYPICAL_DISTANCE = 3.34

# Added to each variance so that a deviation from an otherwise constant measure gets a high but finite score.
MIN_VARIANCE = 1e-4


def score_outliers(measures_df: DataFrame) -> DataFrame:
    """Add ``score``: the Mahalanobis distance of a window's four measures from those of typical windows.

    Bots would inflate the covariance used to score them, so the mean and covariance are re-estimated after
    excluding first-pass outliers. Null measures are imputed with the mean.
    """
    measures_df = materialize(measures_df)
    inliers_df = measures_df.filter(
        _mahalanobis_distance(measures_df) <= TYPICAL_DISTANCE
    )
    return measures_df.withColumn("score", _mahalanobis_distance(inliers_df))


def _mahalanobis_distance(reference_df: DataFrame) -> Column:
    """Build a Mahalanobis distance expression from the mean and covariance of ``reference_df``."""
    means = reference_df.selectExpr(
        *(f"nvl(avg({feature}), 0)" for feature in _SCALED_FEATURES)
    ).first()
    deviations = [
        f"nvl({feature} - ({mean}D), 0)"
        for feature, mean in zip(_SCALED_FEATURES, means)
    ]
    mean_products = reference_df.selectExpr(
        *(f"nvl(avg({x} * {y}), 0)" for x in deviations for y in deviations)
    ).first()
    covariance = np.reshape(
        mean_products, (len(deviations), -1)
    ) + MIN_VARIANCE * np.eye(len(deviations))
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    components = (
        " + ".join(
            f"({weight}D) * {deviation}" for weight, deviation in zip(row, deviations)
        )
        for row in whitening
    )
    return expr(
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
    )
