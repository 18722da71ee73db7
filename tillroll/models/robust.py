"""Huber regression for the quantity model, robust to outliers such as bulk orders and data entry errors."""

import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tillroll.models.assessment import WEIGHT_NAMES
from tillroll.models.observations import FEATURES, LABEL, index_observations
from tillroll.operators.least_squares import (
    Moments,
    linear_combination,
    compute_moments,
)
from tillroll.runtime import create_small_dataframe
from tillroll.sources.tables import read_demand_history

# The loss is linear rather than quadratic for residuals beyond this multiple of the scale.
HUBER_THRESHOLD = 1.35
_MIN_SCALE = 1e-12


def huber_loss(residual: Column, sigma: float) -> Column:
    """Return the per-row Huber loss at scale `sigma`. The fit minimises its mean jointly over weights and scale."""
    z = F.abs(residual) / sigma
    return sigma * (
        1
        + when(z <= HUBER_THRESHOLD, z * z).otherwise(
            HUBER_THRESHOLD * (2 * z - HUBER_THRESHOLD)
        )
    )


def fit_huber_regression(observations: DataFrame) -> DataFrame:
    """Fit a Huber regression and return one row with its intercept, weights, scale and mean loss."""
    df = index_observations(observations)
    moments = compute_moments(df, [*FEATURES, LABEL])
    result = []
    if moments:
        intercept, weights, sigma = _minimise_huber_loss(df, moments)
        residual = col(LABEL) - linear_combination(
            intercept, dict(zip(FEATURES, weights))
        )
        loss = df.agg(avg(huber_loss(residual, sigma))).first()[0]
        result = [(moments.n, intercept, *weights, sigma, loss)]
    schema_fields = ", ".join(
        f"{name} double"
        for name in ["intercept", *WEIGHT_NAMES.values(), "sigma", "loss"]
    )
    return create_small_dataframe(
        observations.sparkSession, result, f"n_rows bigint, {schema_fields}"
    )


def _minimise_huber_loss(
    df: DataFrame, moments: Moments
) -> tuple[float, list[float], float]:
    """Return the intercept, weights and scale, estimated as a correction to the least-squares fit.

    Each optimiser iteration is a full pass over the data. With whitened features and unit-variance residuals it
    starts near the optimum and converges in far fewer iterations than on the raw, correlated counts.
    """
    ols_fit = moments.fit(FEATURES, LABEL)
    residual_scale = max(math.sqrt(ols_fit.mean_squared_error), _MIN_SCALE)
    means, whitening = moments.mean(FEATURES), moments.whitening(FEATURES)
    whitening = np.pad(whitening, [(0, 0), (0, len(FEATURES) - whitening.shape[1])])
    whitened_features = {
        f"direction_{i}": linear_combination(
            -means @ column, dict(zip(FEATURES, column))
        )
        for i, column in enumerate(whitening.T)
    }
    prepared = df.withColumns(
        {
            **whitened_features,
            "label": (col(LABEL) - ols_fit.prediction()) / residual_scale,
        }
    )
    assembled = VectorAssembler(
        inputCols=list(whitened_features), outputCol="features"
    ).transform(prepared)
    correction = LinearRegression(
        loss="huber", epsilon=HUBER_THRESHOLD, tol=1e-8, maxIter=500
    ).fit(assembled)

    weight_delta = residual_scale * whitening @ correction.coefficients.toArray()
    intercept = (
        ols_fit.intercept
        + residual_scale * correction.intercept
        - float(weight_delta @ means)
    )
    return (
        intercept,
        (np.array(list(ols_fit.weights.values())) + weight_delta).tolist(),
        residual_scale * correction.scale,
    )


def robust_quantity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quantity model with the outlier-robust Huber loss, iterating until convergence."""
    return fit_huber_regression(read_demand_history(spark, data_dir))
