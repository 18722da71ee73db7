"""Quantity model evaluation: coefficients and standard errors, per-site fits and cross-validation."""

import math
import operator
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, pmod, sqrt, when

from tillroll.functions.dates import WEEKDAYS
from tillroll.models.observations import FEATURES, LABEL, index_observations
from tillroll.operators.least_squares import (
    Moments,
    fit_by_group,
    compute_group_moments,
    compute_moments,
)
from tillroll.runtime import create_small_dataframe
from tillroll.sources.tables import read_demand_history

WEIGHT_NAMES = dict(zip(FEATURES, ("w_discount", "w_total", "w_day", "w_indoor")))
MIN_SITE_ROWS = 10
FOLDS = 10

# Monday and any label that is not a weekday name form the reference category for the day indicators.
_DAY_EFFECTS = WEEKDAYS[1:]
CANDIDATE_MODELS = {
    "mean": (),
    "day_index": FEATURES,
    "day_effects": (*(name for name in FEATURES if name != "DayVal"), *_DAY_EFFECTS),
}


def build_coefficient_table(observations: DataFrame) -> DataFrame:
    """Return each term's estimate and standard error, with fit metrics. Empty if there is no unique solution."""
    moments = compute_moments(index_observations(observations), [*FEATURES, LABEL])
    terms = []
    if (
        moments
        and moments.n > len(FEATURES) + 1
        and (fit := moments.fit(FEATURES, LABEL)).is_unique
    ):
        variance = float(moments.spread([LABEL])[0]) ** 2
        r2 = 1 - fit.mean_squared_error / variance if variance else None
        estimates = zip(
            ["intercept", *FEATURES],
            [fit.intercept, *fit.weights.values()],
            moments.standard_errors(fit),
        )
        terms = [
            (*estimate, moments.n, math.sqrt(fit.mean_squared_error), r2)
            for estimate in estimates
        ]
    schema = "term string, estimate double, std_error double, n_rows bigint, rmse double, r2 double"
    return create_small_dataframe(observations.sparkSession, terms, schema)


def fit_site_models(
    observations: DataFrame, min_rows: int = MIN_SITE_ROWS
) -> DataFrame:
    """Fit a model per site with a shared day index. Sites with too few rows or no unique solution get null weights."""
    fits = fit_by_group(index_observations(observations), ["site_id"], FEATURES, LABEL)
    output_columns = {
        "intercept": col("intercept"),
        **{alias: col("weights")[name] for name, alias in WEIGHT_NAMES.items()},
        "rmse": sqrt("mean_squared_error"),
    }
    is_valid_fit = col("is_unique") & (col("n") >= min_rows)
    return (
        observations.select("site_id")
        .distinct()
        .join(fits, "site_id", "left")
        .select(
            "site_id",
            coalesce("n", lit(0)).alias("n_rows"),
            *(
                when(is_valid_fit, column).alias(name)
                for name, column in output_columns.items()
            ),
        )
    )


def cross_validate(observations: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Run k-fold cross-validation and return the test RMSE and MAE per candidate model and fold.

    One pass computes the per-fold moments used for all fits, and a second pass computes all errors.
    """
    df = index_observations(observations).withColumn(
        "fold", pmod("row_id", lit(n_folds)).cast("int")
    )
    fold_moments = _compute_fold_moments(df)
    training_moments = {}
    for fold in fold_moments:
        if other_moments := [
            moments
            for other_fold, moments in fold_moments.items()
            if other_fold != fold
        ]:
            training_moments[fold] = reduce(operator.add, other_moments)

    df = df.withColumns(
        {day: (col("Day") == day).cast("double") for day in _DAY_EFFECTS}
    )
    errors = [
        (col(LABEL) - _predict_out_of_fold(training_moments, features, n_folds)).alias(
            model
        )
        for model, features in CANDIDATE_MODELS.items()
    ]
    return (
        df.unpivot(["fold"], errors, "model", "error")
        .groupBy("model", "fold")
        .agg(
            count("*").alias("n_test"),
            sqrt(avg(col("error") * col("error"))).alias("rmse"),
            avg(F.abs("error")).alias("mae"),
        )
    )


def _compute_fold_moments(df: DataFrame) -> dict[int, Moments]:
    """Compute moments per fold. Grouping by weekday makes day indicators constant, so fewer columns are aggregated."""
    variables = [*FEATURES, LABEL]
    with_effect = df.withColumn(
        "effect", when(col("Day").isin(*_DAY_EFFECTS), col("Day"))
    )
    partial_moments = defaultdict(list)
    for row in compute_group_moments(
        with_effect, ["fold", "effect"], variables
    ).collect():
        indicators = {day: float(day == row.effect) for day in _DAY_EFFECTS}
        partial_moments[row.fold].append(
            Moments.from_row(variables, row).with_constants(indicators)
        )
    return {
        fold: reduce(operator.add, moments) for fold, moments in partial_moments.items()
    }


def _predict_out_of_fold(
    training_moments: dict[int, Moments], features: tuple[str, ...], n_folds: int
) -> Column:
    """Return each row's out-of-fold prediction, or null if the corresponding fit has no unique solution."""
    coefficients = ["CAST(NULL AS array<double>)"] * n_folds
    for fold, moments in training_moments.items():
        if (fit := moments.fit(features, LABEL)).is_unique:
            values = ", ".join(
                f"double('{value!r}')"
                for value in [fit.intercept, *fit.weights.values()]
            )
            coefficients[fold] = f"array({values})"
    fold_coefficients = expr(f"array({', '.join(coefficients)})[fold]")
    return sum(
        (fold_coefficients[i] * col(name) for i, name in enumerate(features, start=1)),
        fold_coefficients[0],
    )


def quantity_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quantity model on all observations and return its coefficients, standard errors and fit metrics."""
    return build_coefficient_table(read_demand_history(spark, data_dir))


def quantity_model_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quantity model per site to show where discounts have the largest effect on quantity sold."""
    return fit_site_models(read_demand_history(spark, data_dir))


def quantity_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quantity model with a mean baseline and a weekday-effects model using 10-fold cross-validation."""
    return cross_validate(read_demand_history(spark, data_dir))
