"""Ordinary least squares regression from means and covariances.

Spark reduces each group to a few moments in a single pass with partial aggregation, so one large group
costs no more than many small ones. NumPy only has to solve the small system of normal equations.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle the solver by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A standard deviation this small, relative to the mean, is treated as floating-point error on a constant.
_CONSTANT_TOLERANCE = 1e-12
# A correlation matrix eigenvalue below this is treated as exact collinearity.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted least squares model; `is_unique` is false if other coefficients give the same error."""

    intercept: float
    weights: dict[str, float]
    mean_squared_error: float
    is_unique: bool

    def prediction(self) -> Column:
        return linear_combination(self.intercept, self.weights)


@dataclass(frozen=True)
class Moments:
    """Count, means and population covariances of named variables."""

    names: tuple[str, ...]
    n: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_row(cls, names: Sequence[str], row: Mapping) -> Self:
        """Build moments from one row of `compute_group_moments` output."""
        upper = np.zeros((len(names), len(names)))
        upper[np.triu_indices(len(names))] = row["covariances"]
        return cls(
            tuple(names), row["n"], np.array(row["means"]), upper + np.triu(upper, 1).T
        )

    def __add__(self, other: Self) -> Self:
        """Return the pooled moments of both samples."""
        n = self.n + other.n
        weight = self.n / n
        delta = other.means - self.means
        within_cov = weight * self.covariances + (1 - weight) * other.covariances
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(
            self.names, n, self.means + (1 - weight) * delta, within_cov + between_cov
        )

    def with_constants(self, constants: Mapping[str, float]) -> Self:
        """Add variables that are constant across all rows."""
        means = np.append(self.means, list(constants.values()))
        return Moments(
            (*self.names, *constants),
            self.n,
            means,
            np.pad(self.covariances, (0, len(constants))),
        )

    def mean(self, names: Sequence[str]) -> np.ndarray:
        return self.means[self._positions(names)]

    def covariance(
        self, row_names: Sequence[str], col_names: Sequence[str]
    ) -> np.ndarray:
        return self.covariances[
            np.ix_(self._positions(row_names), self._positions(col_names))
        ]

    def spread(self, names: Sequence[str]) -> np.ndarray:
        """Return standard deviations, with exactly 0 for constant variables."""
        stddev = np.sqrt(np.diag(self.covariance(names, names)).clip(min=0))
        return np.where(
            stddev > _CONSTANT_TOLERANCE * np.abs(self.mean(names)), stddev, 0.0
        )

    def whitening(self, features: Sequence[str]) -> np.ndarray:
        """Return the whitening matrix, which decorrelates the centred features and scales them to unit variance.

        It has one column per independent component, so fewer columns than features if they are collinear.
        """
        stddev = self.spread(features)
        nonconstant = [name for name, value in zip(features, stddev) if value > 0]
        scale = 1 / stddev[stddev > 0]
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.covariance(nonconstant, nonconstant) * np.outer(scale, scale)
        )
        is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
        matrix = np.zeros((len(features), is_nonzero.sum()))
        matrix[stddev > 0] = (
            scale[:, None]
            * eigenvectors[:, is_nonzero]
            / np.sqrt(eigenvalues[is_nonzero])
        )
        return matrix

    def fit(self, features: Sequence[str], label: str) -> LinearFit:
        """Fit a least squares regression of `label` on `features`, with an intercept and no regularization."""
        whitening = self.whitening(features)
        whitened_weights = whitening.T @ self.covariance(features, [label])[:, 0]
        weights = whitening @ whitened_weights
        return LinearFit(
            intercept=float(self.mean([label])[0] - weights @ self.mean(features)),
            weights=dict(zip(features, weights.tolist())),
            mean_squared_error=max(
                float(
                    self.spread([label])[0] ** 2 - whitened_weights @ whitened_weights
                ),
                0.0,
            ),
            is_unique=whitening.shape[1] == len(features),
        )

    def standard_errors(self, fit: LinearFit) -> list[float]:
        """Return the standard errors of a unique fit's intercept and weights, in that order."""
        features = list(fit.weights)
        whitening = self.whitening(features)
        variance_factors = np.append(
            1 + np.sum((self.mean(features) @ whitening) ** 2),
            np.sum(whitening**2, axis=1),
        )
        return np.sqrt(
            variance_factors * fit.mean_squared_error / (self.n - len(features) - 1)
        ).tolist()

    def _positions(self, names: Sequence[str]) -> np.ndarray:
        return np.array([self.names.index(name) for name in names], dtype=int)


def linear_combination(intercept: float, weights: Mapping[str, float]) -> Column:
    """Return the intercept plus the weighted sum of the named columns."""
    return sum(
        (col(name) * float(weight) for name, weight in weights.items()),
        lit(float(intercept)),
    )


def compute_group_moments(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Return `n`, `means` and the upper triangle of `covariances` per non-empty group. Values must not be null."""
    values = [col(name).cast("double") for name in variables]
    covariances = [covar_pop(x, y) for i, x in enumerate(values) for y in values[i:]]
    return (
        df.groupBy(*keys)
        .agg(
            count("*").alias("n"),
            array(*map(avg, values)).alias("means"),
            array(*covariances).alias("covariances"),
        )
        .where("n > 0")
    )


def compute_moments(df: DataFrame, variables: Sequence[str]) -> Moments | None:
    """Return the moments over all rows, or None if `df` is empty."""
    row = compute_group_moments(df, [], variables).first()
    return Moments.from_row(variables, row) if row else None


def pool_moments(groups: DataFrame, variables: Sequence[str]) -> Moments | None:
    """Pool materialized `compute_group_moments` output into overall moments. Return None if there are no groups."""
    n, indices = col("n"), range(len(variables))
    total, *means = groups.agg(
        F.sum(n), *(F.sum(n * col("means")[i]) / F.sum(n) for i in indices)
    ).first()
    if not total:
        return None
    deltas = [col("means")[i] - means[i] for i in indices]
    cross_products = [x * y for i, x in enumerate(deltas) for y in deltas[i:]]
    cov_exprs = [
        F.sum(n * (col("covariances")[i] + product)) / total
        for i, product in enumerate(cross_products)
    ]
    return Moments.from_row(
        variables,
        {"n": total, "means": means, "covariances": groups.agg(*cov_exprs).first()},
    )


def fit_by_group(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Fit one model per group on the executors. Return `n` and the `LinearFit` fields, with `weights` as a struct."""
    variables = [*features, label]
    weights_ddl = ", ".join(f"`{name}` double" for name in features)
    fit_ddl = f"intercept double, weights struct<{weights_ddl}>, mean_squared_error double, is_unique boolean"
    moments = compute_group_moments(df, keys, variables)
    schema = StructType(
        [*moments.select(*keys, "n").schema, *StructType.fromDDL(fit_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.to_pylist()
            fits = [
                group | vars(Moments.from_row(variables, group).fit(features, label))
                for group in groups
            ]
            yield pa.RecordBatch.from_pylist(fits, arrow_schema)

    return moments.mapInArrow(fit_batches, schema)
