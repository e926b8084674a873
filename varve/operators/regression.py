"""Ordinary least squares in one aggregation pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cutoff below which a standard deviation (relative to the feature's absolute mean) or a singular
# value (relative to the largest one) is treated as rounding error.
_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. If not unique, the minimum-norm solution on standardized features."""

    intercept: float
    weights: Mapping[str, float]
    is_unique: bool

    def predict(self) -> Column:
        """Return an expression that predicts the target from a row's feature columns."""
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Regress ``target`` on ``features`` with an intercept, skipping rows with missing values.

    Spark aggregates the rows into means and covariances; only that small system is solved on the
    driver. Unlike an iterative solver, this can detect whether the solution is unique.
    """
    columns = [F.col(name).cast("double") for name in [*features, target]]
    covariances = [F.array(*(F.covar_pop(x, y) for y in columns)) for x in columns]
    complete_rows = df.dropna(subset=[*features, target])
    moments = complete_rows.agg(
        F.array(*map(F.avg, columns)), F.array(*covariances)
    ).first()
    mean, covariance = (np.array(values, dtype=float) for values in moments)
    if not np.isfinite(covariance).all():
        return LinearFit(0.0, dict.fromkeys(features, 0.0), is_unique=False)

    stddev = np.sqrt(np.diag(covariance)[:-1])
    has_variance = stddev > _TOLERANCE * np.abs(mean[:-1])
    scale = np.divide(1.0, stddev, out=np.zeros_like(stddev), where=has_variance)
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    solution, _, rank, _ = np.linalg.lstsq(
        correlation, covariance[:-1, -1] * scale, _TOLERANCE
    )
    weights = solution * scale
    return LinearFit(
        intercept=float(mean[-1] - weights @ mean[:-1]),
        weights=dict(zip(features, weights.tolist())),
        is_unique=bool(rank == len(features)),
    )
