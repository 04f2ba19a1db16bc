"""Ordinary least squares regression using a single aggregation pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one slope per feature column."""

    intercept: float
    slopes: dict[str, float]

    def predict(self) -> Column:
        """Return the predicted value, or null if any feature is null."""
        terms = [
            F.col(name).cast("double") * slope for name, slope in self.slopes.items()
        ]
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearModel | None:
    """Fit a linear model on the rows without nulls. Return None if there is no unique solution.

    Spark aggregates the means and covariances; only that small system is solved on the driver.
    """
    columns = [*feature_cols, target_col]
    covariance_exprs = [
        f"covar_pop(`{a}`, `{b}`)" for a in feature_cols for b in columns
    ]
    mean_exprs = [f"avg(double(`{name}`))" for name in columns]
    moments_df = df.dropna(subset=columns).selectExpr(
        "count(*)",
        f"array({', '.join(mean_exprs)})",
        f"array({', '.join(covariance_exprs)})",
    )
    count, means, flat_covariance = moments_df.first()
    if count <= len(feature_cols):
        return None
    covariance = np.array(flat_covariance).reshape(len(feature_cols), len(columns))
    stddevs = np.sqrt(np.diag(covariance))
    if not stddevs.all():
        return None
    correlation = covariance[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation).min() < COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, covariance[:, -1] / stddevs) / stddevs
    return LinearModel(
        float(means[-1] - slopes @ means[:-1]), dict(zip(feature_cols, slopes.tolist()))
    )
