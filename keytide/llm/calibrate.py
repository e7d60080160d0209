"""Logistic calibration: turns a few raw features into a probability."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Logistic:
    """One weight per feature, and the intercept."""

    weights: np.ndarray
    intercept: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.asarray(x, dtype=float) @ self.weights + self.intercept, -50, 50)))


def constant(share: float, width: int) -> Logistic:
    """A curve that gives ``share`` whatever the ``width`` features say."""
    share = min(max(share, 1e-20), 1 - 1e-15)
    return Logistic(np.zeros(width), float(np.log(share / (1 - share))))


def fit_logistic(rows: DataFrame, ridge: float = 1.0) -> Logistic | None:
    """Fit on all ``rows``: ``y`` (0 or 1) and ``x``, an array of features.

    ``ridge`` is the penalty on the squared weights of the standardised features, against
    the summed log-likelihood. None unless there are rows of both classes.
    """
    points = rows.select(F.col("y").cast("double").alias("label"), array_to_vector("x").alias("features")).persist()
    try:
        found = points.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("label").alias("classes")).first()
        if found["classes"] < 2:
            return None
        # Spark averages the log-likelihood and standardises by n - 1.
        penalty = ridge * (found["rows"] - 1) / found["rows"] ** 2
        fitted = LogisticRegression(regParam=penalty, tol=1e-12).fit(points)
        return Logistic(fitted.coefficients.toArray(), fitted.intercept)
    finally:
        points.unpersist()
