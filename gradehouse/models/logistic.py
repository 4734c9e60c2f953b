"""Logistic regression with predictions exposed as column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class LogisticModel:
    """The intercept and coefficients of a fitted logistic regression."""

    intercept: float
    slopes: dict[str, float]

    def log_odds(self) -> Column:
        """Return an expression that computes the log odds from the feature columns."""
        terms = (
            slope * F.col(name).cast("double") for name, slope in self.slopes.items()
        )
        return sum(terms, F.lit(self.intercept))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticModel:
    """Fit a model for a boolean label, using its smoothed base rate if either class is missing."""
    feature_array = F.array(*(F.col(name).cast("double") for name in feature_cols))
    training_data, metrics = materialize_with_metrics(
        df.select(
            feature_array.alias("values"),
            F.col(label_col).cast("double").alias("label"),
        ),
        n_true=F.coalesce(F.sum("label"), F.lit(0.0)),
        n_all=F.count("*"),
    )
    n_true = metrics["n_true"]
    n_false = metrics["n_all"] - metrics["n_true"]
    if not (n_true and n_false):
        return LogisticModel(
            math.log((n_true + 1) / (n_false + 1)), dict.fromkeys(feature_cols, 0.0)
        )

    # An L2 penalty of 1/n keeps the coefficients finite when the classes are perfectly separable.
    estimator = LogisticRegression(regParam=1 / metrics["n_all"], tol=1e-5)
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("values"))
    )
    return LogisticModel(
        model.intercept,
        dict(zip(feature_cols, map(float, model.coefficients), strict=True)),
    )
