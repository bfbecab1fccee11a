"""Linear models that are fitted with Spark ML and applied as plain column expressions."""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from daybook.frames import get_latest_day
from daybook.workspace import materialize

# Round coefficients to hide floating-point noise from summing partitions in arbitrary order.
_DECIMALS = 6


class UnfittedModelWarning(UserWarning):
    """The scores come from preset weights, not from the data."""


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def value(self) -> Column:
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.value()))


def held_out_cutoff(df: DataFrame, holdout_days: int) -> date:
    """Return the last training date when the latest ``holdout_days`` are held out for testing."""
    return (get_latest_day(df) or date(1970, 1, 1)) - timedelta(days=holdout_days)


def fit_logistic(examples: DataFrame, prior: LinearModel) -> LinearModel:
    """Fit a logistic regression of the boolean ``label`` on the features of ``prior``.

    Warn and return ``prior`` unless both classes are present.
    """
    examples = examples.select(*prior.weights, col("label").cast("double"))
    examples = materialize(examples, "examples")
    if examples.select("label").distinct().count() < 2:
        return _fall_back_to_prior(prior, "the history does not show both outcomes")
    return _fit(
        LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4), examples, prior
    )


def fit_least_squares(examples: DataFrame, prior: LinearModel) -> LinearModel:
    """Fit a linear regression of ``label`` on the features of ``prior``, weighted by ``weight``.

    One nonzero label is enough. If there is none, warn and return ``prior``.
    """
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if not min_label and not max_label:
        return _fall_back_to_prior(prior, "there is no outcome but zero to learn from")
    # Spark scales regParam by the label's standard deviation, so it must be 0 for constant labels.
    reg_param = 0.0 if math.isclose(min_label, max_label, rel_tol=1e-6) else 1e-3
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=reg_param
    )
    return _fit(estimator, examples, prior)


def _fall_back_to_prior(prior: LinearModel, reason: str) -> LinearModel:
    warnings.warn(
        f"Using preset weights, because {reason}", UnfittedModelWarning, stacklevel=4
    )
    return prior


def _fit(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    prior: LinearModel,
) -> LinearModel:
    feature_cols = list(prior.weights)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    model = estimator.fit(assembler.transform(examples))
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    return LinearModel(
        dict(zip(feature_cols, weights)), round(model.intercept, _DECIMALS)
    )
