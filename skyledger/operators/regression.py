"""Linear and logistic regression whose fitted model is a column expression.

Scoring is then plain generated code. Without any case there is no model, and the result is None.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A trace of ridge keeps the fit defined when a feature is constant or repeats another.
_RIDGE = 1e-4


def _linear_predictor(
    cases: DataFrame, label: Column, features: Sequence[Column], family: str
) -> Column:
    examples = cases.select(
        label.cast("double").alias("label"),
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE, tol=1e-2, maxIter=10
    ).fit(examples)
    terms = (
        feature * weight
        for feature, weight in zip(features, model.coefficients.toArray().tolist())
    )
    return sum(terms, F.lit(model.intercept))


def fit_linear(
    cases: DataFrame, label: Column, features: Sequence[Column]
) -> Column | None:
    """The least squares estimate of the label, from one pass over the cases."""
    return (
        None
        if cases.isEmpty()
        else _linear_predictor(cases, label, features, "gaussian")
    )


def fit_logistic(
    cases: DataFrame, label: Column, features: Sequence[Column]
) -> Column | None:
    """The probability that the label is true. The cases are read several times."""
    return (
        None
        if cases.isEmpty()
        else 1 / (1 + F.exp(-_linear_predictor(cases, label, features, "binomial")))
    )
