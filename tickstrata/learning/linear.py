"""Fitted linear models as native column expressions."""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, lit

# Distributed floating-point sums vary slightly between runs. Rounding the weights keeps them reproducible.
_DIGITS = 5


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the ``features`` vector column expected by Spark ML estimators."""
    return array_to_vector(array(*features)).alias("features")


def linear_score(
    features: Sequence[Column], weights: Iterable[float], intercept: float
) -> Column:
    """Return the weighted sum plus intercept, avoiding the per-row vector and UDF of a model's ``transform``."""
    terms = (
        round(float(weight), _DIGITS) * feature
        for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, lit(round(float(intercept), _DIGITS)))
