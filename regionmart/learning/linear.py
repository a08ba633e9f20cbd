"""Fit MLlib linear models on Column expressions and return predictions as Column expressions.

`features` is an array of doubles. Predictions are plain arithmetic in the query plan, so scoring
needs no model serialisation or UDF.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, lit, when, zeroifnull

from regionmart.storage.scratch import cached

# Ridge penalty as an equivalent number of examples, so it only matters for small training sets.
PRIOR_EXAMPLES = 1.0


def indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to the range [-limit, limit], preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def fit_least_squares(examples: DataFrame, features: Column, label: Column) -> Column:
    """Fit a ridge regression and return its prediction of `label`, or zero with no examples."""
    with cached(_build_training_set(examples, features, label)) as training_set:
        num_examples = training_set.count()
        if num_examples == 0:
            return lit(0.0)
        model = LinearRegression(
            solver="normal", regParam=PRIOR_EXAMPLES / num_examples
        ).fit(training_set)
    return _score(model, features)


def fit_probability(examples: DataFrame, features: Column, label: Column) -> Column:
    """Fit a logistic regression and return the probability that `label` is true.

    Fitting needs both classes, so this falls back to the Laplace-smoothed positive rate if either is
    missing. MLlib caches the training data itself while it iterates.
    """
    training_set = _build_training_set(examples, features, label)
    num_examples, num_positives = training_set.agg(
        count("*"), zeroifnull(F.sum("label"))
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    model = LogisticRegression(regParam=PRIOR_EXAMPLES / num_examples, tol=1e-4).fit(
        training_set
    )
    return 1 / (1 + exp(-_score(model, features)))


def _build_training_set(
    examples: DataFrame, features: Column, label: Column
) -> DataFrame:
    return examples.select(
        array_to_vector(features).alias("features"), label.cast("double").alias("label")
    )


def _score(model, features: Column) -> Column:
    terms = (float(weight) * features[i] for i, weight in enumerate(model.coefficients))
    return sum(terms, lit(model.intercept))
