"""Shared helpers for fitting generalised linear models and reporting their scores."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, least, lit

from lapsemart.sources.literals import create_literal_df
from lapsemart.sources.warehouse import Warehouse
from lapsemart.tables import MODEL_SCORES

log = logging.getLogger(__name__)

# A small ridge penalty keeps coefficients finite under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-4


def feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def clipped_exp(exponent: Column) -> Column:
    """Compute ``exp`` with a capped exponent, so multiplying by a count does not overflow."""
    return exp(least(exponent, lit(600.0)))


def fit_linear_predictor(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    weight: Column | None = None,
    ridge: float = _RIDGE_PENALTY,
) -> Column:
    """Fit a GLM of the given family and return its linear predictor, before the inverse link.

    The predictor is a plain expression over the feature columns, so scoring costs no more
    than any other projection.
    """
    training_data = df.select(
        feature_vector(features).alias("features"),
        label.cast("double").alias("label"),
        (lit(1) if weight is None else weight).cast("double").alias("weight"),
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=ridge, weightCol="weight", tol=1e-4
    )
    model = estimator.fit(training_data)
    coefficients = model.coefficients.toArray().tolist()
    terms = (
        feature.cast("double") * coef for feature, coef in zip(features, coefficients)
    )
    return sum(terms, lit(model.intercept))


def report_scores(
    warehouse: Warehouse, model_name: str, scores: Mapping[str, float | None]
) -> None:
    """Log a model's held-out scores and append them to the ``MODEL_SCORES`` warehouse table."""
    log.info(
        "%s: %s",
        model_name,
        ", ".join(f"{metric} = {value}" for metric, value in scores.items()),
    )
    rows = [
        {"model": model_name, "metric": metric, "value": value}
        for metric, value in scores.items()
    ]
    with warehouse.load() as load:
        scores_df = create_literal_df(
            warehouse.spark, rows, "model string, metric string, value double"
        )
        load.append(MODEL_SCORES, scores_df.withColumn("scored_at", lit(load.run_time)))
