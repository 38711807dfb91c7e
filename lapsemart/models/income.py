"""Regression imputation of missing incomes from a client's province and policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    when,
    zeroifnull,
)

from lapsemart.functions.text import normalize_code
from lapsemart.models.fitting import clipped_exp, fit_linear_predictor, report_scores
from lapsemart.operators.impute import compute_group_fill_values
from lapsemart.operators.skew import skew_aware_join
from lapsemart.plans.cleaning import MIN_OBSERVED_INCOMES, observed_income
from lapsemart.reports.star import StarSchema
from lapsemart.session import run_in_parallel
from lapsemart.sources.scratch import materialize
from lapsemart.sources.warehouse import open_warehouse

# Clients with a known income go into the holdout set if their key is divisible by this.
HOLDOUT_MODULUS = 5

# Prior weight, in clients, that shrinks each tier's income level towards the global mean.
_PRIOR_CLIENTS = 10


def build_policy_profiles(
    facts: DataFrame, products: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Aggregate each client's positive premiums into a count, mean log premium and ``tier_level``.

    Tiers are target-encoded by how far their clients in ``train_df`` exceed the mean
    ``log_income``. The encoding is leave-one-out to prevent target leakage through rare tiers.
    """
    tiers = products.select("product_key", normalize_code("tier").alias("tier"))
    premium_facts = skew_aware_join(
        facts.filter("premium_amount > 0"), tiers, ["product_key"], skew_of=facts
    )
    residual = col("log_income") - train_df.agg(avg("log_income")).scalar()
    client_tier_stats = materialize(
        premium_facts.groupBy("client_key", "tier")
        .agg(
            count("*").alias("premiums"), F.sum(log("premium_amount")).alias("log_sum")
        )
        .join(
            train_df.select("client_key", residual.alias("excess")),
            "client_key",
            "left",
        )
    )
    tier_totals = client_tier_stats.groupBy("tier").agg(
        F.sum("excess").alias("tier_excess"), count("excess").alias("holders")
    )
    peer_count = col("holders") - isnotnull("excess").cast("int")
    tier_encoding = (zeroifnull("tier_excess") - zeroifnull("excess")) / (
        peer_count + _PRIOR_CLIENTS
    )
    premium_count = F.sum("premiums")
    return (
        skew_aware_join(
            client_tier_stats, materialize(tier_totals), ["tier"], match_nulls=True
        )
        .groupBy("client_key")
        .agg(
            premium_count.alias("premiums"),
            (F.sum("log_sum") / premium_count).alias("log_premium"),
            (F.sum(tier_encoding * col("premiums")) / premium_count).alias(
                "tier_level"
            ),
        )
    )


def predict_incomes(star: StarSchema) -> DataFrame:
    """Return each client's ``role``, ``actual_income``, ``median_income`` and ``predicted_income``.

    The model regresses log income on the log of the median imputation baseline and on the client's
    premium and tier features. Both the model and the baseline are fitted on TRAIN incomes only.
    If those are empty or constant, the prediction falls back to the baseline.
    """
    role = (
        when(observed_income().isNull(), "MISSING")
        .when(col("client_key") % HOLDOUT_MODULUS == 0, "HOLDOUT")
        .otherwise("TRAIN")
    )
    clients = star.clients.select(
        "client_key",
        "province",
        role.alias("role"),
        observed_income().alias("actual_income"),
    )
    training_income = when(col("role") == "TRAIN", col("actual_income"))
    label = log("actual_income").alias("log_income")
    labels = clients.filter(training_income > 0).select("client_key", label)
    medians, profiles = run_in_parallel(
        clients.sparkSession,
        lambda: compute_group_fill_values(
            clients, "province", training_income, MIN_OBSERVED_INCOMES
        ),
        lambda: build_policy_profiles(star.facts, star.products, labels),
    )
    medians = medians.select(
        "province", col("fill_value").cast("double").alias("median_income")
    )
    clients = skew_aware_join(clients, medians, ["province"], match_nulls=True)
    clients = materialize(
        clients.join(profiles, "client_key", "left").fillna(0, profiles.columns)
    )

    train_df = clients.filter(training_income > 0)
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    prediction = col("median_income")
    if min_label != max_label:
        log_prediction = fit_linear_predictor(
            train_df, _build_features(), label, "gaussian"
        )
        prediction = clipped_exp(log_prediction)
    return clients.select(
        "client_key",
        "role",
        "actual_income",
        "median_income",
        prediction.alias("predicted_income"),
    )


def _build_features() -> list[Column]:
    """Build features that gain weight against the province median as the premium count grows."""
    log_median_income = log(greatest("median_income", lit(1.0)))
    base_features = [lit(1), log_median_income, col("log_premium"), col("tier_level")]
    premium_count = col("premiums")
    weights = [least(premium_count, lit(1)), premium_count / (premium_count + 3)]
    return [
        log_median_income,
        *(feature * weight for weight in weights for feature in base_features),
    ]


def compute_holdout_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Return the holdout median absolute errors of the model and the median baseline."""

    def median_absolute_error(prediction_col: str) -> Column:
        return percentile_approx(F.abs(col(prediction_col) - col("actual_income")), 0.5)

    errors = predictions.filter("role = 'HOLDOUT'").agg(
        median_absolute_error("predicted_income").alias("model_median_error"),
        median_absolute_error("median_income").alias("median_rule_median_error"),
    )
    return errors.first().asDict()


def learned_income_imputation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict incomes for clients with a missing income and for a 20% holdout of the rest.

    Holdout errors for the model and the median baseline are written to the model scores table.
    """
    predictions = predict_incomes(StarSchema.read(spark, data_dir))
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    report_scores(warehouse, "income", compute_holdout_errors(predictions))
    return predictions.filter("role != 'TRAIN'").drop("median_income")
