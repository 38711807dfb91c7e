"""Model of each client's probability of a lapse event in the next six months."""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from lapsemart.functions.dates import calendar_bounds
from lapsemart.models.fitting import fit_linear_predictor, report_scores
from lapsemart.reports.star import join_calendar
from lapsemart.sources.scratch import materialize
from lapsemart.sources.warehouse import open_warehouse, read_tables
from lapsemart.tables import DIM_CLIENTS, FCT_LAPSES

SCORING_DAY = date(2026, 7, 1)
HORIZON_MONTHS = 6

# Number of buckets per unit on the log scale used for profile features.
_STEPS = 8


def _aggregate_lapse_history(day: Column) -> Column:
    """Build an aggregate of a client's lapse count and latest lapse date before ``day``."""
    prior_lapse_date = when(col("full_date") < day, col("full_date"))
    return struct(
        count(prior_lapse_date).alias("lapses"), F.max(prior_lapse_date).alias("last")
    )


def _bucketize_history(history: Column, day: Column, start_date: date) -> Column:
    """Bucketize a lapse history, annualizing counts so histories of any length are comparable."""

    def bucketize(value: Column) -> Column:
        return coalesce(F.round(log1p(value) * _STEPS) / _STEPS, lit(0.0))

    years = greatest(datediff(day, lit(start_date)), lit(1)) / 365
    return struct(
        bucketize(history["lapses"] / years).alias("rate"),
        bucketize(datediff(day, history["last"])).alias("quiet_days"),
    )


def score_lapse_risk(
    facts: DataFrame, clients: DataFrame, day: date = SCORING_DAY
) -> DataFrame:
    """Return each client's ``prior_lapses``, ``lapsed`` outcome and ``risk`` as of ``day``.

    A logistic regression is trained with labels from the six months before ``day`` and features
    from the preceding history, then applied to the history up to ``day``. Facts on or after
    ``day`` affect only ``lapsed``.
    """
    start_date, _ = calendar_bounds(facts.sparkSession)
    scoring_date = lit(day)
    training_cutoff = add_months(scoring_date, -HORIZON_MONTHS)
    lapses = join_calendar(facts)
    histories = lapses.groupBy("client_key").agg(
        _aggregate_lapse_history(training_cutoff).alias("earlier"),
        _aggregate_lapse_history(scoring_date).alias("now"),
        bool_or(col("full_date") >= scoring_date).alias("lapsed"),
    )
    profiles = materialize(
        clients.join(histories, "client_key", "left").select(
            "client_key",
            coalesce("now.lapses", lit(0)).alias("prior_lapses"),
            coalesce("lapsed", lit(False)).alias("lapsed"),
            _bucketize_history(col("now"), scoring_date, start_date).alias("profile"),
            _bucketize_history(col("earlier"), training_cutoff, start_date).alias(
                "earlier_profile"
            ),
            (col("now.lapses") > col("earlier.lapses")).alias("lapsed_in_between"),
        )
    )
    # Aggregate clients with the same profile into one weighted example, so the training set has a
    # few thousand rows at any scale. Sorting makes the fit independent of input partitioning.
    train_df = profiles.groupBy(col("earlier_profile").alias("profile")).agg(
        count("*").alias("clients"), count_if("lapsed_in_between").alias("lapsers")
    )
    risk = _fit_risk_model(
        materialize(train_df.repartition(1).sortWithinPartitions("profile"))
    )
    return profiles.select("client_key", "prior_lapses", "lapsed", risk.alias("risk"))


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a risk expression over ``profile``; use the base rate if profiles or labels never vary."""
    totals = train_df.agg(count("*"), F.sum("clients"), F.sum("lapsers"))
    num_profiles, num_clients, num_lapsed = totals.first()
    if num_profiles < 2 or num_lapsed in (0, num_clients):
        return lit(num_lapsed / num_clients if num_clients else 0.0)
    rate = col("profile.rate")
    recency = col("profile.quiet_days")
    log_odds = fit_linear_predictor(
        train_df,
        [rate, sqrt(rate), recency, recency > 0],
        col("lapsers") / col("clients"),
        "binomial",
        weight=col("clients"),
    )
    return 1 / (1 + exp(-log_odds))


def client_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    day: date = SCORING_DAY,
) -> DataFrame:
    """Score each client's probability of a lapse event in the six months from ``day``.

    The area under the ROC curve for that period is written to the model scores table.
    """
    scores = score_lapse_risk(
        *read_tables(spark, data_dir, FCT_LAPSES, DIM_CLIENTS), day
    )
    outcomes = scores.groupBy(
        "risk", col("lapsed").cast("double").alias("label")
    ).count()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    )
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    report_scores(
        warehouse, "lapse_risk", {"area_under_roc": evaluator.evaluate(outcomes)}
    )
    return scores
