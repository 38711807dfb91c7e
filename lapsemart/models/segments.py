"""K-means segmentation of clients by income, lapse frequency and premium."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, log, stddev_pop, struct

from lapsemart.models.fitting import feature_vector
from lapsemart.plans.cleaning import observed_income
from lapsemart.sources.scratch import materialize_with_count
from lapsemart.sources.warehouse import read_tables
from lapsemart.tables import DIM_CLIENTS, FCT_LAPSES


def standardize(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``. Constant features become 0."""
    stats = df.agg(
        *(struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in features)
    ).first()
    return [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]


def client_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster clients by log-transformed income, lapse count and mean premium.

    Only clients with a positive observed income and lapses with a positive premium are included.
    """
    facts, clients = read_tables(spark, data_dir, FCT_LAPSES, DIM_CLIENTS)
    premium_facts = facts.filter("premium_amount > 0")
    lapse_stats = premium_facts.groupBy("client_key").agg(
        count("*").alias("lapse_count"),
        (F.sum("premium_amount").cast("double") / count("*")).alias("mean_premium"),
    )
    incomes = clients.filter(observed_income() > 0).select("client_key", "income")
    client_stats, num_clients = materialize_with_count(
        incomes.join(lapse_stats, "client_key")
    )
    if not num_clients:
        return client_stats.withColumn("segment", lit(0))

    log_features = [log(name) for name in ("income", "lapse_count", "mean_premium")]
    features_df = client_stats.withColumn(
        "features", feature_vector(standardize(client_stats, log_features))
    )
    # Spark's block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=segments, solver="row", seed=0, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
