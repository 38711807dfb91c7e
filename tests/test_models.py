"""Tests that the models outperform their baselines on holdout data, without data leakage."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from lapsemart.models.forecast import lapse_volume_forecast
from lapsemart.models.income import learned_income_imputation
from lapsemart.models.risk import client_lapse_risk
from lapsemart.models.segments import client_segments
from lapsemart.plans.cleaning_sql import OBSERVED_INCOME, imputed_clients_sql
from lapsemart.plans.dimensions_sql import CALENDAR
from lapsemart.sources.warehouse import read_table
from lapsemart.tables import MODEL_SCORES
from tests.support import assert_matches_sql, run_sql, tuples, utc, write_tables

FACTS_WITH_DATES_SQL = (
    f"(FROM fct_lapses JOIN ({CALENDAR}) ON date_key = lapse_date_key)"
)


def copy_with_replaced_tables(data_dir: str, output_dir, **queries: str) -> str:
    """Copy the star schema to ``output_dir``, replacing the given tables with query results."""
    for table in ("fct_lapses", "dim_clients", "dim_products"):
        rows = run_sql(data_dir, queries.get(table, f"FROM {table}"))
        pq.write_table(rows, output_dir / f"{table}.parquet")
    return str(output_dir)


def scores(spark, warehouse_dir: str) -> dict[str, float]:
    return dict(
        tuples(read_table(spark, warehouse_dir, MODEL_SCORES).select("metric", "value"))
    )


def test_predicts_holdout_and_missing_incomes(spark, any_dir):
    predictions_df = learned_income_imputation(spark, any_dir)
    expected_sql = f"""
        SELECT client_key, if({OBSERVED_INCOME} IS NULL, 'MISSING', 'HOLDOUT') AS role,
               {OBSERVED_INCOME} AS actual_income
        FROM dim_clients WHERE actual_income IS NULL OR client_key % 5 = 0
    """
    assert_matches_sql(predictions_df.drop("predicted_income"), any_dir, expected_sql)
    assert np.isfinite(predictions_df.toArrow()["predicted_income"].to_numpy()).all()


def test_income_model_outperforms_median_baseline(spark, sample_dir, warehouse_dir):
    predictions_df = learned_income_imputation(spark, sample_dir, warehouse_dir)
    holdout_rows = predictions_df.filter("role = 'HOLDOUT'").collect()
    imputed_sql = imputed_clients_sql(
        "(SELECT * REPLACE (if(client_key % 5 = 0, NULL, income) AS income) FROM dim_clients)"
    )
    baseline = dict(
        tuples(
            run_sql(
                sample_dir, f"SELECT client_key, income::DOUBLE FROM ({imputed_sql})"
            )
        )
    )
    actual = np.array([float(row.actual_income) for row in holdout_rows])
    baseline_error = np.median(
        abs(actual - [baseline[row.client_key] for row in holdout_rows])
    )
    model_error = np.median(
        abs(actual - [row.predicted_income for row in holdout_rows])
    )
    assert model_error <= 0.9 * baseline_error
    assert scores(spark, warehouse_dir) == pytest.approx(
        {"model_median_error": model_error, "median_rule_median_error": baseline_error},
        rel=0.02,
    )


def test_holdout_and_imputed_incomes_do_not_affect_predictions(
    spark, tiny_dir, tmp_path
):
    clients_sql = """
        SELECT * REPLACE (if(client_key % 5 = 0 OR income_imputed, -income, income) AS income)
        FROM dim_clients
    """
    before, after = (
        {
            key: income
            for key, *_, income in tuples(learned_income_imputation(spark, data_dir))
        }
        for data_dir in (
            tiny_dir,
            copy_with_replaced_tables(tiny_dir, tmp_path, dim_clients=clients_sql),
        )
    )
    assert after == pytest.approx(before, rel=1e-9)


@pytest.mark.parametrize(
    ("incomes", "low", "high"),
    [([], None, None), ([-5, 0, 0], 0, 0), ([40], 40, 40), ([10, 1000], 10, 1000)],
)
def test_income_model_handles_minimal_training_data(
    spark, tmp_path, incomes, low, high
):
    clients = [
        (key, str(key), None, Decimal(income), "North", False)
        for key, income in enumerate(incomes, start=1)
    ]
    clients.append((9, "9", None, None, None, None))
    data_dir = write_tables(
        tmp_path, dim_clients=clients, dim_products=[], fct_lapses=[]
    )
    ((*_, predicted),) = tuples(learned_income_imputation(spark, data_dir))
    assert predicted is None if low is None else low <= predicted <= high


def test_every_client_has_risk_score(spark, any_dir):
    risk_df = client_lapse_risk(spark, any_dir)
    expected_sql = f"""
        SELECT client_key, count(*) FILTER (date_key < 20260701) AS prior_lapses,
               count(*) FILTER (date_key >= 20260701) > 0 AS lapsed
        FROM dim_clients LEFT JOIN {FACTS_WITH_DATES_SQL} USING (client_key) GROUP BY client_key
    """
    assert_matches_sql(risk_df.drop("risk"), any_dir, expected_sql)
    assert all(0 <= risk <= 1 for *_, risk in tuples(risk_df))


def test_risk_scores_meet_auc_threshold_and_are_calibrated(
    spark, sample_dir, warehouse_dir
):
    risk_table = client_lapse_risk(spark, sample_dir, warehouse_dir).toArrow()
    risk = risk_table["risk"].to_numpy()
    lapsed = risk_table["lapsed"].to_numpy()
    auc = (np.sign(risk[lapsed, None] - risk[None, ~lapsed]).mean() + 1) / 2
    assert auc >= 0.68
    assert risk.mean() == pytest.approx(lapsed.mean(), abs=0.1)
    assert scores(spark, warehouse_dir) == pytest.approx({"area_under_roc": auc})


def test_facts_after_cutoff_do_not_affect_risk_scores(spark, tiny_dir, tmp_path):
    pre_cutoff_sql = "FROM fct_lapses WHERE lapse_date_key < 20260701"
    pre_cutoff_dir = copy_with_replaced_tables(
        tiny_dir, tmp_path, fct_lapses=pre_cutoff_sql
    )
    before, after = (
        dict(tuples(client_lapse_risk(spark, data_dir).select("client_key", "risk")))
        for data_dir in (tiny_dir, pre_cutoff_dir)
    )
    assert after == before


def test_segments_cover_clients_with_incomes_and_premiums(spark, any_dir):
    expected_sql = f"""
        SELECT client_key, income, count(*) AS lapse_count,
               avg(premium_amount)::DOUBLE AS mean_premium
        FROM dim_clients JOIN fct_lapses USING (client_key)
        WHERE {OBSERVED_INCOME} > 0 AND premium_amount > 0 GROUP BY ALL
    """
    assert_matches_sql(
        client_segments(spark, any_dir).drop("segment"), any_dir, expected_sql
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_converge_with_low_within_cluster_variance(spark, sample_root, scale):
    clients = client_segments(spark, str(sample_root / scale)).toArrow()
    feature_cols = ("income", "lapse_count", "mean_premium")
    features = np.log(
        np.column_stack([clients[name].cast("double") for name in feature_cols])
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = clients["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_distinct_points_get_separate_segments_when_fewer_than_k(spark, tmp_path):
    incomes = {1: Decimal(7), 2: Decimal(7), 3: Decimal(90)}
    loaded_at = utc(2027, 1, 1)
    data_dir = write_tables(
        tmp_path,
        dim_clients=[
            (key, str(key), None, income, None, False)
            for key, income in incomes.items()
        ],
        fct_lapses=[
            (key, "P", key, 1, 0, incomes[key], None, loaded_at) for key in incomes
        ],
    )
    segment_by_client = dict(
        tuples(client_segments(spark, data_dir).select("client_key", "segment"))
    )
    assert segment_by_client[1] == segment_by_client[2] != segment_by_client[3]


def test_models_handle_identical_clients_and_single_day_history(spark, tmp_path):
    keys, loaded_at = range(1, 4), utc(2027, 1, 1)
    data_dir = write_tables(
        tmp_path,
        dim_clients=[(key, str(key), None, Decimal(7), None, False) for key in keys],
        dim_products=[(1, "A", None, "Entry", True)],
        fct_lapses=[
            (key, "P", key, 1, 20260930, Decimal(3), None, loaded_at) for key in keys
        ],
    )
    assert (
        len({segment for *_, segment in tuples(client_segments(spark, data_dir))}) == 1
    )
    assert {risk for *_, risk in tuples(client_lapse_risk(spark, data_dir))} == {0}
    assert all(
        0 <= count <= 6 for *_, count in tuples(lapse_volume_forecast(spark, data_dir))
    )


def test_every_tier_is_forecast_for_every_day(spark, any_dir):
    forecast_df = lapse_volume_forecast(spark, any_dir)
    expected_sql = f"""
        WITH lapses AS (FROM {FACTS_WITH_DATES_SQL} JOIN dim_products USING (product_key)),
        grid AS (
            SELECT tier, count(*) / 1004 AS baseline_count,
                   DATE '2026-10-01' + unnest(range(92))::INTEGER AS full_date
            FROM lapses WHERE tier IS NOT NULL AND date_key < 20261001 GROUP BY tier
        )
        SELECT tier, full_date, count(lapse_id) AS actual_count, baseline_count
        FROM grid LEFT JOIN lapses USING (tier, full_date) GROUP BY ALL
    """
    assert_matches_sql(forecast_df.drop("forecast_count"), any_dir, expected_sql)
    assert all(0 <= count < np.inf for *_, count in tuples(forecast_df))


def test_forecast_outperforms_mean_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    rows = sorted(tuples(lapse_volume_forecast(spark, sample_dir)))
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert actual.sum() >= 1000
    assert abs(forecast - actual).sum() <= 0.9 * abs(baseline - actual).sum()

    pre_cutoff_sql = "FROM fct_lapses WHERE lapse_date_key < 20261001"
    pre_cutoff_dir = copy_with_replaced_tables(
        sample_dir, tmp_path, fct_lapses=pre_cutoff_sql
    )
    assert [
        row[-1] for row in sorted(tuples(lapse_volume_forecast(spark, pre_cutoff_dir)))
    ] == list(forecast)


def test_every_tier_can_affect_income_predictions(spark, tmp_path):
    # Twelve tiers with equal premiums. Only clients in the last two tiers have different incomes.
    incomes = [1000] * 10 + [100, 10_000]
    keys, loaded_at = range(1, 721), utc(2026, 1, 1)
    data_dir = write_tables(
        tmp_path,
        dim_clients=[
            (k, str(k), None, Decimal(incomes[k % 12]), "North", False) for k in keys
        ],
        dim_products=[(n, f"P{n}", None, f"Tier {n:02}", True) for n in range(12)],
        fct_lapses=[
            (k, "P", k, k % 12, 20250101, Decimal(9), None, loaded_at) for k in keys
        ],
    )
    for _, _, actual, predicted in tuples(learned_income_imputation(spark, data_dir)):
        assert predicted == pytest.approx(float(actual), rel=0.1)


def test_forecast_extrapolates_exponential_growth(spark, tmp_path):
    days = [date(2026, 9, 30) - timedelta(days_ago) for days_ago in range(500)]
    date_keys = [
        int(f"{day:%Y%m%d}")
        for n, day in enumerate(days)
        for _ in range(round(80 * 0.988**n))
    ]
    data_dir = write_tables(
        tmp_path,
        dim_products=[(1, "A", None, "Entry", True)],
        fct_lapses=[
            (n, "P", 1, 1, key, None, None, utc(2026, 1, 1))
            for n, key in enumerate(date_keys)
        ],
    )
    *_, last_forecast = max(tuples(lapse_volume_forecast(spark, data_dir)))
    assert last_forecast == pytest.approx(80 / 0.988**92, rel=0.25)
