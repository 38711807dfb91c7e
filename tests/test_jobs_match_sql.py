"""Compare each job that has reference SQL against it, on sample, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapsemart.plans import (
    backfill,
    backfill_sql,
    catalog,
    catalog_sql,
    cleaning,
    cleaning_sql,
    dimensions,
    dimensions_sql,
    exports,
    exports_sql,
    facts,
    facts_sql,
    files,
    files_sql,
    incremental,
    incremental_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    runs,
    runs_sql,
    staging,
    staging_sql,
    validation,
    validation_sql,
    views,
    views_sql,
)
from lapsemart.reports import (
    clients,
    clients_sql,
    duplicates,
    duplicates_sql,
    incomes,
    incomes_sql,
    integrity,
    integrity_sql,
    lapses,
    lapses_sql,
    policies,
    policies_sql,
    preload,
    preload_sql,
)
from lapsemart.streaming import lapse_feed, lapse_feed_sql, upserts, upserts_sql
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    session_settings,
    mask_new_ids,
)

SQL_BY_JOB = {
    staging.load_client_files: staging_sql.STAGED_CLIENT_FILES,
    staging.load_product_files: staging_sql.STAGED_PRODUCT_FILES,
    staging.load_lapse_file: staging_sql.STAGED_LAPSES,
    staging.load_all_staging: staging_sql.STAGING_COUNTS,
    staging.quarantine_malformed_lines: staging_sql.MALFORMED_LINES,
    files.convert_product_files: files_sql.CONVERTED_PRODUCT_LINES,
    files.source_checksums: files_sql.FILE_CHECKSUMS,
    files.client_header_drift: files_sql.HEADER_DRIFT,
    dimensions.build_dim_date: dimensions_sql.COMPLETED_CALENDAR,
    dimensions.build_dim_clients: dimensions_sql.UPSERTED_CLIENTS,
    dimensions.build_dim_products: dimensions_sql.UPSERTED_PRODUCTS,
    dimensions.populate_dimensions: dimensions_sql.DIMENSION_LOAD_STATS,
    dimensions.assign_client_keys: dimensions_sql.CLIENT_KEYS,
    cleaning.parse_client_income: cleaning_sql.PARSED_INCOMES,
    cleaning.normalize_staged_products: cleaning_sql.NORMALIZED_PRODUCTS,
    cleaning.archive_duplicate_clients: cleaning_sql.ARCHIVED_CLIENTS,
    cleaning.deduplicate_clients: cleaning_sql.DEDUPLICATED_CLIENTS,
    cleaning.impute_client_income: cleaning_sql.IMPUTED_CLIENTS,
    facts.build_lapse_fact: facts_sql.REBUILT_FACTS,
    facts.merge_lapse_fact: facts_sql.MERGED_FACTS,
    facts.refresh_late_lapse_months: facts_sql.LATE_LAPSE_MONTHS,
    validation.validate_raw_lapses: validation_sql.INVALID_LAPSES,
    validation.release_quarantined_lapses: validation_sql.RETRIED_LAPSES,
    incremental.incremental_warehouse_runs: incremental_sql.RUN_LOG_AFTER_CATCHUP,
    views.analytical_lapses_view: views_sql.ANALYTICAL_LAPSES,
    catalog.publish_warehouse_catalog: catalog_sql.VIEWS_BEFORE_AND_AFTER_LOAD,
    views.quality_summary: views_sql.LATEST_CHECKS,
    quality.run_quality_checks: quality_sql.CHECK_RESULTS,
    runs.warehouse_first_load: runs_sql.VIEW_AFTER_FIRST_LOAD,
    runs.warehouse_run_from_files: runs_sql.VIEW_AFTER_RUN_FROM_FILES,
    runs.refresh_dimensions_from_files: runs_sql.CLIENTS_REFRESHED_FROM_FILES,
    runs.clean_and_check_warehouse: runs_sql.CHECKS_AFTER_CLEANING,
    runs.resume_warehouse_run: runs_sql.CONTROL_TOTALS_AFTER_RUN,
    backfill.replay_client_batches: backfill_sql.DELIVERY_REPORT,
    exports.sorted_client_export: exports_sql.SORTED_CLIENTS,
    publishing.publish_to_database: publishing_sql.PUBLISHED_ROW_COUNTS,
    preload.staging_quality_gate: preload_sql.STAGING_CHECKS,
    preload.staging_column_profile: preload_sql.COLUMN_PROFILE,
    preload.client_change_report: preload_sql.CLIENT_CHANGES,
    preload.product_change_report: preload_sql.PRODUCT_CHANGES,
    preload.clients_missing_from_staging: preload_sql.CLIENTS_NOT_STAGED,
    preload.late_arriving_clients: preload_sql.LATE_CLIENTS,
    integrity.orphan_fact_rows: integrity_sql.ORPHAN_FACTS,
    integrity.reconcile_source_to_view: integrity_sql.SOURCE_RECONCILIATION,
    integrity.lapse_arrival_delays: integrity_sql.ARRIVAL_DELAYS,
    integrity.quality_incidents: integrity_sql.QUALITY_INCIDENTS,
    duplicates.duplicate_client_keys: duplicates_sql.DUPLICATE_CLIENT_KEYS,
    duplicates.rank_duplicate_products: duplicates_sql.RANKED_DUPLICATE_PRODUCTS,
    duplicates.duplicate_lapse_facts: duplicates_sql.DUPLICATE_FACTS,
    incomes.province_income_medians: incomes_sql.PROVINCE_MEDIANS,
    incomes.imputation_impact: incomes_sql.IMPUTATION_IMPACT,
    lapses.monthly_lapse_mart: lapses_sql.MONTHLY_MART,
    lapses.lapse_subtotals: lapses_sql.SUBTOTALS,
    lapses.product_lapse_share: lapses_sql.PRODUCT_SHARES,
    lapses.daily_lapse_trend: lapses_sql.DAILY_TREND,
    lapses.lapse_year_over_year: lapses_sql.YEAR_OVER_YEAR,
    clients.top_clients_by_premium: clients_sql.TOP_CLIENTS,
    clients.lapse_rate_by_income_band: clients_sql.INCOME_BAND_RATES,
    clients.client_lapse_history: clients_sql.LAPSE_HISTORY,
    clients.repeat_lapse_cohorts: clients_sql.REPEAT_COHORTS,
    clients.client_versions: clients_sql.CLIENT_VERSIONS,
    clients.lapses_with_client_as_of: clients_sql.LAPSES_WITH_CLIENT_AS_OF,
    policies.policy_status_transitions: policies_sql.STATUS_TRANSITIONS,
    policies.policy_month_end_snapshot: policies_sql.MONTH_END_BALANCES,
    upserts.stream_client_upsert: upserts_sql.STREAMED_CLIENTS,
    upserts.stream_product_files: upserts_sql.STREAMED_PRODUCTS,
    lapse_feed.stream_lapse_ingest: lapse_feed_sql.INGESTED_LAPSES,
    lapse_feed.stream_daily_lapse_totals: lapse_feed_sql.DAILY_TOTALS,
    lapse_feed.stream_quality_checks: lapse_feed_sql.ARRIVAL_CHECKS,
    lapse_feed.stream_policy_status: lapse_feed_sql.POLICY_STATES,
}

SURROGATE_KEY_JOBS = (
    facts.build_lapse_fact,
    facts.merge_lapse_fact,
    runs.warehouse_first_load,
    runs.warehouse_run_from_files,
)

SPARK_CONF_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": {
        **CLUSTER_LIKE_SETTINGS,
        "spark.sql.session.timeZone": "Pacific/Auckland",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def comparisons(request, spark):
    """Yield a comparison future per selected job. Jobs run concurrently in separate sessions."""
    data_dir = request.getfixturevalue(request.param)

    def assert_job_matches_sql(job) -> None:
        session = spark.newSession()
        with session_settings(session, SPARK_CONF_BY_DATASET[request.param]):
            result_df = job(session, data_dir)
            if job in SURROGATE_KEY_JOBS:
                result_df = mask_new_ids(
                    result_df, data_dir, job is facts.merge_lapse_fact
                )
            assert_matches_sql(result_df, data_dir, SQL_BY_JOB[job])

    tests = (item for item in request.session.items if item.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(assert_job_matches_sql, job) for job in selected_jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
