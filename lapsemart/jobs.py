"""All jobs that can be started by name. Each takes a session and a data folder first."""

from lapsemart.models import forecast, income, risk, segments
from lapsemart.plans import (
    backfill,
    catalog,
    cleaning,
    dimensions,
    exports,
    facts,
    files,
    incremental,
    publishing,
    quality,
    repair,
    runs,
    staging,
    validation,
    views,
)
from lapsemart.reports import (
    clients,
    duplicates,
    incomes,
    integrity,
    lapses,
    policies,
    preload,
    sketches,
)
from lapsemart.streaming import lapse_feed, upserts

_JOBS = (
    staging.load_client_files,
    staging.load_product_files,
    staging.load_lapse_file,
    staging.load_all_staging,
    staging.quarantine_malformed_lines,
    files.convert_product_files,
    files.source_checksums,
    files.client_header_drift,
    dimensions.build_dim_date,
    dimensions.build_dim_clients,
    dimensions.build_dim_products,
    dimensions.populate_dimensions,
    dimensions.assign_client_keys,
    cleaning.archive_duplicate_clients,
    cleaning.impute_client_income,
    cleaning.parse_client_income,
    cleaning.normalize_staged_products,
    cleaning.deduplicate_clients,
    facts.build_lapse_fact,
    facts.merge_lapse_fact,
    facts.refresh_late_lapse_months,
    validation.validate_raw_lapses,
    validation.retry_quarantined_lapses,
    validation.release_quarantined_lapses,
    repair.repair_client_dimension,
    catalog.publish_catalog,
    catalog.publish_warehouse_catalog,
    views.analytical_lapses_view,
    views.quality_summary,
    quality.run_quality_checks,
    runs.warehouse_first_load,
    runs.warehouse_run_from_files,
    runs.refresh_dimensions_from_files,
    runs.clean_and_check_warehouse,
    runs.resume_warehouse_run,
    incremental.load_new_input,
    incremental.incremental_warehouse_runs,
    backfill.replay_client_batches,
    exports.sorted_client_export,
    publishing.publish_to_database,
    preload.clients_missing_from_staging,
    preload.staging_quality_gate,
    preload.staging_column_profile,
    preload.client_change_report,
    preload.late_arriving_clients,
    preload.product_change_report,
    integrity.orphan_fact_rows,
    integrity.reconcile_source_to_view,
    integrity.lapse_arrival_delays,
    integrity.quality_incidents,
    duplicates.duplicate_client_keys,
    duplicates.rank_duplicate_products,
    duplicates.near_duplicate_clients,
    duplicates.linked_client_groups,
    duplicates.duplicate_lapse_facts,
    duplicates.province_spelling_map,
    incomes.province_income_medians,
    incomes.imputation_impact,
    incomes.income_outlier_clipping,
    lapses.monthly_lapse_mart,
    lapses.lapse_subtotals,
    lapses.product_lapse_share,
    lapses.daily_lapse_trend,
    lapses.lapse_year_over_year,
    clients.lapses_with_client_as_of,
    clients.lapse_rate_by_income_band,
    clients.top_clients_by_premium,
    clients.client_lapse_history,
    clients.repeat_lapse_cohorts,
    clients.client_versions,
    policies.policy_status_transitions,
    policies.policy_month_end_snapshot,
    sketches.approx_income_quantiles,
    sketches.approx_distinct_lapsed_clients,
    sketches.approx_heavy_lapse_keys,
    income.learned_income_imputation,
    risk.client_lapse_risk,
    segments.client_segments,
    forecast.lapse_volume_forecast,
    upserts.stream_client_upsert,
    upserts.stream_product_files,
    lapse_feed.stream_lapse_ingest,
    lapse_feed.stream_daily_lapse_totals,
    lapse_feed.stream_quality_checks,
    lapse_feed.stream_policy_status,
)

JOBS = {job.__name__: job for job in _JOBS}
