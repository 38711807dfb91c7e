"""End-to-end warehouse run tests: reruns, pausing, failures and restarts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from lapsemart.plans import runs, runs_sql
from lapsemart.plans.catalog import publish_to_catalog
from lapsemart.plans.views import ANALYTICAL_VIEW, SUMMARY_VIEW, publish_views
from lapsemart.sources.warehouse import TRIAL_RUN_TIME, Warehouse, open_warehouse
from lapsemart.tables import (
    CLIENT_AUDIT,
    DIM_DATE,
    FCT_LAPSES,
    QUALITY_LOG,
    RAW_LAPSES,
    STG_CLIENTS,
    STG_PRODUCTS,
)
from tests.support import assert_matches_sql, row_multiset, tuples, write_tables


def fail(*_, **__):
    raise OSError("executor lost")


@pytest.fixture
def warehouse(spark, awkward_dir, warehouse_dir):
    inputs = [STG_CLIENTS, STG_PRODUCTS, RAW_LAPSES]
    return open_warehouse(
        spark, awkward_dir, warehouse_dir, inputs=inputs, stored=runs.WAREHOUSE_TABLES
    )


@pytest.mark.parametrize(
    "job",
    [runs.warehouse_first_load, runs.warehouse_run_from_files],
    ids=lambda job: job.__name__,
)
def test_rerun_logs_checks_and_leaves_view_unchanged(
    spark, awkward_dir, warehouse_dir, job
):
    initial_rows = row_multiset(
        job(spark, awkward_dir, warehouse_dir, run_time=TRIAL_RUN_TIME)
    )
    job(spark, awkward_dir, warehouse_dir, run_time=TRIAL_RUN_TIME)
    assert initial_rows and row_multiset(spark.table(ANALYTICAL_VIEW)) == initial_rows
    log_df = (
        Warehouse(spark, warehouse_dir)
        .read(QUALITY_LOG)
        .orderBy("check_id")
        .select("status")
    )
    assert [status for (status,) in tuples(log_df)] == [
        "PASS",
        "PASS",
        "FAIL",
        "FAIL",
        "FAIL",
    ] * 2


def test_builds_view_from_source_files(spark, tmp_path, warehouse_dir):
    # Synthetic clients. Without deduplication, the median income would be 250 instead of 300.
    files = {
        "client_files/members.csv": "client_id,name,income,province\n"
        "1,A,100.0,North\n1,A,100.0,North\n2,B,200.0,North\n3,C,300.0,South\n"
        "4,D,400.0,South\n5,E,500.0,South\n6,F,,North\n",
        "product_files/plans.txt": "weekly export\nplan_1|Basic|Entry|Inactive\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(content)
    lapse = ("Plan_1", date(2025, 5, 3), "P", Decimal(10), "Lapsed", TRIAL_RUN_TIME)
    write_tables(tmp_path, raw_lapses=[("6", *lapse), ("7", *lapse)])

    view_df = runs.warehouse_run_from_files(spark, str(tmp_path), warehouse_dir)
    actual_df = view_df.select(
        "client_name", "income", "income_imputed", "product_code", "is_active"
    )
    assert tuples(actual_df) == [("F", Decimal(300), True, "PLAN_1", False)]
    failed_checks_df = spark.sql(
        "SELECT description FROM vw_quality_summary WHERE status = 'FAIL'"
    )
    assert tuples(failed_checks_df) == [("Found 1 facts with invalid client_key",)]
    assert tuples(
        Warehouse(spark, warehouse_dir).read(CLIENT_AUDIT).select("name")
    ) == [("A",)]


def test_paused_run_is_unpublished_and_resume_skips_completed_steps(
    warehouse, awkward_dir, warehouse_dir
):
    def count_writes(table) -> int:
        return len(list(Path(warehouse_dir, table.name).glob("load=*")))

    initial_totals = row_multiset(runs.compute_control_totals(warehouse.snapshot()))
    runs.run_warehouse(warehouse, run_name="nightly", stop_after="audit")
    assert (count_writes(CLIENT_AUDIT), count_writes(FCT_LAPSES)) == (1, 0)
    assert (
        row_multiset(runs.compute_control_totals(warehouse.snapshot()))
        == initial_totals
    )

    for _ in range(2):
        runs.run_warehouse(
            Warehouse(warehouse.spark, warehouse_dir), run_name="nightly"
        )
    assert (
        count_writes(CLIENT_AUDIT),
        count_writes(FCT_LAPSES),
        count_writes(QUALITY_LOG),
    ) == (1, 1, 1)
    totals_df = runs.compute_control_totals(warehouse.snapshot())
    assert_matches_sql(totals_df, awkward_dir, runs_sql.CONTROL_TOTALS_AFTER_RUN)


def test_retry_after_parallel_step_failure_archives_once(
    warehouse, awkward_dir, monkeypatch
):
    version = warehouse.snapshot().version
    with monkeypatch.context() as patch, pytest.raises(OSError, match="executor lost"):
        patch.setitem(runs._DIMENSION_STEPS, "products", fail)
        runs.run_warehouse(warehouse, run_name="nightly")
    assert warehouse.snapshot().version == version
    runs.run_warehouse(warehouse, run_name="nightly")
    totals_df = runs.compute_control_totals(warehouse.snapshot())
    assert_matches_sql(totals_df, awkward_dir, runs_sql.CONTROL_TOTALS_AFTER_RUN)


def test_catalog_views_are_queryable_from_other_sessions(spark, warehouse, tmp_path):
    spark.sql(f"CREATE DATABASE insurance LOCATION '{tmp_path}/catalog'")
    publish_to_catalog(warehouse, "insurance")
    runs.run_warehouse(warehouse)
    publish_to_catalog(warehouse, "insurance")
    publish_views(warehouse)
    for view in (ANALYTICAL_VIEW, SUMMARY_VIEW):
        catalog_df = spark.newSession().sql(f"SELECT * FROM insurance.{view}")
        assert catalog_df.dtypes == spark.table(view).dtypes
        assert row_multiset(catalog_df) == row_multiset(spark.table(view))


def test_unknown_step_raises(warehouse):
    with pytest.raises(ValueError, match="no step archive"):
        runs.run_warehouse(warehouse, stop_after="archive")


def test_missing_source_fails_before_any_write(spark, tmp_path, warehouse_dir):
    data_dir = write_tables(
        tmp_path / "data", client_files=[], raw_lapses=[], dim_clients=[]
    )
    with pytest.raises(FileNotFoundError, match="product_files"):
        runs.warehouse_run_from_files(spark, data_dir, warehouse_dir)
    assert not Path(warehouse_dir).exists()


def test_task_failure_skips_downstream_tasks_and_allows_individual_reruns(
    spark, awkward_dir, warehouse_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="executor lost"):
        patch.setattr(runs, "build_dimensions_task", fail)
        runs.refresh_dimensions_from_files(spark, awkward_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.read(STG_CLIENTS).count() > 0
    assert warehouse.read(QUALITY_LOG).count() == 0

    runs.build_dimensions_task(warehouse)
    runs.clean_and_check_task(warehouse)
    assert warehouse.read(DIM_DATE).count() == 1096
    assert warehouse.read(CLIENT_AUDIT).count() > 0
    assert tuples(warehouse.read(QUALITY_LOG).select("status")) == [("PASS",)] * 5
