"""Tests that a persistent warehouse stays current across runs with no lost or duplicate rows."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapsemart.cli import main
from lapsemart.functions.dates import LAST_DAY_SETTING
from lapsemart.plans import (
    cleaning,
    dimensions,
    facts,
    incremental,
    repair,
    runs,
    validation,
)
from lapsemart.plans.backfill import replay_client_batches
from lapsemart.plans.catalog import publish_catalog, publish_warehouse_catalog
from lapsemart.plans.quality import DUPLICATE_CLIENTS, INVALID_DATES, run_quality_checks
from lapsemart.plans.staging import load_client_files, load_product_files
from lapsemart.plans.views import ANALYTICAL_VIEW, analytical_lapses_view
from lapsemart.reports.duplicates import rank_duplicate_products
from lapsemart.reports.integrity import orphan_fact_rows
from lapsemart.sources.warehouse import TRIAL_RUN_TIME, open_warehouse, read_table
from lapsemart.tables import (
    CLIENT_AUDIT,
    DIM_CLIENTS,
    FCT_LAPSES,
    INVALID_LAPSES,
    LAPSES_BY_MONTH,
    RAW_LAPSES,
    REJECTED_CLIENTS,
    REMOVED_CLIENT_ROWS,
    STG_CLIENTS,
    STG_LAPSES,
    STG_PRODUCTS,
    UNDATED_LAPSES,
    UNMERGED_LAPSES,
    VALID_LAPSES,
    WAREHOUSE_TABLES,
)
from tests.support import (
    arrow_table,
    row_multiset,
    session_settings,
    tuples,
    utc,
    write_tables,
)

RUN_DATE = date(2026, 1, 5)
RUN_TIMESTAMP = utc(2026, 1, 5, 12)


def fail(*_, **__):
    raise OSError("executor lost")


def read_table_contents(spark, warehouse_dir: str, *tables) -> list[Counter]:
    return [
        row_multiset(read_table(spark, warehouse_dir, table).drop("origin"))
        for table in tables
    ]


def get_rows_affected_by_check(
    spark, data_dir: str, warehouse_dir: str
) -> dict[str, int]:
    results_df = run_quality_checks(spark, data_dir, warehouse_dir)
    return dict(tuples(results_df.select("check_name", "rows_affected")))


def test_late_arriving_rows_with_old_timestamps_are_loaded_once(
    spark, tiny_dir, tmp_path, warehouse_dir
):
    lapse_rows = tuples(read_table(spark, tiny_dir, RAW_LAPSES))
    all_rows = lapse_rows + lapse_rows[:40]
    for run_index, rows in enumerate([lapse_rows[1::2], all_rows, all_rows]):
        data_dir = write_tables(tmp_path / str(run_index), raw_lapses=rows)
        facts.refresh_late_lapse_months(spark, data_dir, warehouse_dir)
    stored_rows = row_multiset(
        read_table(spark, warehouse_dir, LAPSES_BY_MONTH).select(*RAW_LAPSES.columns)
    )
    assert stored_rows + row_multiset(
        read_table(spark, warehouse_dir, UNDATED_LAPSES)
    ) == Counter(all_rows)


def test_backfill_applies_file_rows_and_quarantines_late_deliveries(
    spark, tmp_path, warehouse_dir
):
    initial_files = [(1, "a.csv", utc(2026, 1, 5, 23), "client_id\n1\n2\n")]
    later_files = [
        (2, "b.csv", RUN_TIMESTAMP, "client_id\n3\n"),
        (3, "c.csv", utc(2026, 1, 6), "client_id\n4\n"),
    ]
    for run_index, landed_files in enumerate(
        [initial_files, initial_files + later_files, initial_files + later_files]
    ):
        data_dir = write_tables(tmp_path / str(run_index), client_files=landed_files)
        load_client_files(spark, data_dir, warehouse_dir)
        report_df = replay_client_batches(spark, warehouse_dir, warehouse_dir)
    applied_batches = sorted(
        tuples(report_df.select("batch_date", "clients_inserted", "clients_after"))
    )
    assert applied_batches == [(RUN_DATE, 2, 2), (date(2026, 1, 6), 1, 3)]
    rejected_df = read_table(spark, warehouse_dir, REJECTED_CLIENTS).select(
        "client_id", "reason"
    )
    assert tuples(rejected_df) == [("3", "LATE_DELIVERY")]


def test_view_checks_and_reports_use_same_date_dimension(
    spark, tiny_dir, warehouse_dir
):
    def get_view_rows_and_invalid_count() -> tuple[Counter, int]:
        view_rows = row_multiset(analytical_lapses_view(spark, warehouse_dir))
        assert (
            view_rows.total() + orphan_fact_rows(spark, warehouse_dir).count() == 1492
        )
        return (
            view_rows,
            get_rows_affected_by_check(spark, warehouse_dir, warehouse_dir)[
                INVALID_DATES.name
            ],
        )

    open_warehouse(spark, tiny_dir, warehouse_dir, stored=WAREHOUSE_TABLES)
    view_rows, invalid_date_count = get_view_rows_and_invalid_count()
    assert (view_rows.total(), invalid_date_count) == (1431, 33)
    dimensions.build_dim_date(spark, warehouse_dir, warehouse_dir)
    assert get_view_rows_and_invalid_count() == (view_rows, invalid_date_count)
    with session_settings(spark, {LAST_DAY_SETTING: "2024-12-31"}):
        assert get_view_rows_and_invalid_count()[0] == Counter(
            row for row in view_rows if row[5].year == 2024
        )


def test_view_reflects_loads_from_other_sessions(spark, tmp_path, warehouse_dir):
    def load_facts(session, lapse_count: int) -> None:
        data_dir = write_tables(
            tmp_path / str(lapse_count),
            dim_clients=[(1, "1", None, None, None, None)],
            dim_products=[(1, "A", None, None, True)],
            raw_lapses=[("1", "A", RUN_DATE, "P", None, None, RUN_TIMESTAMP)]
            * lapse_count,
        )
        facts.build_lapse_fact(session, data_dir, warehouse_dir)

    load_facts(spark, 1)
    analytical_lapses_view(spark, warehouse_dir)
    for session, lapse_count in ((spark, 3), (spark.newSession(), 5)):
        load_facts(session, lapse_count)
        assert spark.table(ANALYTICAL_VIEW).count() == lapse_count


def test_catalog_readers_see_every_load(spark, awkward_dir, warehouse_dir):
    count_before = analytical_lapses_view(spark, awkward_dir).count()
    report_df = publish_warehouse_catalog(
        spark, awkward_dir, warehouse_dir, database="followed", run_time=TRIAL_RUN_TIME
    )
    view_df = analytical_lapses_view(spark, warehouse_dir)
    reader_session = spark.newSession()
    row_counts_df = report_df.filter(report_df.view_name == ANALYTICAL_VIEW).select(
        "phase", "row_count"
    )
    assert dict(tuples(row_counts_df)) == {
        "BEFORE": count_before,
        "AFTER": view_df.count(),
    }
    assert publish_catalog(spark, warehouse_dir, database="followed").count() == 8
    assert row_multiset(
        reader_session.table(f"followed.{ANALYTICAL_VIEW}")
    ) == row_multiset(view_df)
    for table in WAREHOUSE_TABLES:
        catalog_df = reader_session.table(f"followed.{table.name}")
        assert row_multiset(catalog_df) == row_multiset(
            read_table(spark, warehouse_dir, table).select(*catalog_df.columns)
        )


def test_cli_registers_views_in_catalog(spark, awkward_dir, warehouse_dir):
    main(
        [
            "load_new_input",
            awkward_dir,
            "--warehouse-dir",
            warehouse_dir,
            "--database",
            "nightly",
        ]
    )
    assert spark.newSession().table("nightly.vw_quality_summary").count() == 5


def test_top_ranked_duplicate_product_is_loaded_into_dimension(
    spark, sample_dir, warehouse_dir
):
    load_product_files(spark, sample_dir, warehouse_dir)
    top_ranked_df = rank_duplicate_products(spark, warehouse_dir).filter(
        "recency_rank = 1"
    )
    dim_products_df = dimensions.build_dim_products(
        spark, warehouse_dir, warehouse_dir
    ).drop("product_key")
    top_ranked_rows = row_multiset(
        dimensions.normalize_products(top_ranked_df).select(*dim_products_df.columns)
    )
    assert top_ranked_rows and top_ranked_rows <= row_multiset(dim_products_df)


def test_archiving_restaged_records_is_idempotent(spark, awkward_dir, warehouse_dir):
    def deduplicate_and_read_audit_logs() -> list[Counter]:
        cleaning.archive_duplicate_clients(spark, awkward_dir, warehouse_dir)
        cleaning.deduplicate_clients(spark, awkward_dir, warehouse_dir)
        return read_table_contents(
            spark, warehouse_dir, CLIENT_AUDIT, REMOVED_CLIENT_ROWS
        )

    initial_logs = deduplicate_and_read_audit_logs()
    assert all(initial_logs) and deduplicate_and_read_audit_logs() == initial_logs


def test_reused_sequence_number_does_not_drop_records(spark, tmp_path, warehouse_dir):
    for day in (5, 6):
        staged_rows = [
            (seq, "1", f"as of {day}", None, None, date(2026, 1, day)) for seq in (1, 2)
        ]
        data_dir = write_tables(tmp_path / str(day), stg_clients=staged_rows)
        audit_df = cleaning.archive_duplicate_clients(spark, data_dir, warehouse_dir)
        deliveries_df = replay_client_batches(spark, data_dir, warehouse_dir)
    assert (audit_df.count(), deliveries_df.count()) == (2, 2)


@pytest.fixture
def repeated_dir(tmp_path) -> str:
    """Write data where client 1 has three surrogate keys, each with facts, plus two orphan facts."""
    fact_client_keys = [2, *[4] * 20, 9, 7, 5, None]
    return write_tables(
        tmp_path / "data",
        dim_clients=[
            (key, client_id, f"row {key}", None, None, None)
            for key, client_id in zip((4, 9, 2, 7), "1112")
        ],
        stg_clients=[(1, "1", "New", None, None, RUN_DATE)],
        stg_products=[],
        fct_lapses=[
            (n, "P", key, None, 20260105, None, None, RUN_TIMESTAMP)
            for n, key in enumerate(fact_client_keys)
        ],
    )


def test_duplicate_dimension_rows_are_not_counted_as_superseded(spark, repeated_dir):
    report_df = dimensions.populate_dimensions(spark, repeated_dir).filter(
        "dimension = 'dim_clients'"
    )
    assert tuples(report_df) == [("dim_clients", 4, 1, 0, 0, 0, 3, 4)]


def test_repair_deduplicates_clients_without_orphaning_facts(
    spark, repeated_dir, warehouse_dir, as_on_a_cluster, monkeypatch
):
    tables = DIM_CLIENTS, FCT_LAPSES, CLIENT_AUDIT
    checks_before = get_rows_affected_by_check(spark, repeated_dir, warehouse_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="executor lost"):
        patch.setattr(repair, "archive_clients", fail)
        repair.repair_client_dimension(spark, repeated_dir, warehouse_dir)
    assert (
        get_rows_affected_by_check(spark, repeated_dir, warehouse_dir) == checks_before
    )

    report_df = repair.repair_client_dimension(spark, repeated_dir, warehouse_dir)
    assert sorted(tuples(report_df.select("client_key", *report_df.columns[-4:]))) == [
        (2, "ARCHIVED", 9, 1, 0),
        (4, "ARCHIVED", 9, 20, 0),
        (7, "KEPT", 7, 1, 1),
        (9, "KEPT", 9, 1, 22),
    ]
    assert checks_before[DUPLICATE_CLIENTS.name] == 1
    expected = checks_before | {
        DUPLICATE_CLIENTS.name: 0,
        "Null incomes post-imputation": 2,
    }
    assert get_rows_affected_by_check(spark, repeated_dir, warehouse_dir) == expected
    _, fact_rows, archived_rows = repaired_contents = read_table_contents(
        spark, warehouse_dir, *tables
    )
    assert sorted(row[0] for row in fact_rows.elements()) == list(range(25))
    assert sorted(row[2] for row in archived_rows.elements()) == ["row 2", "row 4"]
    repair.repair_client_dimension(spark, repeated_dir, warehouse_dir)
    assert read_table_contents(spark, warehouse_dir, *tables) == repaired_contents


def test_released_lapses_are_written_to_valid_table_once(
    spark, tiny_dir, warehouse_dir
):
    first_run_df = validation.release_quarantined_lapses(spark, tiny_dir, warehouse_dir)
    assert first_run_df.filter("released").count() > 0
    retry_df = validation.retry_quarantined_lapses(spark, warehouse_dir, warehouse_dir)
    assert retry_df.filter("released OR reasons_before != reasons_after").count() == 0
    quarantined_rows = row_multiset(
        read_table(spark, warehouse_dir, INVALID_LAPSES).drop("reasons")
    )
    valid_rows = row_multiset(read_table(spark, warehouse_dir, VALID_LAPSES))
    assert valid_rows + quarantined_rows == row_multiset(
        read_table(spark, tiny_dir, RAW_LAPSES)
    )


def test_incremental_runs_load_late_files_and_rows_once(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    paths = {
        name: tmp_path / f"our {name}" for name in ("clients", "products", "lapses")
    }
    paths["products"].write_text("banner\nA|Basic|Entry|Active\n")

    def write_landing_files(
        file_name: str, landed_at, clients_csv: str, lapse_rows: list[tuple]
    ) -> None:
        for feed_dir in (paths["clients"], paths["lapses"]):
            feed_dir.mkdir(exist_ok=True)
        (paths["clients"] / file_name).write_text(clients_csv)
        os.utime(paths["clients"] / file_name, (landed_at.timestamp(),) * 2)
        pq.write_table(
            arrow_table("raw_lapses", lapse_rows), paths["lapses"] / file_name
        )

    def run_incremental_load(day: int) -> list[tuple]:
        options = {name: str(path) for name, path in paths.items()}
        options["run_time"] = utc(2026, 2, day)
        run_log_df = incremental.load_new_input(
            spark, str(tmp_path), warehouse_dir, **options
        )
        return [row[1:8] for row in sorted(tuples(run_log_df))]

    with pytest.raises(FileNotFoundError, match="client_files"):
        run_incremental_load(1)
    assert not Path(warehouse_dir).exists()

    dated_row, undated_row = (
        ("1", "a", day, "P", Decimal(5), None, RUN_TIMESTAMP)
        for day in (RUN_DATE, None)
    )
    write_landing_files(
        "first",
        RUN_TIMESTAMP,
        "client_id,income\n1,10\n1,20\n",
        [dated_row, undated_row],
    )
    assert run_incremental_load(1) == [(2, 2, 1, 1, 1, 1, 5)]
    (initial_facts,) = read_table_contents(spark, warehouse_dir, FCT_LAPSES)

    old_timestamp = utc(2025, 1, 1)
    write_landing_files(
        "late",
        old_timestamp,
        "client_id\n2\n",
        [("2", "A", RUN_DATE, "Q", None, None, old_timestamp), undated_row],
    )
    write_landing_files("empty", old_timestamp, "", [])
    assert run_incremental_load(1) == [(2, 2, 1, 1, 1, 1, 5)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="executor lost"):
        patch.setattr(incremental, "log_checks", fail)
        run_incremental_load(2)
    assert run_incremental_load(2)[1:] == [(2, 2, 2, 1, 2, 1, 10)]
    tables = FCT_LAPSES, UNMERGED_LAPSES, STG_CLIENTS, STG_PRODUCTS, STG_LAPSES
    merged_facts, *other_contents = read_table_contents(spark, warehouse_dir, *tables)
    assert initial_facts < merged_facts and [
        rows.total() for rows in other_contents
    ] == [2, 1, 0, 2]
    assert run_incremental_load(3)[2:] == [(0, 0, 2, 1, 2, 1, 15)]


def test_failed_cleaning_run_leaves_tables_unchanged(
    spark, awkward_dir, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(runs, "log_checks", fail)
    with pytest.raises(OSError, match="executor lost"):
        runs.clean_and_check_warehouse(spark, awkward_dir, warehouse_dir)
    tables = STG_PRODUCTS, *WAREHOUSE_TABLES[1:]
    assert read_table_contents(spark, warehouse_dir, *tables) == read_table_contents(
        spark, awkward_dir, *tables
    )
