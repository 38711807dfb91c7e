"""Tests for the warehouse state produced by load jobs and their behaviour on reruns."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from lapsemart.operators import row_ids
from lapsemart.plans import backfill, cleaning, dimensions, facts, validation
from lapsemart.plans.backfill_sql import DELIVERY_REPORT
from lapsemart.plans.quality import run_quality_checks
from lapsemart.plans.views import quality_summary
from lapsemart.sources import scratch
from lapsemart.sources.warehouse import open_warehouse, read_table
from lapsemart.tables import (
    DIM_CLIENTS,
    LAPSES_BY_MONTH,
    QUALITY_LOG,
    RAW_LAPSES,
    REJECTED_CLIENTS,
    REJECTED_PRODUCTS,
    REMOVED_CLIENT_ROWS,
    STG_CLIENTS,
    UNDATED_LAPSES,
    UNMERGED_LAPSES,
    VALID_LAPSES,
)
from tests import awkward
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    row_multiset,
    session_settings,
    tuples,
    utc,
    write_tables,
)

RUN_DATE = date(2026, 1, 5)
RUN_TIMESTAMP = utc(2026, 1, 5, 12)


@pytest.mark.parametrize(
    "job",
    [
        dimensions.build_dim_date,
        dimensions.build_dim_clients,
        dimensions.build_dim_products,
        cleaning.impute_client_income,
        facts.refresh_late_lapse_months,
        backfill.replay_client_batches,
    ],
    ids=lambda job: job.__name__,
)
def test_load_is_idempotent(spark, awkward_dir, warehouse_dir, job):
    first_run = row_multiset(job(spark, awkward_dir, warehouse_dir))
    assert row_multiset(job(spark, awkward_dir, warehouse_dir)) == first_run


def test_fact_merge_is_idempotent(spark, awkward_dir, warehouse_dir):
    first_run = row_multiset(
        facts.merge_lapse_fact(
            spark, awkward_dir, warehouse_dir, run_time=RUN_TIMESTAMP
        )
    )
    assert (
        row_multiset(
            facts.merge_lapse_fact(
                spark, awkward_dir, warehouse_dir, run_time=RUN_TIMESTAMP
            )
        )
        == first_run
    )
    rejected_df = read_table(spark, warehouse_dir, UNMERGED_LAPSES)
    source_rows = awkward.tables()["raw_lapses"]
    assert row_multiset(rejected_df.drop("reasons")) == Counter(
        row for row in source_rows if None in row[2:4]
    )
    assert ("MISSING_POLICY", "MISSING_DATE") in {
        row[-1] for row in tuples(rejected_df)
    }


def test_large_merge_rewrites_only_affected_partitions(
    spark, tmp_path, warehouse_dir, as_on_a_cluster
):
    def write_batch(name: str, *lapses: tuple) -> str:
        rows = [
            (None, None, day, "P", Decimal(premium), None, RUN_TIMESTAMP)
            for day, premium in lapses
        ]
        return write_tables(tmp_path / name, raw_lapses=rows)

    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    first_batch_dir = write_batch(
        "first", (january, 1), (RUN_DATE, 2), (february, 3), (None, 4)
    )
    initial_df = facts.build_lapse_fact(spark, first_batch_dir, warehouse_dir)
    files_before = set(initial_df.inputFiles())
    ids = dict(tuples(initial_df.select("premium_amount", "lapse_id")))
    second_batch_dir = write_batch("second", (RUN_DATE, 5), (date(2026, 3, 1), 6))
    merged_df = facts.merge_lapse_fact(spark, second_batch_dir, warehouse_dir)

    unchanged_partitions = {
        Path(file).parent.name for file in files_before & set(merged_df.inputFiles())
    }
    assert unchanged_partitions == {
        "month_key=202602",
        "month_key=__HIVE_DEFAULT_PARTITION__",
    }
    *existing_rows, (_, inserted_premium) = sorted(
        tuples(merged_df.select("lapse_id", "premium_amount"))
    )
    assert (dict(existing_rows), inserted_premium) == (
        {ids[1]: 1, ids[2]: 5, ids[3]: 3, ids[4]: 4},
        6,
    )


def test_many_identical_rows_are_distributed_and_written_once(
    spark, tmp_path, warehouse_dir, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(row_ids, "_COPIES_PER_LOT", 70)
    data_dir = write_tables(
        tmp_path,
        raw_lapses=[("1", "A", RUN_DATE, "P", None, None, RUN_TIMESTAMP)] * 3000,
    )
    ids = row_multiset(facts.build_lapse_fact(spark, data_dir).select("lapse_id"))
    assert len(ids) == 3000 and min(ids) > (0,)

    monkeypatch.setattr(row_ids, "_BYTES_PER_SLICE", 50)
    monkeypatch.setattr(scratch, "scratch_path", None)
    fact_df = facts.build_lapse_fact(spark, data_dir, warehouse_dir)
    assert (
        row_multiset(fact_df.select("lapse_id")) == ids
        and len(fact_df.inputFiles()) > 4
    )
    assert (
        row_multiset(
            facts.merge_lapse_fact(spark, data_dir, warehouse_dir).select("lapse_id")
        )
        == ids
    )


def test_repopulating_dimensions_inserts_no_rows(spark, awkward_dir, warehouse_dir):
    dimensions.populate_dimensions(spark, awkward_dir, warehouse_dir)
    rerun_stats = dimensions.populate_dimensions(
        spark, awkward_dir, warehouse_dir
    ).collect()
    assert all(
        row.rows_inserted == 0 and row.rows_before == row.rows_after
        for row in rerun_stats
    )


def test_no_dimension_is_published_if_one_fails(
    spark, awkward_dir, warehouse_dir, monkeypatch
):
    def raise_disk_full(load):
        raise OSError("disk full")

    monkeypatch.setattr(dimensions, "complete_calendar", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        dimensions.populate_dimensions(spark, awkward_dir, warehouse_dir)
    clients_df = read_table(spark, warehouse_dir, DIM_CLIENTS).drop("origin")
    assert row_multiset(clients_df) == Counter(awkward.tables()["dim_clients"])


def test_dim_date_range_and_padding_are_configurable(spark, empty_dir):
    dates_df = dimensions.build_dim_date(
        spark,
        empty_dir,
        first_day=date(2027, 12, 31),
        last_day=date(2028, 1, 1),
        pad=False,
    )
    months = sorted(tuples(dates_df.select("date_key", "month_name")))
    assert months == [(20271231, "December"), (20280101, "January")]


def test_invalid_row_is_quarantined_and_older_valid_row_is_loaded(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_tables(
        tmp_path,
        dim_clients=[(5, "1", "Stored", Decimal(9), "North", True)],
        stg_clients=[
            (1, "1", None, "1.005", "South", RUN_DATE),
            (2, "1", "Newer", "N/A", "South", RUN_DATE),
            (3, " ", "Nobody", "1", "South", RUN_DATE),
        ],
        stg_products=[(1, "  ", " Plan ", None, None, RUN_DATE)],
    )
    for _ in range(2):
        dimensions.populate_dimensions(spark, data_dir, warehouse_dir)
    clients_df = read_table(spark, warehouse_dir, DIM_CLIENTS).drop("origin")
    assert tuples(clients_df) == [(5, "1", None, Decimal("1.01"), "South", False)]
    rejected_df = read_table(spark, warehouse_dir, REJECTED_CLIENTS)
    assert sorted(tuples(rejected_df.select("origin.seq", "income", "reason"))) == [
        (2, "N/A", "INVALID_INCOME"),
        (3, "1", "MISSING_CLIENT_ID"),
    ]
    rejected_df = read_table(spark, warehouse_dir, REJECTED_PRODUCTS).select(
        "product_name", "reason"
    )
    assert tuples(rejected_df) == [(" Plan ", "MISSING_PRODUCT_CODE")]


def test_deduplication_accounts_for_every_staged_row(spark, awkward_dir, warehouse_dir):
    deduplicated_df = cleaning.deduplicate_clients(spark, awkward_dir, warehouse_dir)
    retained_seqs = row_multiset(
        read_table(spark, warehouse_dir, STG_CLIENTS).select("seq")
    )
    removed_seqs = row_multiset(
        read_table(spark, warehouse_dir, REMOVED_CLIENT_ROWS).select("seq")
    )
    rejected_seqs = row_multiset(
        read_table(spark, warehouse_dir, REJECTED_CLIENTS).select("origin.seq")
    )
    staged_seqs = row_multiset(
        read_table(spark, awkward_dir, STG_CLIENTS).select("seq")
    )
    assert retained_seqs == row_multiset(deduplicated_df.select("seq"))
    assert retained_seqs + removed_seqs + rejected_seqs == staged_seqs


def test_validation_accounts_for_every_lapse(spark, awkward_dir, warehouse_dir):
    invalid_df = validation.validate_raw_lapses(spark, awkward_dir, warehouse_dir).drop(
        "reasons"
    )
    valid_df = read_table(spark, warehouse_dir, VALID_LAPSES)
    assert row_multiset(valid_df) + row_multiset(invalid_df) == Counter(
        awkward.tables()["raw_lapses"]
    )


def test_fact_ids_do_not_depend_on_source_order(
    spark, awkward_dir, tmp_path, warehouse_dir
):
    tables = awkward.tables()
    random.Random(4).shuffle(tables["raw_lapses"])
    shuffled_dir = write_tables(tmp_path, **tables)
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        shuffled = row_multiset(
            facts.build_lapse_fact(spark, shuffled_dir, run_time=RUN_TIMESTAMP)
        )
    assert (
        row_multiset(
            facts.build_lapse_fact(
                spark, awkward_dir, warehouse_dir, run_time=RUN_TIMESTAMP
            )
        )
        == shuffled
    )
    assert list(
        Path(warehouse_dir).glob("fct_lapses/load=*/month_key=202402/*.parquet")
    )


def test_duplicate_client_fails_quality_check_without_duplicating_facts(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_tables(
        tmp_path,
        dim_clients=[(key, "1", None, Decimal(1), None, False) for key in (4, 9, 2)],
        raw_lapses=[("1", "A", RUN_DATE, "P", Decimal(1), "Lapsed", RUN_TIMESTAMP)],
    )
    fact_df = facts.build_lapse_fact(spark, data_dir, warehouse_dir)
    assert tuples(fact_df.select("client_key")) == [(9,)]
    failed_checks_df = run_quality_checks(spark, data_dir, warehouse_dir).filter(
        "status = 'FAIL'"
    )
    assert sorted(tuples(failed_checks_df.select("description"))) == [
        ("Found 1 duplicate client records",),
        ("Found 1 facts with invalid product_key",),
    ]


def test_incremental_load_does_not_rewrite_existing_files(
    spark, tiny_dir, warehouse_dir
):
    def get_file_mtimes() -> dict[Path, int]:
        paths = Path(warehouse_dir, LAPSES_BY_MONTH.name).rglob("*.parquet")
        return {path: path.stat().st_mtime_ns for path in paths}

    warehouse = open_warehouse(spark, tiny_dir, warehouse_dir, inputs=[RAW_LAPSES])
    with warehouse.load() as load:
        facts.append_received_lapses(load, until=facts.LATE_ARRIVAL_CUTOFF)
    mtimes_before = get_file_mtimes()
    months = facts.refresh_late_lapse_months(spark, tiny_dir, warehouse_dir).collect()

    assert mtimes_before.items() <= get_file_mtimes().items()
    affected_partitions = {
        f"month_key={month.lapse_month:%Y%m}" for month in months if month.touched
    }
    assert {
        path.parent.name for path in get_file_mtimes().keys() - mtimes_before.keys()
    } == affected_partitions
    assert 0 < len(affected_partitions) < len(months)
    stored_rows = row_multiset(
        warehouse.read(LAPSES_BY_MONTH).select(*RAW_LAPSES.columns)
    )
    assert stored_rows + row_multiset(warehouse.read(UNDATED_LAPSES)) == row_multiset(
        warehouse.read(RAW_LAPSES)
    )


def test_rows_arriving_between_refreshes_are_appended(spark, tmp_path, warehouse_dir):
    lapses = []
    for hour in (1, 2):
        lapses.append(
            (None, None, RUN_DATE, "P", Decimal(hour), None, utc(2026, 1, 6, hour))
        )
        data_dir = write_tables(tmp_path / "data", raw_lapses=lapses)
        months_df = facts.refresh_late_lapse_months(spark, data_dir, warehouse_dir)
    assert tuples(months_df) == [(date(2026, 1, 1), 2, 0, False, Decimal(3))]


def test_backfill_matches_sequential_batch_loads(
    spark, awkward_dir, tmp_path, warehouse_dir
):
    sequential_warehouse = open_warehouse(
        spark, awkward_dir, str(tmp_path / "stepwise"), stored=[DIM_CLIENTS]
    )
    staged_df = read_table(spark, awkward_dir, STG_CLIENTS)
    for (batch_date,) in sorted(set(tuples(staged_df.select("batch_date")))):
        with sequential_warehouse.load() as load:
            dimensions.CLIENTS.apply(
                load, staged_df.filter(staged_df.batch_date == batch_date)
            )
    backfill.replay_client_batches(spark, awkward_dir, warehouse_dir)
    replayed_df = read_table(spark, warehouse_dir, DIM_CLIENTS)
    assert row_multiset(replayed_df.drop("origin")) == row_multiset(
        sequential_warehouse.read(DIM_CLIENTS).drop("origin")
    )


def test_resumed_backfill_skips_committed_batches(
    spark, awkward_dir, warehouse_dir, monkeypatch
):
    attempts = []
    original_apply = backfill.apply_deliveries

    def fail_once(load, days):
        attempts.append(days)
        original_apply(load, days)
        if len(attempts) == 2:
            raise OSError("connection lost")

    monkeypatch.setattr(backfill, "apply_deliveries", fail_once)
    with pytest.raises(OSError, match="connection lost"):
        backfill.replay_client_batches(
            spark, awkward_dir, warehouse_dir, deliveries_per_load=2
        )
    report_df = backfill.replay_client_batches(spark, awkward_dir, warehouse_dir)
    assert attempts == [awkward.DATES[:2], awkward.DATES[2:4], awkward.DATES[2:4]]
    assert_matches_sql(report_df, awkward_dir, DELIVERY_REPORT)


def test_quality_log_appends_and_summary_shows_latest_run(
    spark, empty_dir, warehouse_dir
):
    first_run = row_multiset(
        run_quality_checks(spark, empty_dir, warehouse_dir, run_time=utc(2026, 1, 1))
    )
    quality_summary(spark, empty_dir, warehouse_dir)
    second_run = row_multiset(
        run_quality_checks(spark, empty_dir, warehouse_dir, run_time=RUN_TIMESTAMP)
    )
    log_rows = row_multiset(read_table(spark, warehouse_dir, QUALITY_LOG))
    assert log_rows == first_run + second_run
    assert sorted(check_id for check_id, *_ in log_rows) == list(range(1, 11))
    summary_df = spark.sql("SELECT status, check_timestamp FROM vw_quality_summary")
    assert tuples(summary_df) == [("PASS", RUN_TIMESTAMP)] * 5
