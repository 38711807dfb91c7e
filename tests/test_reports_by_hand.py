"""Tests for the reports on small tables with hand-computed expected results."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from lapsemart.reports import clients, integrity, lapses, policies, preload
from tests.support import row_multiset, tuples, utc, write_tables

LOADED_AT = utc(2026, 1, 1)
RUN_DATE = date(2026, 1, 5)


def make_fact_row(
    lapse_id,
    client_key,
    product_key,
    date_key,
    premium=None,
    status="Lapsed",
    policy="P",
) -> tuple:
    amount = None if premium is None else Decimal(premium)
    return (
        lapse_id,
        policy,
        client_key,
        product_key,
        date_key,
        amount,
        status,
        LOADED_AT,
    )


@pytest.fixture(scope="module")
def star_dir(tmp_path_factory) -> str:
    """Write a star schema with four facts in the view and one orphan fact per dimension.

    6 January 2024 is a Saturday.
    """
    return write_tables(
        tmp_path_factory.mktemp("star"),
        dim_clients=[
            (1, "a", "Ann", Decimal("19999.99"), "North", False),
            (2, "b", "Bo", None, None, None),
            (3, "c", "Cy", Decimal(900_000), "North", False),
        ],
        dim_products=[(1, "X", "Ex", "Entry", True), (2, "Y", "Wy", "Entry", False)],
        fct_lapses=[
            make_fact_row(1, 1, 1, 20240102, 10, "Pending"),
            make_fact_row(2, 1, 2, 20240106, 20, " lapsed"),
            make_fact_row(3, 1, 1, 20250106, None, "LAPSED"),
            make_fact_row(4, 2, 1, 20240131, 5, "Pending", policy="Q"),
            make_fact_row(5, 9, 1, 20240102, 1, policy=None),
            make_fact_row(6, 2, None, 20240102, 1, status=" "),
            make_fact_row(7, 2, 1, 20250230, 1),
        ],
        client_audit=[
            (1, "a", "Old", Decimal(1), "South", "ARCHIVED", "", utc(2024, 1, 6)),
            (
                2,
                "a",
                "Newer",
                Decimal(2),
                "West",
                "ARCHIVED",
                "",
                utc(2024, 1, 6, 0, 0, 0, 1),
            ),
        ],
        stg_clients=[
            (1, "a", "Anne", "19999.99", "North", RUN_DATE),
            (2, "a", "Ann", "19999.994", None, RUN_DATE),
            (3, "d", " Di", "lots", "", RUN_DATE),
            (4, "e", None, " ", "north", RUN_DATE),
        ],
        stg_products=[
            (1, " x", "Ex", "Plus", "active", RUN_DATE),
            (2, "z", None, None, None, RUN_DATE),
        ],
        raw_lapses=[
            ("a", "x", RUN_DATE, "P", Decimal(1), None, LOADED_AT),
            ("a", "Z", RUN_DATE, "P", Decimal(2), None, LOADED_AT),
            ("d", "W", RUN_DATE, "P", Decimal(4), None, LOADED_AT),
            ("e", "X", RUN_DATE, "P", None, None, LOADED_AT),
            ("f", "W", None, "P", Decimal(8), None, LOADED_AT),
        ],
    )


EXPECTED_ROWS_BY_REPORT = {
    lapses.monthly_lapse_mart: [
        (2024, 1, "North", "Entry", 2, 1, 1, 30, 1, 1, 0),
        (2024, 1, None, "Entry", 1, 1, 1, 5, 0, 0, 1),
        (2025, 1, "North", "Entry", 1, 1, 1, 0, 0, 0, 0),
    ],
    lapses.product_lapse_share: [
        (1, "X", "Entry", True, 3, 15, Decimal("7.5"), 0.75, 1),
        (2, "Y", "Entry", False, 1, 20, 20, 0.25, 2),
    ],
    lapses.lapse_year_over_year: [
        ("X", 2025, 1, 1, 0, 2, 15, -0.5),
        ("X", 2026, 1, 0, 0, 1, 0, -1.0),
        ("Y", 2025, 1, 0, 0, 1, 20, -1.0),
    ],
    clients.lapse_rate_by_income_band: [
        (10_000, False, 1, 1, 3, 30, 1.0),
        (200_000, True, 1, 1, 1, 5, 1.0),
        (200_000, False, 1, 0, 0, 0, 0.0),
    ],
    clients.client_lapse_history: [
        (1, "a", date(2024, 1, 2), 1, None, 10),
        (2, "a", date(2024, 1, 6), 2, 4, 30),
        (3, "a", date(2025, 1, 6), 3, 366, 30),
        (4, "b", date(2024, 1, 31), 1, None, 5),
    ],
    # A version archived exactly at midnight is not effective on that day; one archived just after is.
    clients.lapses_with_client_as_of: [
        (1, "a", date(2024, 1, 2), 1, 1, "South"),
        (2, "a", date(2024, 1, 6), 2, 2, "West"),
        (3, "a", date(2025, 1, 6), None, Decimal("19999.99"), "North"),
        (4, "b", date(2024, 1, 31), None, None, None),
        (6, "b", date(2024, 1, 2), None, None, None),
    ],
    integrity.orphan_fact_rows: [
        (5, None, 9, 1, 20240102, 1, True, False, False),
        (6, "P", 2, None, 20240102, 1, False, True, False),
        (7, "P", 2, 1, 20250230, 1, False, False, True),
    ],
    integrity.reconcile_source_to_view: [
        (date(2026, 1, 1), "IN_VIEW", 1, 1, 0.25),
        (date(2026, 1, 1), "NO_PRODUCT", 1, 2, 0.25),
        (date(2026, 1, 1), "NO_CLIENT", 2, 4, 0.5),
        (None, "INVALID_DATE", 1, 8, 1.0),
    ],
    policies.policy_status_transitions: [
        ("PENDING", "LAPSED", 1, 0.5, 4.0),
        ("PENDING", None, 1, 0.5, None),
        ("LAPSED", None, 1, 1.0, None),
    ],
    preload.staging_quality_gate: [
        ("blank_income", "FAIL", 1, 4),
        ("duplicate_clients", "FAIL", 1, 4),
        ("unknown_client", "FAIL", 1, 5),
        ("unknown_product", "FAIL", 2, 5),
        ("invalid_date", "FAIL", 1, 5),
    ],
    preload.client_change_report: [("a", "province", "North", None, 2)],
    preload.product_change_report: [("X", "tier", "Entry", "Plus", 1, 5)],
    preload.clients_missing_from_staging: [
        (2, "b", "Bo", None, 3),
        (3, "c", "Cy", "North", 0),
    ],
    preload.late_arriving_clients: [
        ("d", 1, 4, LOADED_AT, None, "REJECTED"),
        ("e", 1, 0, LOADED_AT, RUN_DATE, "STAGED"),
        ("f", 1, 8, LOADED_AT, None, "UNKNOWN"),
    ],
}


@pytest.mark.parametrize(
    "report", EXPECTED_ROWS_BY_REPORT, ids=lambda report: report.__name__
)
def test_report_returns_expected_rows(spark, star_dir, report):
    assert row_multiset(report(spark, star_dir)) == Counter(
        EXPECTED_ROWS_BY_REPORT[report]
    )


def test_null_province_is_distinguished_from_subtotal(spark, star_dir):
    totals_df = lapses.lapse_subtotals(spark, star_dir).filter(
        "year = 2024 AND tier IS NULL"
    )
    assert row_multiset(totals_df.drop("year", "tier")) == Counter(
        [(1, "North", 2, 1, 30), (1, None, 1, 1, 5), (3, None, 3, 2, 35)]
    )


def test_trend_moving_average_handles_partial_windows(spark, star_dir):
    trend_df = lapses.daily_lapse_trend(spark, star_dir).filter("province = 'North'")
    daily_rows = sorted(
        tuples(trend_df.select("full_date", "avg_count_28d", "premium_ytd"))
    )
    assert len(daily_rows) == 1096
    expected_means = {
        1: 0,
        2: 1 / 2,
        6: 2 / 6,
        27: 2 / 27,
        28: 2 / 28,
        29: 2 / 28,
        30: 1 / 28,
        34: 0,
    }
    assert {day: daily_rows[day - 1][1] for day in expected_means} == expected_means
    assert [daily_rows[day - 1][2] for day in (1, 5, 366, 367)] == [0, 10, 30, 0]


def test_cohort_is_tracked_to_end_of_calendar(spark, star_dir):
    monthly_rows = sorted(tuples(clients.repeat_lapse_cohorts(spark, star_dir)))
    lapsed_by_offset = {0: 2, 12: 1}
    expected = [
        (
            date(2024, 1, 1),
            n,
            2,
            lapsed_by_offset.get(n, 0),
            lapsed_by_offset.get(n, 0) / 2,
        )
        for n in range(36)
    ]
    assert monthly_rows == expected


def test_column_profile_distinguishes_null_blank_and_padded_values(spark, star_dir):
    profile_df = preload.staging_column_profile(spark, star_dir).filter(
        "table_name = 'stg_clients'"
    )
    stats_by_column = {name: stats for _, name, *stats in tuples(profile_df)}
    assert stats_by_column["province"] == [4, 1, 1, 0, 3, 2, 5]
    assert stats_by_column["name"] == [4, 1, 0, 1, 3, 3, 4]


def test_tie_at_rank_ten_is_broken_by_lowest_client_key(spark, tmp_path):
    premiums = dict(zip(range(12, 0, -1), [*range(20, 11, -1), 5, 5, 5]))
    data_dir = write_tables(
        tmp_path,
        dim_clients=[(key, str(key), None, None, "North", None) for key in premiums],
        dim_products=[(1, "X", None, None, True)],
        fct_lapses=[
            make_fact_row(key, key, 1, 20240102, premium)
            for key, premium in premiums.items()
        ],
    )
    top_clients_df = clients.top_clients_by_premium(spark, data_dir).select(
        "premium_rank", "client_key"
    )
    assert sorted(tuples(top_clients_df)) == list(
        enumerate([12, 11, 10, 9, 8, 7, 6, 5, 4, 1], 1)
    )


def test_p95_delay_uses_nearest_rank(spark, tmp_path):
    delays_by_month = {1: [-1, *[0] * 9, *[1] * 8, 7, 8], 2: [*[0] * 17, 7, 8]}
    rows = [
        (
            None,
            None,
            date(2026, month, 10),
            None,
            None,
            None,
            utc(2026, month, 10 + delay, 23, 59),
        )
        for month, delays in delays_by_month.items()
        for delay in delays
    ]
    months_df = integrity.lapse_arrival_delays(
        spark, write_tables(tmp_path, raw_lapses=rows)
    )
    assert sorted(tuples(months_df)) == [
        (date(2026, 1, 1), 20, 1, 1, 0.5, 7, 8),
        (date(2026, 2, 1), 19, 0, 1, 0.0, 8, 8),
    ]


def test_incident_stays_open_until_check_passes(spark, tmp_path):
    run_times = [LOADED_AT + timedelta(day_offset) for day_offset in range(6)]
    log_rows = [
        (
            check_id,
            "Check",
            run_times[check_id],
            "FAIL" if failed_count else "PASS",
            failed_count,
            "",
        )
        for check_id, failed_count in enumerate([0, 7, 3, 0, 0, 2])
    ]
    incidents_df = integrity.quality_incidents(
        spark, write_tables(tmp_path, quality_log=log_rows)
    )
    assert sorted(tuples(incidents_df)) == [
        ("Check", 1, run_times[1], run_times[2], 2, 7, run_times[3]),
        ("Check", 5, run_times[5], run_times[5], 1, 2, None),
    ]


def test_policy_status_carries_forward_until_next_event(spark, tmp_path):
    events = [
        make_fact_row(1, None, None, 20261005, 1, "Brief"),
        make_fact_row(2, None, None, 20261005, 2, "Pending"),
        make_fact_row(3, None, None, 20261231, 4, "Lapsed"),
        make_fact_row(4, None, None, 20261130, 8, "lapsed ", policy="Q"),
        make_fact_row(5, None, None, 20261201, None, "Lapsed", policy="Q"),
    ]
    snapshot_df = policies.policy_month_end_snapshot(
        spark, write_tables(tmp_path, fct_lapses=events)
    )
    assert snapshot_df.count() == 3 * 36
    assert sorted(tuples(snapshot_df.filter("opening_count + closing_count > 0"))) == [
        (date(2026, 10, 31), "PENDING", 0, 1, 0, 1, 2),
        (date(2026, 11, 30), "LAPSED", 0, 1, 0, 1, 8),
        (date(2026, 11, 30), "PENDING", 1, 0, 0, 1, 2),
        (date(2026, 12, 31), "LAPSED", 1, 1, 0, 2, 4),
        (date(2026, 12, 31), "PENDING", 1, 0, 1, 0, 0),
    ]
