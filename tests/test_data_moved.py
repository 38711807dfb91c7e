"""Tests for the volume of data that loads shuffle and store."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from lapsemart.plans import facts
from lapsemart.plans.views import analytical_lapses_view
from lapsemart.tables import RAW_LAPSES
from tests.support import session_settings, utc, write_tables


@pytest.fixture
def run(capsys):
    """Provide a function that collects a DataFrame and returns its rows and shuffle row counts."""

    def collect_with_shuffle_counts(df) -> tuple[list, list[float]]:
        rows = df.collect()
        df.explain("formatted")
        pattern = r"ShuffleQueryStage .*rowCount=([\d.E+]+).*\n.*- Exchange"
        return rows, [
            float(count) for count in re.findall(pattern, capsys.readouterr().out)
        ]

    return collect_with_shuffle_counts


def make_lapse_row(
    policy_id: str | None, client_id: str | None = "1", hour: int = 0, status="Lapsed"
) -> tuple:
    """Build a synthetic raw lapse row."""
    return (
        client_id,
        "A",
        date(2025, 3, 1),
        policy_id,
        Decimal(10),
        status,
        utc(2025, 3, 2, hour),
    )


def test_get_new_lapses_shuffles_only_hours_with_existing_and_new_rows(
    spark, run, as_on_a_cluster
):
    existing_rows = [make_lapse_row(f"P{i}", hour=i % 10) for i in range(500)]
    new_rows = [
        existing_rows[0],
        make_lapse_row("late"),
        *(make_lapse_row(f"Q{i}", hour=11) for i in range(300)),
    ]
    source_df, target_df = (
        spark.createDataFrame(r, RAW_LAPSES.schema)
        for r in (existing_rows + new_rows, existing_rows)
    )
    rows, shuffle_counts = run(facts.get_new_lapses(source_df, target_df))
    assert Counter(row.policy_id for row in rows) == Counter(row[3] for row in new_rows)
    assert 0 < sum(shuffle_counts) <= 52 + 50


def test_get_new_lapses_detects_changed_hour_with_same_row_count(spark):
    shared_values = date(2025, 3, 1), "P", None, None, None
    source_df, target_df = (
        spark.createDataFrame([(*ids, *shared_values)], RAW_LAPSES.schema)
        for ids in (("7", None), (None, "7"))
    )
    assert facts.get_new_lapses(source_df, target_df).collect() == source_df.collect()


def test_fact_counting_reuses_client_join_shuffle(spark, run):
    source_rows = [make_lapse_row(f"P{i}", str(i % 100)) for i in range(500)]
    source_rows += [
        source_rows[0],
        make_lapse_row("X", "unknown"),
        make_lapse_row("X", "other"),
        make_lapse_row("X", None),
    ]
    lapses_df = spark.createDataFrame(source_rows, RAW_LAPSES.schema)
    clients_df = spark.createDataFrame(
        [(key, str(key)) for key in range(100)], "client_key bigint, client_id string"
    )
    products_df = spark.range(1).selectExpr("id AS product_key", "'A' AS product_code")
    with session_settings(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    ):
        rows, shuffle_counts = run(
            facts.build_lapse_facts(lapses_df, clients_df, products_df, utc(2027, 1, 5))
        )
    assert len({row.lapse_id for row in rows}) == len(source_rows)
    assert Counter((row.policy_id, row.client_key) for row in rows) == Counter(
        (row[3], None if row[3] == "X" else int(row[0])) for row in source_rows
    )
    assert sum(count >= 500 for count in shuffle_counts) == 2


def test_view_joins_dates_and_products_after_fact_shuffle(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        fct_lapses=[(1, "P", 7, 1, 20250301, Decimal(10), "Lapsed", utc(2027, 1, 5))],
        dim_clients=[
            (key, str(key), f"name {key}", None, "North", False) for key in range(5000)
        ],
        dim_products=[(1, "A", "Basic", "Entry", True)],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        view_df = analytical_lapses_view(spark, data_dir)
        view_df.explain("formatted")
        (row,) = view_df.collect()
    assert (row.client_name, row.product_name, row.month_name) == (
        "name 7",
        "Basic",
        "March    ",
    )
    (fact_exchange,) = re.findall(
        r"\) Exchange\nInput.*lapse_id.*", capsys.readouterr().out
    )
    assert "product_name" not in fact_exchange and "month_name" not in fact_exchange
