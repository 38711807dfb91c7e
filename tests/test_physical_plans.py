"""Tests for the physical plan properties that determine how jobs scale to large tables."""

from __future__ import annotations

import re

import pytest

from lapsemart.jobs import JOBS
from lapsemart.operators.similarity import find_pairs_within_one_edit
from lapsemart.plans.facts import build_lapse_fact
from lapsemart.plans.views import analytical_lapses_view
from lapsemart.reports.clients import top_clients_by_premium
from lapsemart.reports.integrity import lapse_arrival_delays
from lapsemart.reports.lapses import daily_lapse_trend
from lapsemart.reports.policies import policy_status_transitions

REPORT_JOB_NAMES = [name for name, job in JOBS.items() if ".reports." in job.__module__]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORT_JOB_NAMES)
def test_reports_avoid_cross_joins_and_python_udfs(spark, tiny_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, tiny_dir))
    assert "Scan parquet" in plan
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    plan = plan_of(lapse_arrival_delays(spark, tiny_dir))
    assert "GreaterThanOrEqual(lapse_date,2024-01-01)" in plan
    assert "ReadSchema: struct<lapse_date:date,received_at:timestamp>" in plan


def test_large_dimensions_are_salted_not_broadcast(
    spark, tiny_dir, plan_of, as_on_a_cluster
):
    plan = plan_of(daily_lapse_trend(spark, tiny_dir))
    broadcasts = re.findall(r"\) BroadcastExchange\nInput.*", plan)
    assert len(broadcasts) == 1 and "full_date" in broadcasts[0]
    assert re.search(r"hashpartitioning\(client_key#\w+, _salt", plan)
    assert "GreaterThanOrEqual(lapse_date_key,20240101)" in plan
    assert "ReadSchema: struct<client_key:bigint,province:string>" in plan
    assert "policy_id" not in plan


def test_top_n_ranking_uses_partial_window_group_limit(spark, tiny_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        top_clients_by_premium(spark, tiny_dir)
    )


def test_policy_windows_share_one_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(policy_status_transitions(spark, tiny_dir))
    assert plan.count("hashpartitioning(policy_id") == 1


def test_filters_are_pushed_down_through_salted_view(
    spark, tiny_dir, plan_of, as_on_a_cluster
):
    view_df = analytical_lapses_view(spark, tiny_dir)
    plan = plan_of(view_df.filter("policy_id = 'P' AND province = 'North'"))
    assert "_salt" in plan
    assert "EqualTo(policy_id,P)" in plan and "EqualTo(province,North)" in plan


def test_view_date_filter_uses_dynamic_partition_pruning(
    spark, tiny_dir, warehouse_dir, plan_of
):
    build_lapse_fact(spark, tiny_dir, warehouse_dir)
    view_df = analytical_lapses_view(spark, tiny_dir, warehouse_dir)
    assert "dynamicpruningexpression(month_key" in plan_of(
        view_df.filter("year = 2025")
    )


def test_fuzzy_match_does_not_broadcast_exploded_rows(spark, plan_of):
    names = [(1, 0, "marta"), (2, 0, "marty"), (3, 0, "martha"), (4, 0, "magda")]
    df = spark.createDataFrame(names, "key int, block int, name string")
    pairs_df = find_pairs_within_one_edit(df, "key", ["block"], "name")
    joins = re.findall(r"\) (\w+Join)\nLeft keys \[\d\]: \[hash#", plan_of(pairs_df))
    assert joins == ["SortMergeJoin", "SortMergeJoin"]
    assert sorted(pairs_df.select("a.key", "b.key", "distance").collect()) == [
        (1, 2, 1),
        (1, 3, 1),
    ]
