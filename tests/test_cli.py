"""Tests for running jobs by name from the CLI."""

from __future__ import annotations

import inspect

import pytest

from lapsemart.cli import build_parser, main
from lapsemart.jobs import JOBS
from tests.support import tuples, utc


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert inspect.getdoc(JOBS[name]).split()[0] in capsys.readouterr().out


def test_jobs_can_be_chained_through_a_warehouse(
    spark, awkward_dir, warehouse_dir, tmp_path
):
    warehouse_args = ["--warehouse-dir", warehouse_dir]
    main(["load_all_staging", awkward_dir, *warehouse_args])
    main(["populate_dimensions", warehouse_dir, *warehouse_args])
    main(["impute_client_income", warehouse_dir, *warehouse_args, "--min-known", "1"])
    check_args = [
        "--run-time",
        "2026-03-01T02:00",
        "--output",
        str(tmp_path / "checks"),
    ]
    main(["run_quality_checks", warehouse_dir, *warehouse_args, *check_args])
    checks_df = spark.read.parquet(str(tmp_path / "checks")).select(
        "status", "check_timestamp"
    )
    assert tuples(checks_df) == [("PASS", utc(2026, 3, 1, 2))] * 5


def test_streaming_job_accepts_files_per_batch_and_prints_result(
    spark, awkward_dir, capsys
):
    main(["stream_daily_lapse_totals", awkward_dir, "--files-per-batch", "1"])
    assert "late_count" in capsys.readouterr().out
