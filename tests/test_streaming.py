"""Test that streams produce the same tables regardless of batching, restarts and crashes."""

from __future__ import annotations

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapsemart.plans import staging_sql
from lapsemart.sources.warehouse import Warehouse, read_table
from lapsemart.streaming import lapse_feed, lapse_feed_sql, upserts, upserts_sql
from lapsemart.streaming.sink import Pace
from lapsemart.tables import REJECTED_CLIENTS, REJECTED_LINES, REJECTED_PRODUCTS
from tests import awkward
from tests.support import (
    arrow_table,
    assert_matches_sql,
    row_multiset,
    land_file,
    run_sql,
    read_source_rows,
    tuples,
    write_tables,
)

ONE_FILE_AT_A_TIME = Pace(files_per_batch=1)


@pytest.fixture
def landing(tmp_path) -> Path:
    tables = awkward.tables()
    dimensions = {name: tables[name] for name in ("dim_clients", "dim_products")}
    return Path(write_tables(tmp_path / "landing", **dimensions))


def write_split_to_landing(landing: Path, feed: str, part: int, parts: int = 3) -> None:
    """Write one random split of an edge-case table to the landing directory."""
    rows = awkward.tables()[feed]
    random.Random(5).shuffle(rows)
    (feed_dir := landing / f"{feed}.parquet").mkdir(exist_ok=True)
    pq.write_table(arrow_table(feed, rows[part::parts]), feed_dir / "_arriving")
    (feed_dir / "_arriving").rename(feed_dir / f"part-{part}.parquet")


def simulate_crash_before_commit(warehouse_dir: str, last_batch_id: int) -> str:
    """Copy the warehouse as if the stream crashed between batch publish and checkpoint commit."""

    def ignore_last_commit(directory: str, names: list[str]) -> list[str]:
        is_commit_log = Path(directory).name == "commits"
        return [str(last_batch_id), f".{last_batch_id}.crc"] if is_commit_log else []

    return shutil.copytree(
        warehouse_dir, f"{warehouse_dir}-crashed", ignore=ignore_last_commit
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (lapse_feed.stream_lapse_ingest, lapse_feed_sql.INGESTED_LAPSES),
        (lapse_feed.stream_daily_lapse_totals, lapse_feed_sql.DAILY_TOTALS),
        (lapse_feed.stream_quality_checks, lapse_feed_sql.ARRIVAL_CHECKS),
        (lapse_feed.stream_policy_status, lapse_feed_sql.POLICY_STATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_lapses_are_processed_exactly_once_across_batches_and_crash(
    spark, landing, awkward_dir, warehouse_dir, job, statement
):
    write_split_to_landing(landing, "raw_lapses", 0)
    write_split_to_landing(landing, "raw_lapses", 1)
    job(spark, str(landing), warehouse_dir, pace=ONE_FILE_AT_A_TIME)
    write_split_to_landing(landing, "raw_lapses", 2)
    result_df = job(
        spark,
        str(landing),
        simulate_crash_before_commit(warehouse_dir, 1),
        pace=ONE_FILE_AT_A_TIME,
    )
    assert_matches_sql(result_df, awkward_dir, statement)


def test_large_batches_are_deduplicated(spark, landing, awkward_dir, as_on_a_cluster):
    for part in range(2):
        write_split_to_landing(landing, "raw_lapses", part, parts=2)
    result_df = lapse_feed.stream_lapse_ingest(
        spark, str(landing), pace=ONE_FILE_AT_A_TIME
    )
    assert_matches_sql(result_df, awkward_dir, lapse_feed_sql.INGESTED_LAPSES)


def assert_keys_preserved(rows_before: list[tuple], rows_after: list[tuple]) -> None:
    keys = [row[0] for row in rows_after]
    assert len(set(keys)) == len(keys)
    assert {row[:2] for row in rows_before} < {row[:2] for row in rows_after}


def test_late_arriving_stale_client_record_does_not_overwrite(
    spark, landing, awkward_dir, warehouse_dir
):
    write_split_to_landing(landing, "stg_clients", 0)
    rows_before = tuples(
        upserts.stream_client_upsert(spark, str(landing), warehouse_dir)
    )
    write_split_to_landing(landing, "stg_clients", 1)
    write_split_to_landing(landing, "stg_clients", 2)
    recovery_dir = simulate_crash_before_commit(warehouse_dir, 0)
    clients_df = upserts.stream_client_upsert(
        spark, str(landing), recovery_dir, pace=ONE_FILE_AT_A_TIME
    )

    expected_sql = (
        f"SELECT * EXCLUDE (client_key) FROM ({upserts_sql.STREAMED_CLIENTS})"
    )
    assert_matches_sql(clients_df.drop("client_key"), awkward_dir, expected_sql)
    assert_keys_preserved(rows_before, tuples(clients_df))
    rejection_counts = row_multiset(
        read_table(spark, recovery_dir, REJECTED_CLIENTS).select("origin.seq")
    )
    assert set(rejection_counts.values()) == {1}


def test_handles_out_of_order_product_files(spark, landing, sample_dir, warehouse_dir):
    shutil.copyfile(
        f"{sample_dir}/dim_products.parquet", landing / "dim_products.parquet"
    )
    files = sorted(
        read_source_rows(sample_dir, "product_files"),
        key=lambda file: file["landed_at"],
    )
    results = []
    for file_batch in (files[len(files) // 2 :], files[: len(files) // 2]):
        for file in file_batch:
            land_file(landing / "product_files", file)
        results.append(upserts.stream_product_files(spark, str(landing), warehouse_dir))

    expected_sql = (
        f"SELECT * EXCLUDE (product_key) FROM ({upserts_sql.STREAMED_PRODUCTS})"
    )
    assert_matches_sql(results[1].drop("product_key"), sample_dir, expected_sql)
    assert_keys_preserved(*map(tuples, results))
    malformed = run_sql(
        sample_dir, f"FROM ({staging_sql.MALFORMED_LINES}) WHERE feed = 'products'"
    )
    assert row_multiset(
        read_table(spark, warehouse_dir, REJECTED_LINES)
    ) == row_multiset(malformed)
    assert read_table(spark, warehouse_dir, REJECTED_PRODUCTS).count() > 0


def test_stream_with_trigger_interval_picks_up_new_files(
    spark, landing, awkward_dir, warehouse_dir
):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while batch_id not in Warehouse(spark, warehouse_dir).snapshot().marks.values():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    write_split_to_landing(landing, "raw_lapses", 0, parts=2)
    with ThreadPoolExecutor() as pool:
        job = lapse_feed.stream_daily_lapse_totals
        pace = Pace(interval="200 milliseconds")
        totals_future = pool.submit(job, spark, str(landing), warehouse_dir, pace=pace)
        try:
            wait_for_batch(0)
            write_split_to_landing(landing, "raw_lapses", 1, parts=2)
            wait_for_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(totals_future.result(), awkward_dir, lapse_feed_sql.DAILY_TOTALS)
