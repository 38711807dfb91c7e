"""Test that loads are atomic and never modify existing data files."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from lapsemart.session import run_in_parallel
from lapsemart.sources import warehouse as storage
from lapsemart.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    short_lived_scratch,
)
from lapsemart.sources.warehouse import ConcurrentLoadError, Warehouse, open_warehouse
from lapsemart.streaming.sink import make_batch_writer
from lapsemart.tables import DIM_CLIENTS, QUALITY_LOG, STG_CLIENTS, Table
from tests.support import session_settings, tuples, write_tables

NUMBERS_TABLE = Table("numbers", {"id": "bigint", "label": "string"}, key=("id",))
OTHERS_TABLE = Table("others", {"id": "bigint", "reason": "string"})


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


def numbers(spark, ids, label):
    return spark.range(ids.start, ids.stop).select("id", lit(label).alias("label"))


def test_load_is_visible_only_after_publish(spark, warehouse):
    with warehouse.load() as load:
        assert load.replace(NUMBERS_TABLE, numbers(spark, range(3), "first")) == 3
    previous_df = warehouse.read(NUMBERS_TABLE)
    with warehouse.load() as load:
        load.replace(NUMBERS_TABLE, load.read(NUMBERS_TABLE).filter("id > 0"))
        assert (
            load.read(NUMBERS_TABLE).count(),
            warehouse.read(NUMBERS_TABLE).count(),
        ) == (2, 3)
    assert (warehouse.read(NUMBERS_TABLE).count(), previous_df.count()) == (2, 3)


def test_failed_load_leaves_tables_unchanged(spark, warehouse):
    with warehouse.load() as load:
        load.replace(NUMBERS_TABLE, numbers(spark, range(1), "first"))
    with pytest.raises(PySparkException, match="broken"), warehouse.load() as load:
        load.replace(NUMBERS_TABLE, numbers(spark, range(5), "second"))
        load.append(
            OTHERS_TABLE, spark.range(1).withColumn("reason", raise_error("broken"))
        )
    assert tuples(warehouse.read(NUMBERS_TABLE)) == [(0, "first")]
    assert not warehouse.snapshot().has(OTHERS_TABLE)


def test_concurrent_load_that_publishes_last_fails(spark, warehouse):
    with pytest.raises(ConcurrentLoadError), warehouse.load() as slow_load:
        slow_load.replace(NUMBERS_TABLE, numbers(spark, range(1), "slow"))
        with warehouse.load() as quick_load:
            quick_load.replace(NUMBERS_TABLE, numbers(spark, range(1), "quick"))
    assert tuples(warehouse.read(NUMBERS_TABLE)) == [(0, "quick")]


def test_upserts_apply_in_order_and_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_PENDING_UPSERTS", 2)
    expected, pending_counts = {}, []
    for start, label in enumerate(["e", "d", None, "b", "a"]):
        with warehouse.load() as load:
            load.upsert(NUMBERS_TABLE, numbers(spark, range(start, start + 3), label))
        expected |= dict.fromkeys(range(start, start + 3), label)
        assert sorted(tuples(warehouse.read(NUMBERS_TABLE))) == sorted(expected.items())
        pending_counts.append(len(load.folders(NUMBERS_TABLE)["upserts"]))
    assert pending_counts == [0, 1, 2, 1, 2]
    with warehouse.load() as load:
        load.compact(NUMBERS_TABLE)
    assert load.folders(NUMBERS_TABLE)["upserts"] == []
    assert sorted(tuples(warehouse.read(NUMBERS_TABLE))) == sorted(expected.items())


def test_small_batches_do_not_rewrite_base_files(spark, warehouse, as_on_a_cluster):
    write_batch = make_batch_writer(
        warehouse, "numbers", lambda load, df: load.upsert(NUMBERS_TABLE, df)
    )
    write_batch(numbers(spark, range(100), "stored"), 0)
    base_dirs = warehouse.snapshot().folders(NUMBERS_TABLE)["rows"]
    for batch_id in range(1, 21):
        write_batch(
            numbers(spark, range(batch_id, batch_id + 2), str(batch_id)).coalesce(1),
            batch_id,
        )
    assert warehouse.snapshot().folders(NUMBERS_TABLE)["rows"] == base_dirs
    labels = [label for _, label in sorted(tuples(warehouse.read(NUMBERS_TABLE)))]
    assert labels == ["stored", *map(str, range(1, 21)), "20", *["stored"] * 78]


def test_write_split_routes_each_row_to_one_table(spark, warehouse):
    df = numbers(spark, range(3), "fine").withColumn("reason", lit("odd"))
    with warehouse.load() as load:
        even, odd = load.write_split(
            NUMBERS_TABLE, OTHERS_TABLE, df, col("id") % 2 == 1
        )
        assert (load.replace(NUMBERS_TABLE, even), load.append(OTHERS_TABLE, odd)) == (
            2,
            1,
        )
    assert sorted(tuples(warehouse.read(NUMBERS_TABLE))) == [(0, "fine"), (2, "fine")]
    assert tuples(warehouse.read(OTHERS_TABLE)) == [(1, "odd")]


def test_view_reflects_only_published_loads(spark, warehouse):
    with warehouse.load() as load:
        load.create(NUMBERS_TABLE)
    warehouse.create_view("all_numbers", lambda snapshot: snapshot.read(NUMBERS_TABLE))
    with warehouse.load() as load:
        load.append(NUMBERS_TABLE, numbers(spark, range(4), "new"))
        assert tuples(spark.sql("SELECT count(*) FROM all_numbers")) == [(0,)]
    assert tuples(spark.sql("SELECT count(*) FROM all_numbers")) == [(4,)]


def test_saved_progress_is_discarded_after_another_load_is_published(spark, warehouse):
    run = warehouse.run("night/1")
    run.replace(NUMBERS_TABLE, numbers(spark, range(2), "halfway"))
    run.save_progress(["numbers"])
    resumed_run = warehouse.run("night/1")
    assert (resumed_run.finished_steps, resumed_run.run_time) == (
        ["numbers"],
        run.run_time,
    )
    assert resumed_run.read(NUMBERS_TABLE).count() == 2
    with warehouse.load() as load:
        load.create(OTHERS_TABLE)
    assert warehouse.run("night/1").finished_steps == []


def test_inputs_must_exist_but_stored_tables_are_created(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_tables(
        tmp_path / "data", dim_clients=[(1, "1", None, None, None, None)]
    )
    with pytest.raises(FileNotFoundError, match="stg_clients"):
        open_warehouse(spark, data_dir, warehouse_dir, inputs=[STG_CLIENTS])
    with pytest.raises(FileNotFoundError, match="no folder"):
        open_warehouse(spark, str(tmp_path / "mistyped"), warehouse_dir)
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, stored=[DIM_CLIENTS, QUALITY_LOG]
    )
    assert (
        warehouse.read(DIM_CLIENTS).count(),
        warehouse.read(QUALITY_LOG).count(),
    ) == (1, 0)


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    with (
        session_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}),
    ):
        files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_short_lived_scratch_cleans_up_only_its_own_files(spark):
    def get_data_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_data_dir(materialize(spark.range(1)))
    with short_lived_scratch(spark):
        (scoped_dir,) = run_in_parallel(
            spark, lambda: get_data_dir(materialize(spark.range(1)))
        )
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context))
