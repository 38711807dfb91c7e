"""Tests for reading files from a landing directory and writing export files.

The malformed lines are synthetic test data.
"""

from __future__ import annotations

import csv
import hashlib
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from lapsemart.plans import files_sql, staging_sql
from lapsemart.plans.exports import sorted_client_export
from lapsemart.plans.files import (
    client_header_drift,
    convert_product_files,
    source_checksums,
)
from lapsemart.plans.staging import (
    load_all_staging,
    load_client_files,
    load_lapse_file,
    load_product_files,
    quarantine_malformed_lines,
)
from lapsemart.sources import landing
from lapsemart.sources.warehouse import read_table
from lapsemart.tables import REJECTED_LINES, STG_CLIENTS, STG_LAPSES, STG_PRODUCTS
from tests.support import (
    assert_matches_sql,
    row_multiset,
    land_file,
    run_sql,
    session_settings,
    read_source_rows,
    tuples,
    utc,
    write_tables,
)


@pytest.fixture(scope="module")
def landing_dir(awkward_dir, tmp_path_factory) -> str:
    """Unpack the edge-case bundles into individual files in a landing directory."""
    landing_root = tmp_path_factory.mktemp("landing")
    for feed in ("client_files", "product_files"):
        for file in read_source_rows(awkward_dir, feed):
            land_file(landing_root / feed, file)
        (landing_root / feed / "_SUCCESS").touch()
    return str(landing_root)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (load_client_files, staging_sql.STAGED_CLIENT_FILES),
        (load_product_files, staging_sql.STAGED_PRODUCT_FILES),
        (quarantine_malformed_lines, staging_sql.MALFORMED_LINES),
        (source_checksums, files_sql.FILE_CHECKSUMS),
        (client_header_drift, files_sql.HEADER_DRIFT),
        (convert_product_files, files_sql.CONVERTED_PRODUCT_LINES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_files_read_in_small_splits_match_bundle(
    spark, landing_dir, awkward_dir, job, statement
):
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "64",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, small_split_conf):
        assert_matches_sql(job(spark, landing_dir), awkward_dir, statement)


def test_line_numbers_are_preserved_across_chunks(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(landing, "_CHUNK_LINES", 2)
    malformed_df = quarantine_malformed_lines(spark, awkward_dir)
    assert_matches_sql(malformed_df, awkward_dir, staging_sql.MALFORMED_LINES)


def test_generated_file_ids_are_unique_and_deterministic(spark, tmp_path):
    for office in ("east", "west"):
        (office_dir := tmp_path / "client_files" / office).mkdir(parents=True)
        (office_dir / "members.csv").write_text(f"client_id\n{office}\n")
    staged_rows = row_multiset(load_client_files(spark, str(tmp_path)))
    assert len({file_id for file_id, *_ in staged_rows}) == 2
    assert row_multiset(load_client_files(spark, str(tmp_path))) == staged_rows


def test_only_configured_null_tokens_become_null(spark, tmp_path):
    content = "client_id,name,income\n1,NaN,N/A\n"
    data_dir = write_tables(
        tmp_path, client_files=[(7, "a.csv", utc(2026, 1, 1), content)]
    )
    staged_df = load_client_files(spark, data_dir, null_tokens=["N/A"])
    assert tuples(staged_df) == [(7, "1", "NaN", None, None)]


def test_staging_load_is_idempotent(spark, awkward_dir, warehouse_dir):
    def load_and_snapshot() -> list[Counter]:
        report_df = load_all_staging(spark, awkward_dir, warehouse_dir)
        tables = (STG_CLIENTS, STG_PRODUCTS, STG_LAPSES, REJECTED_LINES)
        return [
            row_multiset(report_df),
            *(
                row_multiset(read_table(spark, warehouse_dir, table))
                for table in tables
            ),
        ]

    first_snapshot = load_and_snapshot()
    assert first_snapshot[-1] == row_multiset(
        run_sql(awkward_dir, staging_sql.MALFORMED_LINES)
    )
    assert load_and_snapshot() == first_snapshot


def test_missing_feed_fails_before_any_write(spark, landing_dir, warehouse_dir):
    with pytest.raises(FileNotFoundError, match="raw_lapses"):
        load_all_staging(spark, landing_dir, warehouse_dir)
    assert not Path(warehouse_dir).exists()


def test_lapse_columns_resolve_by_name_and_collision_preserves_table(
    spark, tmp_path, warehouse_dir
):
    def load_lapses(columns: dict) -> list[tuple]:
        pq.write_table(pa.table(columns), tmp_path / "raw_lapses.parquet")
        return tuples(load_lapse_file(spark, str(tmp_path), warehouse_dir))

    staged_rows = load_lapses(
        {"Lapse Date": [date(2025, 1, 1)], "extra": [1], " CLIENT ID ": [" 7"]}
    )
    assert staged_rows == [(" 7", None, date(2025, 1, 1), None, None, None)]
    with pytest.raises(ValueError, match="collide"):
        load_lapses({"client_id": ["1"], "Client ID": ["2"]})
    assert tuples(read_table(spark, warehouse_dir, STG_LAPSES)) == staged_rows


def test_redelivery_is_detected_without_original_file(spark, tmp_path, warehouse_dir):
    for day, content in enumerate(["a", "a", "b"], start=1):
        delivery = [(day, "members.csv", utc(2026, 1, day), content)]
        data_dir = write_tables(
            tmp_path / str(day), client_files=delivery, product_files=[]
        )
        manifest_df = source_checksums(spark, data_dir, warehouse_dir)
    deliveries = sorted(tuples(manifest_df.select("file_id", "delivery")))
    assert deliveries == [(1, "NEW"), (2, "UNCHANGED"), (3, "CHANGED")]


def test_converted_files_round_trip_to_staged_rows(
    spark, awkward_dir, tmp_path, warehouse_dir
):
    export_dir = tmp_path / "converted files"
    result_df = convert_product_files(
        spark, awkward_dir, warehouse_dir, export_dir=str(export_dir)
    )
    lines = sorted(tuples(result_df))
    parsed_rows = Counter()
    for file in read_source_rows(awkward_dir, "product_files"):
        (csv_path,) = export_dir.glob(f"{file['file_id']}_*.csv")
        file_lines = [line for file_id, _, line in lines if file_id == file["file_id"]]
        assert csv_path.read_bytes().decode() == "".join(
            f"{line}\n" for line in file_lines
        )
        digest = hashlib.sha256(file["content"].encode()).hexdigest()
        assert csv_path.with_suffix(".sha256").read_text() == digest
        records = csv.reader(file_lines[1:])
        parsed_rows.update(
            (file["file_id"], *(field or None for field in row)) for row in records
        )
    assert parsed_rows == row_multiset(
        run_sql(awkward_dir, staging_sql.STAGED_PRODUCT_FILES)
    )
    assert read_table(spark, warehouse_dir, REJECTED_LINES).count() == 6
    with pytest.raises(FileExistsError):
        convert_product_files(spark, awkward_dir, export_dir=str(export_dir))


def test_large_file_is_converted_across_multiple_partitions(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(landing, "_CHUNK_LINES", 20)
    content = "Banner\n" + "".join(
        f"P{n}||Plus|x\n" if n % 7 else "cut\n" for n in range(600)
    )
    data_dir = write_tables(
        tmp_path, product_files=[(1, "long.txt", utc(2026, 1, 1), content)]
    )
    result_df = convert_product_files(
        spark, data_dir, export_dir=str(tmp_path / "export")
    )
    expected_lines = ['"product_code","product_name","tier","status"']
    expected_lines += [f'"P{n}","","Plus","x"' for n in range(600) if n % 7]
    assert sorted(tuples(result_df)) == [
        (1, n, line) for n, line in enumerate(expected_lines, 1)
    ]
    assert (tmp_path / "export/1_long.csv").read_text() == "\n".join(
        expected_lines
    ) + "\n"
    assert (
        max(row_multiset(result_df.select(spark_partition_id())).values())
        < len(expected_lines) * 2 / 3
    )


def test_export_sanitizes_file_name_to_prevent_path_traversal(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, product_files=[(1, "../../x.txt", utc(2026, 1, 1), "")]
    )
    convert_product_files(spark, data_dir, export_dir=str(tmp_path / "export"))
    assert [path.name for path in tmp_path.glob("export/*.csv")] == ["1_______x.csv"]


def test_export_is_globally_sorted_across_part_files(
    spark, awkward_dir, tmp_path, as_on_a_cluster
):
    result_df = sorted_client_export(
        spark, awkward_dir, export_dir=str(tmp_path / "out")
    )
    client_rows = sorted(tuples(result_df))
    files = [
        path.read_text("utf-8").splitlines()
        for path in sorted(tmp_path.glob("out/*.csv"))
    ]
    assert len(files) > 1
    assert {lines[0] for lines in files} == {'"client_id","name","income","province"'}
    assert [line for lines in files for line in lines[1:]] == [
        ",".join('""' if value is None else f'"{value}"' for value in row[1:])
        for row in client_rows
    ]


def test_feed_with_both_bundle_and_directory_is_rejected(spark, tmp_path):
    (tmp_path / "client_files").mkdir()
    with pytest.raises(ValueError, match="Both"):
        load_client_files(spark, write_tables(tmp_path, client_files=[]))


def test_loaders_accept_custom_file_or_directory_paths(spark, tmp_path):
    (source_dir := tmp_path / "from [the] office").mkdir()
    (clients_path := source_dir / "members {new}.dat").write_text(
        "client_id,name\n1,A\n"
    )
    (products_path := tmp_path / "plans").write_text("banner\nP|Basic|Entry|Active\n")
    pq.write_table(
        pa.table({"policy_id": ["X"]}), lapses_path := tmp_path / "lapses.bin"
    )

    expected = [("1", "A", None, None)]
    assert (
        tuples(load_client_files(spark, str(clients_path)).drop("file_id")) == expected
    )
    from_dir_df = load_client_files(spark, str(tmp_path), path=str(source_dir))
    assert tuples(from_dir_df.drop("file_id")) == expected
    assert (
        load_product_files(spark, str(tmp_path), path=str(products_path)).first().tier
        == "Entry"
    )
    assert load_lapse_file(spark, str(lapses_path)).first().policy_id == "X"
    with pytest.raises(FileNotFoundError):
        load_client_files(spark, str(tmp_path), path=str(tmp_path / "mistyped"))
    (hidden_path := tmp_path / "_members.csv").write_text("client_id\n1\n")
    with pytest.raises(ValueError, match="hidden"):
        load_client_files(spark, str(hidden_path))


def test_file_and_bundle_readers_preserve_trailing_cr_without_lf(spark, tmp_path):
    endings = ["\r", "\r\n", "", "\n\r", "\r\r\n"]
    contents = [
        f"{bom}client_id\r\n3{ending}" for bom in ("", "\ufeff") for ending in endings
    ]
    bundle = [
        (n, "a.csv", utc(2026, 1, 1), content) for n, content in enumerate(contents)
    ]
    bundle_dir = write_tables(tmp_path / "bundle", client_files=bundle)
    for file in read_source_rows(bundle_dir, "client_files"):
        land_file(tmp_path / "client_files", file)
    staged_rows = row_multiset(load_client_files(spark, str(tmp_path)))
    assert staged_rows == row_multiset(load_client_files(spark, bundle_dir))
    assert (
        staged_rows[0, "3\r", None, None, None]
        == staged_rows[1, "3", None, None, None]
        == 1
    )
