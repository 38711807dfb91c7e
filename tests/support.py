"""Helpers to write small tables, run SQL over them and compare results."""

from __future__ import annotations

import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import when

from lapsemart.operators.skew import HOT_KEY_ROWS_SETTING

_COLUMNS_BY_TYPE = {
    pa.int64(): "file_id seq client_key product_key date_key lapse_id lapse_date_key audit_id "
    "check_id rows_affected",
    pa.int16(): "year month_number",
    pa.bool_(): "income_imputed is_active is_weekend",
    pa.date32(): "lapse_date batch_date full_date",
    pa.timestamp(
        "us", "UTC"
    ): "landed_at received_at loaded_at archived_at check_timestamp",
    pa.decimal128(14, 2): "premium_amount income",
}
_TYPE_BY_COLUMN = {
    name: dtype for dtype, names in _COLUMNS_BY_TYPE.items() for name in names.split()
}

SOURCE_COLUMNS = {
    "client_files": "file_id file_name landed_at content",
    "product_files": "file_id file_name landed_at content",
    "raw_lapses": "client_id product_code lapse_date policy_id premium_amount lapse_status "
    "received_at",
    "stg_clients": "seq client_id name income province batch_date",
    "stg_products": "seq product_code product_name tier status batch_date",
    "dim_clients": "client_key client_id name income province income_imputed",
    "dim_products": "product_key product_code product_name tier is_active",
    "dim_date": "date_key full_date year month_number month_name is_weekend",
    "fct_lapses": "lapse_id policy_id client_key product_key lapse_date_key premium_amount "
    "lapse_status loaded_at",
    "client_audit": "audit_id client_id name income province action reason archived_at",
    "quality_log": "check_id check_name check_timestamp status rows_affected description",
}

# Force small inputs through the large-scale code paths: no broadcasts, many hot keys, many tasks.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    HOT_KEY_ROWS_SETTING: "5",
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build a typed Arrow table from tuples in ``SOURCE_COLUMNS`` order."""
    columns = SOURCE_COLUMNS[table_name].split()
    types = _TYPE_BY_COLUMN | (
        {"income": pa.string()} if table_name == "stg_clients" else {}
    )
    schema = pa.schema((name, types.get(name, pa.string())) for name in columns)
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_source_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def land_file(folder: Path, file_record: dict) -> None:
    """Write a file bundle row to its ``file_id`` partition, with the landing time as its mtime."""
    path = folder / f"file_id={file_record['file_id']}" / file_record["file_name"]
    path.parent.mkdir(parents=True)
    path.write_bytes(file_record["content"].encode())
    os.utime(path, (file_record["landed_at"].timestamp(),) * 2)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in filter(Path.is_file, Path(data_dir).glob("*.parquet")):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def tuples(result) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples, converting list values to tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (column.to_pylist() for column in table.columns)
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in zip(*columns)
    ]


def row_multiset(result) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(tuples(result))


def assert_matches_sql(df, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the query's column names, types and rows (float tolerance 1e-9)."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows

    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    for actual_row, expected_row in zip(
        *(sorted(tuples(t), key=non_float_sort_key) for t in (actual, expected))
    ):
        assert all(
            map(_is_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def mask_new_ids(facts, data_dir: str, keep_existing: bool):
    """Assert that fact ids are unique and non-null, then null out new ids.

    An id is new if it exceeds the stored maximum, or 0 when ``keep_existing`` is false.
    """
    ids = [lapse_id for (lapse_id,) in tuples(facts.select("lapse_id"))]
    assert len(set(ids) - {None}) == len(ids)
    existing_rows = read_source_rows(data_dir, "fct_lapses") if keep_existing else []
    max_existing_id = max((row["lapse_id"] for row in existing_rows), default=0)
    return facts.withColumn(
        "lapse_id", when(facts.lapse_id <= max_existing_id, facts.lapse_id)
    )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _is_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def jobs_started(spark):
    """Yield a list that is populated on exit with the ids of Spark jobs started in the block."""
    group_id, job_ids = uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids.extend(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id))
