"""Streaming upserts into the client and product dimensions.

Each dimension row stores the origin of its source record, so a late-arriving older record never
overwrites a newer one. Apart from the surrogate keys assigned to new rows, the result is
independent of arrival order, batch boundaries and restarts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsemart.plans.dimensions import CLIENTS, PRODUCTS
from lapsemart.plans.staging import (
    parse_product_records,
    quarantine_lines,
    to_staging_rows,
)
from lapsemart.session import run_in_parallel
from lapsemart.sources.landing import split_lines, stream_files, stream_rows
from lapsemart.sources.warehouse import Load, open_warehouse
from lapsemart.streaming.sink import Pace, run_stream
from lapsemart.tables import (
    DIM_CLIENTS,
    DIM_PRODUCTS,
    PRODUCT_FILES,
    STG_CLIENTS,
    STG_PRODUCTS,
)


def apply_product_files(load: Load, files: DataFrame) -> None:
    """Upsert the rows of product exports, and quarantine their rejected lines and rows."""
    records = parse_product_records(split_lines(files))
    run_in_parallel(
        load.spark,
        lambda: PRODUCTS.apply(
            load, to_staging_rows(records, STG_PRODUCTS), keep_newer=True
        ),
        lambda: quarantine_lines(load, records),
    )


def stream_client_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert client records into the dimension as their Parquet files land.

    Returns the dimension, with the sequence number of each row's source record as ``last_seq``.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=[DIM_CLIENTS])
    records = stream_rows(spark, data_dir, STG_CLIENTS, **pace.source_options)
    run_stream(
        records,
        warehouse,
        "client_upsert",
        partial(CLIENTS.apply, keep_newer=True),
        pace,
    )
    return (
        warehouse.read(DIM_CLIENTS)
        .withColumn("last_seq", col("origin.seq"))
        .drop("origin")
    )


def stream_product_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Watch the landing directory for product exports and upsert each into the dimension.

    Returns the dimension, with the ID of each row's source file as ``source_file_id``.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=[DIM_PRODUCTS])
    files = stream_files(spark, data_dir, PRODUCT_FILES, **pace.source_options)
    run_stream(files, warehouse, "product_files", apply_product_files, pace)
    products = warehouse.read(DIM_PRODUCTS)
    return products.withColumn("source_file_id", col("origin.file_id")).drop("origin")
