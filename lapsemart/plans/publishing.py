"""Load a warehouse hosted in a relational database.

Spark handles type casting, deduplication and surrogate key assignment. The database only replaces
the staged rows and merges the changed dimension rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsemart.functions.dates import build_date_dimension
from lapsemart.operators.conform import conform_columns
from lapsemart.operators.merge import find_new_rows, upsert
from lapsemart.plans.dimensions import CLIENTS, PRODUCTS, Dimension
from lapsemart.session import run_in_parallel
from lapsemart.sources.database import Database, trial_database
from lapsemart.sources.literals import create_literal_df
from lapsemart.sources.warehouse import Snapshot, Warehouse
from lapsemart.tables import (
    CLIENT_FIELDS,
    DIM_DATE,
    PRODUCT_FIELDS,
    RAW_LAPSES,
    STG_CLIENTS,
    STG_LAPSES,
    STG_PRODUCTS,
)

DATABASE_URL_SETTING = "spark.lapsemart.databaseUrl"


def publish_staging(database: Database, source: Snapshot) -> dict[str, int]:
    """Overwrite the three staging tables in one transaction; return the row counts written."""
    staging_dfs = {
        STG_CLIENTS.name: source.read(STG_CLIENTS).select(*CLIENT_FIELDS),
        STG_PRODUCTS.name: source.read(STG_PRODUCTS).select(*PRODUCT_FIELDS),
        STG_LAPSES.name: source.read(RAW_LAPSES).select(*STG_LAPSES.columns),
    }
    for table, df in staging_dfs.items():
        database.create(table, df)
    with database.transaction() as transaction:
        write_tasks = (
            partial(transaction.replace, table, df) for table, df in staging_dfs.items()
        )
        return dict(zip(staging_dfs, run_in_parallel(database.spark, *write_tasks)))


def publish_dimensions(database: Database, source: Snapshot) -> dict[str, int]:
    """Upsert the three dimensions in one transaction; return the row counts written."""
    tables = (DIM_DATE, CLIENTS.table, PRODUCTS.table)
    for table in tables:
        empty_df = conform_columns(database.spark.range(0), table.columns).drop(
            "origin"
        )
        database.create(table.name, empty_df, *table.key)
    changes = run_in_parallel(
        database.spark,
        partial(_get_missing_dates, database),
        partial(_get_changed_rows, CLIENTS, database, source),
        partial(_get_changed_rows, PRODUCTS, database, source),
    )
    with database.transaction() as transaction:
        write_tasks = (
            partial(transaction.upsert, table.name, df, *table.key)
            for table, df in zip(tables, changes)
        )
        row_counts = run_in_parallel(database.spark, *write_tasks)
    return {table.name: row_count for table, row_count in zip(tables, row_counts)}


def _get_missing_dates(database: Database) -> DataFrame:
    existing_df = database.read(DIM_DATE.name, *DIM_DATE.key)
    return find_new_rows(
        build_date_dimension(database.spark), existing_df, DIM_DATE.key
    )


def _get_changed_rows(
    dimension: Dimension, database: Database, source: Snapshot
) -> DataFrame:
    """Return the rows to upsert, seeding an empty target with the snapshot's dimension rows."""
    table = dimension.table
    valid_df = dimension.screen(source.read(dimension.staging)).accepted
    if source.has(table) and not database.count(table.name):
        existing_df = source.read(table)
        return upsert(
            existing_df, dimension.changes(valid_df, existing_df), table.key
        ).drop("origin")
    existing_df = conform_columns(
        database.read(table.name, dimension.surrogate_key), table.columns
    )
    return dimension.changes(valid_df, existing_df).drop("origin")


def publish_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a database's staging tables in one transaction and upsert its dimensions in another.

    The JDBC ``url`` defaults to the ``spark.lapsemart.databaseUrl`` setting. If neither is set, the
    job is a trial run against an embedded database, which requires a local Spark session.
    Returns the number of rows written and the final row count for each table.
    """
    source = Warehouse(spark, data_dir).snapshot()
    url = url or spark.conf.get(DATABASE_URL_SETTING, None)
    target = (
        nullcontext(Database(spark, url, properties)) if url else trial_database(spark)
    )
    with target as database:
        row_counts = publish_staging(database, source) | publish_dimensions(
            database, source
        )
        report = [
            {
                "table_name": table,
                "rows_sent": row_count,
                "rows_after": database.count(table),
            }
            for table, row_count in row_counts.items()
        ]
    return create_literal_df(
        spark, report, "table_name string, rows_sent bigint, rows_after bigint"
    )
