"""Publishing the warehouse to the Spark catalog, for SQL users who do not run this library."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from lapsemart.functions.dates import calendar_bounds
from lapsemart.functions.money import total
from lapsemart.plans.cleaning import impute_client_income
from lapsemart.plans.facts import merge_lapse_fact
from lapsemart.plans.quality import run_quality_checks
from lapsemart.plans.views import (
    ANALYTICAL_COLUMNS,
    ANALYTICAL_VIEW,
    SUMMARY_COLUMNS,
    SUMMARY_VIEW,
)
from lapsemart.session import clone_session
from lapsemart.sources.catalog import quote_identifier
from lapsemart.sources.warehouse import (
    Warehouse,
    open_existing_warehouse,
    open_warehouse,
)
from lapsemart.tables import (
    DIM_CLIENTS,
    DIM_PRODUCTS,
    FCT_LAPSES,
    QUALITY_LOG,
    WAREHOUSE_TABLES,
)

log = logging.getLogger(__name__)

_ANALYTICAL_SQL = f"""
    SELECT {", ".join(ANALYTICAL_COLUMNS)}
    FROM fct_lapses
    JOIN (
        SELECT full_date,
               bigint(date_format(full_date, 'yyyyMMdd')) AS lapse_date_key,
               smallint(year(full_date)) AS year,
               smallint(month(full_date)) AS month_number,
               rpad(date_format(full_date, 'MMMM'), 9) AS month_name,
               weekday(full_date) >= 5 AS is_weekend
        FROM explode(sequence(DATE '{{}}', DATE '{{}}')) AS days(full_date)
    ) USING (lapse_date_key)
    JOIN dim_products USING (product_key)
    JOIN (SELECT *, name AS client_name FROM dim_clients) USING (client_key)
"""

_SUMMARY_SQL = f"""
    SELECT {", ".join(SUMMARY_COLUMNS)}
    FROM quality_log
    ORDER BY check_timestamp DESC, check_id DESC
    LIMIT 5
"""

# View name -> (column to sum, predicate to count, timestamp column).
_VIEW_METRICS = {
    ANALYTICAL_VIEW: ("premium_amount", "income_imputed", "loaded_at"),
    SUMMARY_VIEW: ("rows_affected", "status = 'FAIL'", "check_timestamp"),
}


def publish_to_catalog(warehouse: Warehouse, database: str) -> None:
    """Register the warehouse tables and both views in a database, kept in sync by later loads.

    The database is created if it does not exist. The views use unsalted joins and rely on adaptive
    query execution (AQE) to handle skew.
    """
    spark = warehouse.spark
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.info(
            "The session has no metastore, so %s goes when the application ends",
            database,
        )
    location = warehouse.root.path(f"_catalog/{uuid4().hex}").replace("'", r"\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION '{location}'"
    )
    views = {
        ANALYTICAL_VIEW: _ANALYTICAL_SQL.format(*calendar_bounds(spark)),
        SUMMARY_VIEW: _SUMMARY_SQL,
    }
    published_tables = [
        replace(
            table,
            columns={
                name: dtype for name, dtype in table.columns.items() if name != "origin"
            },
        )
        for table in WAREHOUSE_TABLES
    ]
    with warehouse.load() as load:
        load.create(*WAREHOUSE_TABLES)
        load.keep_in_catalog(database, published_tables, views)


def publish_catalog(
    spark: SparkSession, data_dir: str, *, database: str = "lapsemart"
) -> DataFrame:
    """Publish the warehouse in ``data_dir`` to a catalog database and list the database's views.

    Entries last only as long as the catalog, so configure a metastore to persist them.
    """
    publish_to_catalog(open_existing_warehouse(spark, data_dir), database)
    return spark.sql(f"SHOW VIEWS IN {quote_identifier(database)}").filter(
        "NOT isTemporary"
    )


def publish_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    database: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish a warehouse to the catalog and demonstrate that loads are visible across sessions.

    One session queries both views by name BEFORE and AFTER a second session imputes incomes, merges
    the source lapses and logs quality checks. Returns row counts and totals per view and phase.
    """
    stored = [DIM_CLIENTS, DIM_PRODUCTS, FCT_LAPSES, QUALITY_LOG]
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=stored)
    database = database or (
        "lapsemart" if warehouse_dir else f"lapsemart_trial_{uuid4().hex}"
    )
    publish_to_catalog(warehouse, database)

    reader_session = clone_session(spark)
    writer_session = clone_session(spark)
    metrics_before = _collect_view_metrics(reader_session, database, "BEFORE")
    job_args = (writer_session, data_dir, warehouse.root.uri)
    run_time = run_time or warehouse.now()
    impute_client_income(*job_args)
    merge_lapse_fact(*job_args, run_time=run_time)
    run_quality_checks(*job_args, run_time=run_time)
    return spark.createDataFrame(
        pa.concat_tables(
            [metrics_before, _collect_view_metrics(reader_session, database, "AFTER")]
        )
    )


def _collect_view_metrics(spark: SparkSession, database: str, phase: str) -> pa.Table:
    """Collect one row of metrics for each of the two views."""
    analytical, summary = (
        spark.table(f"{quote_identifier(database)}.{view}").agg(
            lit(phase).alias("phase"),
            lit(view).alias("view_name"),
            count("*").alias("row_count"),
            total(amount_col).alias("amount_total"),
            count_if(expr(flag_expr)).alias("flagged_count"),
            F.max(timestamp_col).alias("latest_at"),
        )
        for view, (amount_col, flag_expr, timestamp_col) in _VIEW_METRICS.items()
    )
    return analytical.union(summary).toArrow()
