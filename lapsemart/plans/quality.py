"""The five data quality checks executed at the end of every warehouse run."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from lapsemart.functions.dates import build_date_dimension
from lapsemart.operators.checks import (
    Check,
    count_nulls,
    count_orphans,
    count_duplicate_keys,
)
from lapsemart.operators.numbering import max_id_subquery
from lapsemart.sources.warehouse import Load, open_warehouse
from lapsemart.tables import DIM_CLIENTS, DIM_PRODUCTS, FCT_LAPSES, QUALITY_LOG

# Check names and messages used by the quality log and its consumers.
NULL_INCOMES = Check(
    "Null incomes post-imputation",
    "All client incomes populated",
    "Found %s clients with NULL income after imputation",
)
DUPLICATE_CLIENTS = Check(
    "Duplicate clients",
    "No duplicate client_ids found",
    "Found %s duplicate client records",
)
MISSING_CLIENTS = Check(
    "Orphaned facts - missing clients",
    "All facts reference valid clients",
    "Found %s facts with invalid client_key",
)
MISSING_PRODUCTS = Check(
    "Orphaned facts - missing products",
    "All facts reference valid products",
    "Found %s facts with invalid product_key",
)
INVALID_DATES = Check(
    "Invalid dates in facts",
    "All fact dates are valid",
    "Found %s facts with invalid/missing dates",
)


def check_results(
    facts: DataFrame, clients: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per check, numbered 1 to 5 in ``place``. Each reads one column per table."""

    def count_orphaned_facts(dimension: DataFrame, join_key: str) -> DataFrame:
        return count_orphans(facts.select(join_key), dimension.select(join_key))

    dates = build_date_dimension(facts.sparkSession)
    violation_counts = {
        NULL_INCOMES: count_nulls(clients, "income"),
        DUPLICATE_CLIENTS: count_duplicate_keys(clients, ["client_id"]),
        MISSING_CLIENTS: count_orphaned_facts(clients, "client_key"),
        MISSING_PRODUCTS: count_orphaned_facts(products, "product_key"),
        INVALID_DATES: count_orphans(
            facts.select("lapse_date_key"), dates.select("date_key")
        ),
    }
    results = (
        check.result(count_df).withColumn("place", lit(position))
        for position, (check, count_df) in enumerate(violation_counts.items(), start=1)
    )
    return reduce(DataFrame.union, results)


def log_checks(load: Load) -> DataFrame:
    """Validate the star schema, append the results to the quality log and return them.

    Failed checks are logged without raising; the caller decides how to handle them.
    """
    star_schema_dfs = [
        load.read(table) for table in (FCT_LAPSES, DIM_CLIENTS, DIM_PRODUCTS)
    ]
    audit_columns = {
        "check_id": max_id_subquery(load.read(QUALITY_LOG), "check_id") + col("place"),
        "check_timestamp": lit(load.run_time),
    }
    appended_count = load.append(
        QUALITY_LOG, check_results(*star_schema_dfs).withColumns(audit_columns)
    )
    return load.read(QUALITY_LOG).orderBy(desc("check_id")).limit(appended_count)


def run_quality_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Check for null incomes, duplicate clients and referential integrity on three foreign keys.

    The five results are appended to the quality log and returned.
    """
    stored_tables = [FCT_LAPSES, DIM_CLIENTS, DIM_PRODUCTS, QUALITY_LOG]
    with open_warehouse(spark, data_dir, warehouse_dir, stored=stored_tables).load(
        run_time
    ) as load:
        return log_checks(load)
