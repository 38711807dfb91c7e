"""The two views that SQL users query. They are not materialised and reflect their base tables.

These views are session-scoped. ``plans.catalog`` defines their persistent equivalents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from lapsemart.functions.dates import build_date_dimension, month_key
from lapsemart.operators.skew import is_broadcastable, skew_aware_join
from lapsemart.sources.warehouse import (
    Snapshot,
    Warehouse,
    open_existing_warehouse,
    open_warehouse,
)
from lapsemart.tables import (
    DIM_CLIENTS,
    DIM_PRODUCTS,
    FCT_LAPSES,
    MONTH_COLUMN,
    QUALITY_LOG,
    Table,
)

ANALYTICAL_VIEW = "vw_analytical_lapses"
SUMMARY_VIEW = "vw_quality_summary"

# Columns of the analytical view, grouped by source table.
_FACT_COLUMNS = ("lapse_id", "policy_id", "premium_amount", "lapse_status", "loaded_at")
_DATE_COLUMNS = ("full_date", "year", "month_number", "month_name", "is_weekend")
_CLIENT_COLUMNS = ("client_id", "client_name", "income", "province", "income_imputed")
_PRODUCT_COLUMNS = ("product_code", "product_name", "tier", "is_active")

ANALYTICAL_COLUMNS = (
    *_FACT_COLUMNS,
    *_DATE_COLUMNS,
    *_CLIENT_COLUMNS,
    *_PRODUCT_COLUMNS,
)
SUMMARY_COLUMNS = (
    "check_name",
    "status",
    "rows_affected",
    "description",
    "check_timestamp",
)


def analytical_lapses(
    snapshot: Snapshot, columns: Sequence[str] = ANALYTICAL_COLUMNS
) -> DataFrame:
    """Inner join the facts to the date, client and product dimensions and select ``columns``.

    Joins are ordered to minimise shuffle size: a broadcastable dimension is joined after the
    shuffle joins if it adds columns, and before them if it only filters.
    """
    read = partial(snapshot.read, or_empty=True)
    facts = read(FCT_LAPSES)
    # Include the month in the join keys so that date filters can prune fact partitions.
    dates = build_date_dimension(snapshot.spark).withColumnRenamed(
        "date_key", "lapse_date_key"
    )
    dates = dates.withColumn(MONTH_COLUMN, month_key(col("lapse_date_key")))
    clients = read(DIM_CLIENTS).withColumnRenamed("name", "client_name")
    filter_joins = []
    shuffle_joins = []
    enrichment_joins = []
    for dimension, join_keys, available_columns in (
        (dates, ["lapse_date_key", MONTH_COLUMN], _DATE_COLUMNS),
        (read(DIM_PRODUCTS), ["product_key"], _PRODUCT_COLUMNS),
        (clients, ["client_key"], _CLIENT_COLUMNS),
    ):
        selected_columns = [name for name in available_columns if name in columns]
        lookup = dimension.select(*join_keys, *selected_columns)
        if dimension is dates or is_broadcastable(lookup):
            (enrichment_joins if selected_columns else filter_joins).append(
                (lookup, join_keys)
            )
        else:
            shuffle_joins.append((lookup, join_keys))
    joined = facts
    for lookup, join_keys in filter_joins + shuffle_joins + enrichment_joins:
        joined = skew_aware_join(
            joined, lookup, join_keys, "inner", skew_of=facts, row_id="lapse_id"
        )
    return joined.select(*columns)


def newest_checks(snapshot: Snapshot, results: int = 5) -> DataFrame:
    """Return the latest quality log rows, breaking timestamp ties by highest ``check_id``."""
    quality_log = snapshot.read(QUALITY_LOG, or_empty=True)
    newest_first = quality_log.orderBy(desc("check_timestamp"), desc("check_id"))
    return newest_first.limit(results).select(*SUMMARY_COLUMNS)


def publish_views(warehouse: Warehouse) -> DataFrame:
    """Create or replace both session-scoped views and return the analytical view."""
    warehouse.create_view(SUMMARY_VIEW, newest_checks)
    return warehouse.create_view(ANALYTICAL_VIEW, analytical_lapses)


def analytical_lapses_view(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish ``vw_analytical_lapses``: every lapse with its date, client and product attributes.

    Facts with a null or unmatched foreign key are excluded; ``orphan_fact_rows`` lists those.
    """
    warehouse = _open_view_source(
        spark, data_dir, warehouse_dir, FCT_LAPSES, DIM_CLIENTS, DIM_PRODUCTS
    )
    return warehouse.create_view(ANALYTICAL_VIEW, analytical_lapses)


def quality_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    results: int = 5,
) -> DataFrame:
    """Publish ``vw_quality_summary``: the newest results in the check log."""
    warehouse = _open_view_source(spark, data_dir, warehouse_dir, QUALITY_LOG)
    return warehouse.create_view(SUMMARY_VIEW, partial(newest_checks, results=results))


def _open_view_source(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *tables: Table
) -> Warehouse:
    """Open ``warehouse_dir`` if set, or else ``data_dir`` directly, since views are read-only."""
    if warehouse_dir:
        return open_warehouse(spark, data_dir, warehouse_dir, stored=tables)
    return open_existing_warehouse(spark, data_dir)
