"""Quarantine invalid source lapses and release them once they pass validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, size

from lapsemart.functions.dates import in_calendar
from lapsemart.functions.text import is_blank
from lapsemart.plans.dimensions import CLIENTS, PRODUCTS
from lapsemart.plans.facts import failed_rule_names, resolve_keys
from lapsemart.session import run_in_parallel
from lapsemart.sources.scratch import materialize
from lapsemart.sources.warehouse import Load, Snapshot, open_warehouse
from lapsemart.tables import (
    DIM_CLIENTS,
    DIM_PRODUCTS,
    INVALID_LAPSES,
    RAW_LAPSES,
    STG_CLIENTS,
    STG_PRODUCTS,
    VALID_LAPSES,
)

_DIMENSIONS = (DIM_CLIENTS, DIM_PRODUCTS)


def with_rejection_reasons(lapses: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Validate rows against the snapshot's dimensions and list the failed rules in ``reasons``."""
    reasons = failed_rule_names(
        MISSING_POLICY=is_blank("policy_id"),
        UNKNOWN_CLIENT=isnull("client_key"),
        UNKNOWN_PRODUCT=isnull("product_key"),
        INVALID_DATE=~in_calendar(snapshot.spark, "lapse_date"),
        MISSING_PREMIUM=isnull("premium_amount"),
    )
    lapses_with_keys = resolve_keys(lapses, *map(snapshot.read, _DIMENSIONS))
    return lapses_with_keys.select(*lapses.columns, reasons.alias("reasons"))


def split_source(load: Load) -> None:
    """Validate the source rows and overwrite the valid and quarantine tables with the results."""
    validated = with_rejection_reasons(load.read(RAW_LAPSES), load)
    valid, invalid = load.write_split(
        VALID_LAPSES, INVALID_LAPSES, validated, size("reasons") > 0
    )
    load.replace(VALID_LAPSES, valid)
    load.replace(INVALID_LAPSES, invalid)


def retry_quarantine(load: Load) -> DataFrame:
    """Move quarantined rows that now pass to the valid table and return all validation results."""
    quarantined = load.read(INVALID_LAPSES).withColumnRenamed(
        "reasons", "reasons_before"
    )
    validated = materialize(with_rejection_reasons(quarantined, load))
    is_invalid = size("reasons") > 0
    released, remaining = load.write_split(
        VALID_LAPSES, INVALID_LAPSES, validated, is_invalid
    )
    load.append(VALID_LAPSES, released)
    load.replace(INVALID_LAPSES, remaining)
    return validated.withColumn("released", ~is_invalid).withColumnRenamed(
        "reasons", "reasons_after"
    )


def validate_raw_lapses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the source lapses into a table of valid rows and a quarantine table.

    A valid row has a policy id, a known client and product, a date within the calendar and a
    premium, which may be zero or negative. Returns the invalid rows with all their failed rules.
    """
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, inputs=[RAW_LAPSES], stored=_DIMENSIONS
    )
    with warehouse.load() as load:
        split_source(load)
    return load.read(INVALID_LAPSES)


def retry_quarantined_lapses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Revalidate quarantined rows and release those resolved by a late-arriving client or product.

    The source is not needed. Both tables update atomically, so no row is lost or released twice.
    Returns each quarantined row with its reasons before and after, and whether it was ``released``.
    """
    stored_tables = [*_DIMENSIONS, VALID_LAPSES, INVALID_LAPSES]
    with open_warehouse(
        spark, data_dir, warehouse_dir, stored=stored_tables
    ).load() as load:
        return retry_quarantine(load)


def release_quarantined_lapses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the source lapses, load the staged clients and products, and retry rejected rows.

    Returns the same report as ``retry_quarantined_lapses``.
    """
    inputs = [RAW_LAPSES, STG_CLIENTS, STG_PRODUCTS]
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, inputs=inputs, stored=_DIMENSIONS
    )
    with warehouse.load() as load:
        split_source(load)
    with warehouse.load() as load:
        run_in_parallel(
            spark,
            partial(CLIENTS.load_staged, load),
            partial(PRODUCTS.load_staged, load),
        )
        return retry_quarantine(load)
