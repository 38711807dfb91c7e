"""Cleaning of staging and warehouse tables: normalisation, deduplication and income imputation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from lapsemart.functions.money import parse_money
from lapsemart.functions.text import is_blank
from lapsemart.operators.dedup import get_latest_per_key, find_superseded_rows
from lapsemart.operators.impute import impute_group_median, observed_value
from lapsemart.operators.merge import find_new_rows, find_unlogged_rows
from lapsemart.operators.numbering import max_id_subquery, number_rows
from lapsemart.plans.dimensions import normalize_products, screen_clients, with_origin
from lapsemart.session import run_in_parallel
from lapsemart.sources.scratch import materialize
from lapsemart.sources.warehouse import Load, open_warehouse, read_table
from lapsemart.tables import (
    CLIENT_AUDIT,
    CLIENT_FIELDS,
    DIM_CLIENTS,
    PRODUCT_FIELDS,
    REJECTED_CLIENTS,
    REMOVED_CLIENT_ROWS,
    STG_CLIENTS,
    STG_PRODUCTS,
)

# Minimum number of observed incomes for a province's median to be considered reliable.
MIN_OBSERVED_INCOMES = 30

# Action and reason recorded in each audit log entry.
AUDIT_ACTION = "ARCHIVED"
AUDIT_REASON = "Duplicate - kept more recent record"


def observed_income() -> Column:
    """Return the client's reported income, or null if it is missing or was imputed."""
    return observed_value("income", "income_imputed")


def with_imputed_incomes(
    clients: DataFrame, min_known: int = MIN_OBSERVED_INCOMES
) -> DataFrame:
    """Impute unknown incomes with the province median, falling back to the national median."""
    return impute_group_median(
        clients, "income", "province", "income_imputed", min_known
    )


def archive_clients(load: Load, records: DataFrame, order: str) -> int:
    """Append client records to the audit log, with ids ordered by the unique column ``order``."""
    audit_entries = number_rows(records, [order], "place").withColumns(
        {
            "audit_id": max_id_subquery(load.read(CLIENT_AUDIT), "audit_id")
            + col("place"),
            "action": lit(AUDIT_ACTION),
            "reason": lit(AUDIT_REASON),
            "archived_at": lit(load.run_time),
        }
    )
    return load.append(CLIENT_AUDIT, audit_entries)


def normalize_product_staging(load: Load) -> int:
    """Overwrite the product staging table with its normalised rows."""
    return load.replace(STG_PRODUCTS, normalize_products(load.read(STG_PRODUCTS)))


def archive_superseded_clients(load: Load, accepted: DataFrame | None = None) -> int:
    """Archive accepted client rows superseded by a newer record, and return the number archived.

    Idempotent: the audit log stores each record's ``origin``, so restaged records are skipped.
    """
    accepted = accepted or screen_clients(load.read(STG_CLIENTS)).accepted
    superseded_df = find_superseded_rows(
        accepted.select(*CLIENT_FIELDS, "origin"), ["client_id"], "origin"
    )
    archived_df = load.read(CLIENT_AUDIT).filter(isnotnull("origin"))
    return archive_clients(
        load,
        find_unlogged_rows(superseded_df, archived_df, superseded_df.columns),
        "origin",
    )


def fill_incomes(load: Load, min_known: int = MIN_OBSERVED_INCOMES) -> int:
    """Impute unknown incomes and overwrite the client dimension."""
    return load.replace(
        DIM_CLIENTS, with_imputed_incomes(load.read(DIM_CLIENTS), min_known)
    )


def parse_client_income(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse staged income strings as monetary amounts, with an outcome of OK, BLANK or INVALID.

    With ``strict``, an invalid value fails the query instead.
    """
    parsed_df = read_table(spark, data_dir, STG_CLIENTS).select(
        "seq",
        col("income").alias("income_text"),
        parse_money("income", strict=strict).alias("income"),
    )
    outcome = when(is_blank("income_text"), "BLANK").when(isnull("income"), "INVALID")
    return parsed_df.withColumn("outcome", outcome.otherwise("OK"))


def normalize_staged_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the product staging table: trim, upper-case code and status, and flag active rows."""
    with open_warehouse(
        spark, data_dir, warehouse_dir, inputs=[STG_PRODUCTS]
    ).load() as load:
        normalize_product_staging(load)
    return load.read(STG_PRODUCTS).select("seq", *PRODUCT_FIELDS, "is_active")


def archive_duplicate_clients(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append every superseded client record to the compliance audit log, and return the log.

    Exact duplicates of the retained record are archived too, so retained and archived rows add up
    to all accepted rows. A record is archived only once, even if it is staged again.
    """
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, inputs=[STG_CLIENTS], stored=[CLIENT_AUDIT]
    )
    with warehouse.load(run_time) as load:
        archive_superseded_clients(load)
    return load.read(CLIENT_AUDIT).drop("origin")


def deduplicate_clients(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Deduplicate the client staging table, keeping each client's latest row in full.

    The same load archives the removed rows unchanged and quarantines rows without an id.
    Returns the retained rows with the number of duplicates removed per client.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, inputs=[STG_CLIENTS])
    with warehouse.load(run_time) as load:
        staged = with_origin(load.read(STG_CLIENTS))
        valid_id_df = staged.filter(~is_blank("client_id"))
        missing_id_df = staged.filter(is_blank("client_id"))
        latest_df = materialize(
            get_latest_per_key(
                valid_id_df, ["client_id"], ["origin"], rows_removed=count("*") - 1
            )
        )
        removed_df = find_new_rows(valid_id_df, latest_df, ["origin"])
        archived_df = load.read(REMOVED_CLIENT_ROWS, or_empty=True)
        removed_df = find_unlogged_rows(
            removed_df, archived_df, list(STG_CLIENTS.columns)
        )
        removed_df = removed_df.withColumn("removed_at", lit(load.run_time))
        run_in_parallel(
            spark,
            lambda: load.append(REMOVED_CLIENT_ROWS, removed_df),
            lambda: load.upsert(
                REJECTED_CLIENTS, screen_clients(missing_id_df).rejected
            ),
            lambda: load.replace(STG_CLIENTS, latest_df),
        )
    return latest_df.select(
        "client_id", "seq", "name", "income", "province", "batch_date", "rows_removed"
    )


def impute_client_income(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_known: int = MIN_OBSERVED_INCOMES,
) -> DataFrame:
    """Impute missing client incomes with the exact median of the client's province.

    Clients without a province, or in one with fewer than ``min_known`` observed incomes, get the
    national median. Previously imputed values are stale and are recomputed. Returns the dimension.
    """
    with open_warehouse(
        spark, data_dir, warehouse_dir, stored=[DIM_CLIENTS]
    ).load() as load:
        fill_incomes(load, min_known)
    return load.read(DIM_CLIENTS).drop("origin")
