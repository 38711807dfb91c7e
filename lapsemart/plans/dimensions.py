"""Loading the date, client and product dimensions.

The client and product dimensions are SCD Type 1: the latest staged record for a natural key
overwrites the existing row, nulls included, and the row keeps its surrogate key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, trim, when

from lapsemart.functions.dates import build_date_dimension, calendar_bounds
from lapsemart.functions.evaluation import evaluate_once
from lapsemart.functions.money import parse_money
from lapsemart.functions.text import is_blank, normalize_code, status_to_flag
from lapsemart.operators.dedup import get_latest_per_key
from lapsemart.operators.merge import (
    find_new_rows,
    assign_surrogate_keys,
    get_latest_surrogate_keys,
    prefilter_target,
)
from lapsemart.operators.numbering import max_id_subquery, number_rows
from lapsemart.session import run_in_parallel
from lapsemart.sources.literals import create_literal_df
from lapsemart.sources.warehouse import Load, open_warehouse, read_tables
from lapsemart.tables import (
    DIM_CLIENTS,
    DIM_DATE,
    DIM_PRODUCTS,
    ORIGIN_FIELDS,
    REJECTED_CLIENTS,
    REJECTED_PRODUCTS,
    STG_CLIENTS,
    STG_PRODUCTS,
    Table,
)


class ValidationResult(NamedTuple):
    """Staged rows, split into typed dimension records and raw rejected rows with a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


class LoadCounts(NamedTuple):
    rows_written: int
    rows_rejected: int


def with_origin(staged: DataFrame) -> DataFrame:
    """Add the ``origin`` struct, which identifies a staged row and sorts higher for newer rows."""
    return staged.withColumn("origin", struct(*ORIGIN_FIELDS))


def validate_clients(staged: DataFrame) -> DataFrame:
    """Add the parsed income as ``amount`` and a rejection ``reason``, null for valid rows."""
    is_invalid_income = col("amount").isNull() & ~is_blank("income")
    reason = when(is_blank("client_id"), "MISSING_CLIENT_ID").when(
        is_invalid_income, "INVALID_INCOME"
    )
    parsed_df = with_origin(staged).withColumn(
        "amount", evaluate_once(parse_money("income"))
    )
    return parsed_df.withColumn("reason", reason)


def to_client_records(accepted: DataFrame) -> DataFrame:
    """Convert accepted rows from ``validate_clients`` to dimension records."""
    income_cols = {"income": col("amount"), "income_imputed": lit(False)}
    return accepted.withColumns(income_cols).drop("amount", "reason")


def screen_clients(staged: DataFrame) -> ValidationResult:
    """Accept client rows that have an id and a blank or parseable income, and reject the rest."""
    df = validate_clients(staged)
    return ValidationResult(
        to_client_records(df.filter("reason IS NULL")),
        df.filter("reason IS NOT NULL").drop("amount"),
    )


def normalize_products(staged: DataFrame) -> DataFrame:
    """Trim the product fields, upper-case code and status, and derive ``is_active``."""
    return staged.withColumns(
        {
            "product_code": normalize_code("product_code"),
            "product_name": trim("product_name"),
            "tier": trim("tier"),
            "status": normalize_code("status"),
            "is_active": status_to_flag("status"),
        }
    )


def screen_products(staged: DataFrame) -> ValidationResult:
    """Accept product rows that have a code, normalised so that its variants map to one key."""
    df = with_origin(staged)
    is_missing_code = is_blank("product_code")
    return ValidationResult(
        normalize_products(df.filter(~is_missing_code)),
        df.filter(is_missing_code).withColumn("reason", lit("MISSING_PRODUCT_CODE")),
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the logic to load it from staging."""

    table: Table
    natural_key: str
    staging: Table
    quarantine: Table
    screen: Callable[[DataFrame], ValidationResult]

    @property
    def surrogate_key(self) -> str:
        return self.table.key[0]

    def winners(self, accepted: DataFrame) -> DataFrame:
        """Return the latest accepted record for each natural key."""
        columns = [name for name in self.table.columns if name != self.surrogate_key]
        return get_latest_per_key(
            accepted.select(*columns), [self.natural_key], ["origin"]
        )

    def changes(
        self,
        accepted: DataFrame,
        stored: DataFrame,
        keep_newer: bool = False,
        facts: DataFrame | None = None,
    ) -> DataFrame:
        """Return the dimension rows to insert or update for the accepted records.

        New natural keys get the next surrogate keys, in lexicographic order. These also exceed all
        keys in ``facts``, so an orphaned fact never joins to an unrelated new row. With
        ``keep_newer``, a record is skipped if the existing row came from the same or a later record
        of the same feed.
        """
        key = self.surrogate_key
        origin = col("origin")
        stored_origin = col("_stored")
        existing_df = stored.select(self.natural_key, key, origin.alias("_stored"))
        existing_df = prefilter_target(existing_df, accepted, [self.natural_key])
        changes_df = self.winners(accepted).join(existing_df, self.natural_key, "left")
        if keep_newer:
            is_other_feed = origin["seq"].isNull() != stored_origin["seq"].isNull()
            changes_df = changes_df.filter(
                stored_origin.isNull() | is_other_feed | (origin > stored_origin)
            )
        used_keys = stored.select(key).union(facts.select(key)) if facts else stored
        return assign_surrogate_keys(
            changes_df.drop("_stored"), used_keys, key, [self.natural_key]
        )

    def upsert(self, load: Load, accepted: DataFrame, **options) -> int:
        """Upsert the ``changes`` for the accepted records and return the number of rows written."""
        return load.upsert(
            self.table, self.changes(accepted, load.read(self.table), **options)
        )

    def apply(self, load: Load, staged: DataFrame, **options) -> LoadCounts:
        """Upsert the valid staged rows and quarantine the rest."""
        accepted, rejected = self.screen(staged)
        counts = run_in_parallel(
            load.spark,
            lambda: self.upsert(load, accepted, **options),
            lambda: load.upsert(self.quarantine, rejected),
        )
        return LoadCounts(*counts)

    def load_staged(self, load: Load, **options) -> LoadCounts:
        """Load the dimension from its staging table."""
        return self.apply(load, load.read(self.staging), **options)


CLIENTS = Dimension(
    DIM_CLIENTS, "client_id", STG_CLIENTS, REJECTED_CLIENTS, screen_clients
)
PRODUCTS = Dimension(
    DIM_PRODUCTS, "product_code", STG_PRODUCTS, REJECTED_PRODUCTS, screen_products
)


def complete_calendar(
    load: Load,
    first_day: date | None = None,
    last_day: date | None = None,
    pad: bool = True,
) -> int:
    """Insert missing dates into the date dimension and return the number inserted."""
    dates_df = build_date_dimension(load.spark, first_day, last_day, pad)
    return load.append(
        DIM_DATE, find_new_rows(dates_df, load.read(DIM_DATE), DIM_DATE.key)
    )


def build_dim_date(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    pad: bool = True,
) -> DataFrame:
    """Add missing dates to the date dimension, preserving existing rows and manual corrections.

    With ``pad``, month names in new rows are right-padded with spaces to nine characters. The table
    is for external consumers: views, checks and reports generate the calendar from its bounds.
    """
    with open_warehouse(
        spark, data_dir, warehouse_dir, stored=[DIM_DATE]
    ).load() as load:
        complete_calendar(load, first_day, last_day, pad)
    return load.read(DIM_DATE)


def build_dim_clients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse, deduplicate and upsert the staged clients, keeping surrogate keys stable.

    Ids are matched exactly. Rows with a missing id or an unparseable income are quarantined.
    Updating a client resets its ``income_imputed`` flag. Returns the dimension.
    """
    return _build_dimension(CLIENTS, spark, data_dir, warehouse_dir)


def build_dim_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Normalise, deduplicate and upsert the staged products, keeping surrogate keys stable.

    Rows without a code are quarantined. Returns the dimension.
    """
    return _build_dimension(PRODUCTS, spark, data_dir, warehouse_dir)


def _build_dimension(
    dimension: Dimension, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = open_warehouse(
        spark,
        data_dir,
        warehouse_dir,
        inputs=[dimension.staging],
        stored=[dimension.table],
    )
    with warehouse.load() as load:
        dimension.load_staged(load)
    return load.read(dimension.table).drop("origin")


def populate_dimensions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all three dimensions in one transaction and return reconciliation counts for each."""
    warehouse = open_warehouse(
        spark,
        data_dir,
        warehouse_dir,
        inputs=[STG_CLIENTS, STG_PRODUCTS],
        stored=[DIM_DATE, DIM_CLIENTS, DIM_PRODUCTS],
    )
    with warehouse.load() as load:
        load_stats = run_in_parallel(
            spark,
            partial(_calendar_load_stats, load),
            partial(_dimension_load_stats, CLIENTS, load),
            partial(_dimension_load_stats, PRODUCTS, load),
        )
    counts_ddl = ", ".join(f"{name} bigint" for name in _LoadStats._fields[1:])
    return create_literal_df(
        spark, [row._asdict() for row in load_stats], f"dimension string, {counts_ddl}"
    )


class _LoadStats(NamedTuple):
    dimension: str
    rows_before: int
    rows_offered: int
    rows_rejected: int = 0
    rows_superseded: int = 0
    rows_inserted: int = 0
    rows_overwritten: int = 0
    rows_after: int = 0


def _calendar_load_stats(load: Load) -> _LoadStats:
    rows_before = load.read(DIM_DATE).count()
    rows_inserted = complete_calendar(load)
    first_day, last_day = calendar_bounds(load.spark)
    input_count = (last_day - first_day).days + 1
    rows_after = load.read(DIM_DATE).count()
    return _LoadStats(
        DIM_DATE.name,
        rows_before,
        input_count,
        rows_inserted=rows_inserted,
        rows_after=rows_after,
    )


def _dimension_load_stats(dimension: Dimension, load: Load) -> _LoadStats:
    staged = load.read(dimension.staging)
    rows_before, input_count, distinct_key_count, (rows_written, rows_rejected) = (
        run_in_parallel(
            load.spark,
            load.read(dimension.table).count,
            staged.count,
            dimension.screen(staged)
            .accepted.select(dimension.natural_key)
            .distinct()
            .count,
            partial(dimension.load_staged, load),
        )
    )
    rows_after = load.read(dimension.table).count()
    return _LoadStats(
        dimension.table.name,
        rows_before,
        input_count,
        rows_rejected=rows_rejected,
        rows_superseded=input_count - rows_rejected - distinct_key_count,
        rows_inserted=rows_after - rows_before,
        rows_overwritten=rows_written - (rows_after - rows_before),
        rows_after=rows_after,
    )


def assign_client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, contiguous surrogate keys to new client ids, keeping existing keys.

    The n-th new id in lexicographic order gets the maximum existing key plus n. Nothing is written.
    """
    staged, stored = read_tables(spark, data_dir, STG_CLIENTS, DIM_CLIENTS)
    existing_keys = get_latest_surrogate_keys(stored, "client_id", "client_key")
    staged_ids = staged.filter(~is_blank("client_id")).select("client_id").distinct()
    numbered_ids = number_rows(
        find_new_rows(staged_ids, stored, ["client_id"]), ["client_id"], "place"
    )
    new_keys = numbered_ids.select(
        "client_id", max_id_subquery(stored, "client_key") + col("place"), lit(True)
    )
    return existing_keys.withColumn("is_new", lit(False)).union(new_keys)
