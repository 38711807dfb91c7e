"""Warehouse table definitions. Every read and write uses these declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from lapsemart.functions.dates import date_key, month_key
from lapsemart.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE

MONTH_COLUMN = "month_key"


@dataclass(frozen=True)
class Table:
    """A table's name and its columns with their Spark SQL types.

    ``key`` is the upsert key. A table with a ``month`` expression is partitioned by month and
    exposes that month, as yyyymm, in the extra column ``month_key``. Files are sorted by the
    ``order`` columns, so filters on them benefit from data skipping. The largest tables set
    ``compression`` to a codec with a higher compression ratio than the session default.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    month: Callable[[], Column] | None = None
    order: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def _month_of_lapse_date() -> Column:
    return month_key(date_key("lapse_date"))


def _month_of_lapse_date_key() -> Column:
    return month_key(col("lapse_date_key"))


CLIENT_FIELDS = ("client_id", "name", "income", "province")
PRODUCT_FIELDS = ("product_code", "product_name", "tier", "status")
LAPSE_FIELDS = {
    "client_id": "string",
    "product_code": "string",
    "lapse_date": "date",
    "policy_id": "string",
    "premium_amount": MONEY_TYPE,
    "lapse_status": "string",
}

# Lineage of a staged record, most significant field first. Origins are unique within a table, and
# a greater origin means a more recent record. Record feeds populate ``seq``; file feeds populate
# the other three fields.
ORIGIN_FIELDS = {
    "seq": "bigint",
    "landed_at": "timestamp",
    **_bigint_columns("file_id", "line_no"),
}
_ORIGIN_TYPE = (
    "struct<"
    + ", ".join(f"{name} {dtype}" for name, dtype in ORIGIN_FIELDS.items())
    + ">"
)

# Sources

_FILE_FIELDS = {
    "file_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp",
    "content": "string",
}
CLIENT_FILES = Table("client_files", _FILE_FIELDS)
PRODUCT_FILES = Table("product_files", _FILE_FIELDS)
RAW_LAPSES = Table("raw_lapses", {**LAPSE_FIELDS, "received_at": "timestamp"})

# Staging

STG_CLIENTS = Table(
    "stg_clients",
    {**_string_columns(*CLIENT_FIELDS), "batch_date": "date", **ORIGIN_FIELDS},
)
STG_PRODUCTS = Table(
    "stg_products",
    {
        **_string_columns(*PRODUCT_FIELDS),
        "is_active": "boolean",
        "batch_date": "date",
        **ORIGIN_FIELDS,
    },
)
STG_LAPSES = Table("stg_lapses", LAPSE_FIELDS, compression="zstd")
# Staged client rows accepted by the latest run, with income parsed into ``amount``.
ACCEPTED_CLIENTS = Table(
    "accepted_clients",
    {
        **_string_columns("client_id", "name", "province"),
        "amount": MONEY_TYPE,
        "origin": _ORIGIN_TYPE,
    },
)

# Star schema

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "year": "smallint",
        "month_number": "smallint",
        "month_name": "string",
        "is_weekend": "boolean",
    },
    key=("date_key",),
)
DIM_CLIENTS = Table(
    "dim_clients",
    {
        "client_key": "bigint",
        "client_id": "string",
        "name": "string",
        "income": MONEY_TYPE,
        "province": "string",
        "income_imputed": "boolean",
        "origin": _ORIGIN_TYPE,
    },
    key=("client_key",),
)
DIM_PRODUCTS = Table(
    "dim_products",
    {
        "product_key": "bigint",
        **_string_columns("product_code", "product_name", "tier"),
        "is_active": "boolean",
        "origin": _ORIGIN_TYPE,
    },
    key=("product_key",),
)
FCT_LAPSES = Table(
    "fct_lapses",
    {
        "lapse_id": "bigint",
        "policy_id": "string",
        **_bigint_columns("client_key", "product_key", "lapse_date_key"),
        "premium_amount": MONEY_TYPE,
        "lapse_status": "string",
        "loaded_at": "timestamp",
    },
    key=("lapse_id",),
    month=_month_of_lapse_date_key,
    compression="zstd",
)

# Logs

CLIENT_AUDIT = Table(
    "client_audit",
    {
        "audit_id": "bigint",
        "client_id": "string",
        "name": "string",
        "income": MONEY_TYPE,
        **_string_columns("province", "action", "reason"),
        "archived_at": "timestamp",
        "origin": _ORIGIN_TYPE,
    },
)
QUALITY_LOG = Table(
    "quality_log",
    {
        "check_id": "bigint",
        "check_name": "string",
        "check_timestamp": "timestamp",
        "status": "string",
        "rows_affected": "bigint",
        "description": "string",
    },
)

# Tables persisted by a pipeline run and exposed to readers through a catalog.
WAREHOUSE_TABLES = (
    DIM_DATE,
    DIM_CLIENTS,
    DIM_PRODUCTS,
    CLIENT_AUDIT,
    FCT_LAPSES,
    QUALITY_LOG,
)

FILE_MANIFEST = Table(
    "file_manifest",
    {
        "feed": "string",
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "size_bytes": "bigint",
        "sha256": "string",
    },
    key=("feed", "file_id"),
)
# Incremental run state: ingested files and lapses, the latest run's lapses, and per-run metrics.
TAKEN_FILES = Table(
    "taken_files",
    {
        **_string_columns("feed", "file_name"),
        "file_id": "bigint",
        "landed_at": "timestamp",
        "taken_at": "timestamp",
    },
)
TAKEN_LAPSES = Table("taken_lapses", RAW_LAPSES.columns)
NEW_LAPSES = Table("new_lapses", RAW_LAPSES.columns, compression="zstd")
RUN_LOG = Table(
    "run_log",
    {
        "run_time": "timestamp",
        **_bigint_columns(
            "files_taken", "lapse_rows_taken", "client_count", "product_count"
        ),
        **_bigint_columns("fact_count", "audit_count", "check_count"),
        "income_total": MONEY_TOTAL_TYPE,
        "view_count": "bigint",
        "view_premium": MONEY_TOTAL_TYPE,
    },
)
# Client batches that a backfill has applied.
CLIENT_DELIVERIES = Table(
    "client_deliveries",
    {
        "batch_date": "date",
        **_bigint_columns("rows_staged", "rows_rejected", "rows_superseded"),
        **_bigint_columns(
            "clients_inserted", "clients_changed", "clients_unchanged", "clients_after"
        ),
    },
)
# Staged rows that a backfill has applied or quarantined.
REPLAYED_CLIENT_ROWS = Table(
    "replayed_client_rows", {"origin": _ORIGIN_TYPE, "batch_date": "date"}
)
MODEL_SCORES = Table(
    "model_scores",
    {**_string_columns("model", "metric"), "value": "double", "scored_at": "timestamp"},
)
# Staged rows removed by deduplication. Unlike the audit log, this table keeps income as raw text.
REMOVED_CLIENT_ROWS = Table(
    "removed_client_rows", {**STG_CLIENTS.columns, "removed_at": "timestamp"}
)

# Quarantine

REJECTED_LINES = Table(
    "rejected_lines",
    {
        "feed": "string",
        **_bigint_columns("file_id", "line_no"),
        **_string_columns("line", "reason"),
    },
    key=("feed", "file_id", "line_no"),
)
REJECTED_CLIENTS = Table(
    "rejected_clients",
    {**_string_columns(*CLIENT_FIELDS, "reason"), "origin": _ORIGIN_TYPE},
    key=("origin",),
)
REJECTED_PRODUCTS = Table(
    "rejected_products",
    {**_string_columns(*PRODUCT_FIELDS, "reason"), "origin": _ORIGIN_TYPE},
    key=("origin",),
)
_REJECTED_LAPSE_FIELDS = {**RAW_LAPSES.columns, "reasons": "array<string>"}

# Lapses rejected by validation, by the fact table merge, and by the month-partitioned load.
INVALID_LAPSES = Table("invalid_lapses", _REJECTED_LAPSE_FIELDS)
UNMERGED_LAPSES = Table("unmerged_lapses", _REJECTED_LAPSE_FIELDS)
UNDATED_LAPSES = Table("undated_lapses", RAW_LAPSES.columns)

# Derived tables

VALID_LAPSES = Table("valid_lapses", RAW_LAPSES.columns)
LAPSES_BY_MONTH = Table(
    "lapses_by_month", RAW_LAPSES.columns, month=_month_of_lapse_date
)
MONTHLY_LAPSE_MART = Table(
    "monthly_lapse_mart",
    {
        "year": "smallint",
        "month_number": "smallint",
        **_string_columns("province", "tier"),
        **_bigint_columns("lapse_count", "client_count", "policy_count"),
        "premium_total": MONEY_TOTAL_TYPE,
        **_bigint_columns("weekend_count", "inactive_count", "unknown_income_count"),
    },
)
POLICY_MONTH_ENDS = Table(
    "policy_month_ends",
    {
        "month_end": "date",
        **_string_columns("policy_id", "lapse_status"),
        "premium_amount": MONEY_TYPE,
        "is_new_status": "boolean",
    },
    month=lambda: month_key(date_key("month_end")),
)
MONTHLY_SKETCHES = Table(
    "monthly_sketches",
    {
        "year": "smallint",
        "month_number": "smallint",
        "lapse_count": "bigint",
        "clients": "binary",
        "policies": "binary",
    },
)

# Tables maintained by streaming jobs

INGESTED_LAPSES = Table(
    "ingested_lapses",
    {**LAPSE_FIELDS, **_bigint_columns("client_key", "product_key", "lapse_date_key")},
    month=_month_of_lapse_date,
    order=("lapse_date_key",),
)
DAILY_LAPSE_TOTALS = Table(
    "daily_lapse_totals",
    {
        "lapse_date": "date",
        "tier": "string",
        "lapse_count": "bigint",
        "premium_total": MONEY_TOTAL_TYPE,
        "late_count": "bigint",
    },
)
ARRIVAL_CHECKS = Table(
    "arrival_checks",
    {
        "received_date": "date",
        **_string_columns("check_name", "status"),
        **_bigint_columns("rows_affected", "rows_checked"),
    },
)
POLICY_STATES = Table(
    "policy_states",
    {
        **_string_columns("policy_id", "current_status"),
        "status_date": "date",
        "client_id": "string",
        "premium_amount": MONEY_TYPE,
        "first_date": "date",
        "row_count": "bigint",
    },
    key=("policy_id",),
)
