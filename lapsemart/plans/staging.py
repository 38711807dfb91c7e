"""Load the landed client, product and lapse files into the staging tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    get,
    isnotnull,
    lit,
    nullif,
    signum,
    size,
    struct,
    transform,
    when,
)

from lapsemart.functions.delimited import split_fields
from lapsemart.functions.text import normalize_header_name
from lapsemart.operators.conform import conform_columns
from lapsemart.session import run_in_parallel
from lapsemart.sources.landing import read_landed_lines, read_landed_rows, locate_feed
from lapsemart.sources.literals import create_literal_df
from lapsemart.sources.warehouse import Load, open_warehouse
from lapsemart.tables import (
    CLIENT_FIELDS,
    CLIENT_FILES,
    PRODUCT_FIELDS,
    PRODUCT_FILES,
    RAW_LAPSES,
    REJECTED_LINES,
    STG_CLIENTS,
    STG_LAPSES,
    STG_PRODUCTS,
    Table,
)

log = logging.getLogger(__name__)

CLIENT_SEPARATOR = ","
PRODUCT_SEPARATOR = "|"
FILE_FEEDS = ("clients", "products")


class StagingCounts(NamedTuple):
    rows_loaded: int
    rows_rejected: int


def parse_header_names(header: Column) -> Column:
    """Parse a client file's header line into normalised column names."""
    return transform(split_fields(header, CLIENT_SEPARATOR), normalize_header_name)


def has_duplicates(names: Column) -> Column:
    return size(array_distinct(names)) < size(names)


def read_client_records(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = (),
    only: DataFrame | None = None,
) -> DataFrame:
    """Read the client files' data lines, mapping fields to columns using each file's header.

    ``reason`` holds the rejection reason, or null for a valid line. Fields that are empty or
    match one of the ``null_tokens`` become null.
    """
    lines = read_landed_lines(spark, path, _read_client_header, only)
    header = col("header")
    reason = when(header["has_collision"], "HEADER_COLLISION").otherwise(
        field_count_error("_fields", header["width"])
    )
    positions = {name: header[name] for name in CLIENT_FIELDS}
    records = _parse_records(lines, "clients", CLIENT_SEPARATOR, positions, reason)
    return (
        records.replace(list(null_tokens), None, list(CLIENT_FIELDS))
        if null_tokens
        else records
    )


def parse_product_records(lines: DataFrame) -> DataFrame:
    """Parse product lines by field position, skipping each file's banner line.

    ``reason`` holds the rejection reason, or null for a valid line.
    """
    positions = {name: lit(index) for index, name in enumerate(PRODUCT_FIELDS)}
    reason = field_count_error("_fields", lit(len(PRODUCT_FIELDS)))
    return _parse_records(
        lines.filter("line_no > 1"), "products", PRODUCT_SEPARATOR, positions, reason
    )


def _read_client_header(files: DataFrame) -> DataFrame:
    """Parse each header into its width, collision flag and column positions (-1 if missing)."""
    names = col("header")
    layout = struct(
        size(names).alias("width"),
        has_duplicates(names).alias("has_collision"),
        *(
            (array_position(names, name) - 1).cast("int").alias(name)
            for name in CLIENT_FIELDS
        ),
    )
    return files.withColumn("header", parse_header_names(col("header"))).withColumn(
        "header", layout
    )


def field_count_error(fields_column: str, expected_count: Column) -> Column:
    """Return the error code for too few or too many fields, or null if the count is correct."""
    # Reference the fields column once, so that filtering on the error splits each line only once.
    error_codes = lit(["TOO_FEW_FIELDS", None, "TOO_MANY_FIELDS"])
    return get(
        error_codes, signum(size(fields_column) - expected_count).cast("int") + 1
    )


def _parse_records(
    lines: DataFrame,
    feed: str,
    separator: str,
    positions: dict[str, Column],
    reason: Column,
) -> DataFrame:
    return lines.withColumn("_fields", split_fields(col("line"), separator)).select(
        lit(feed).alias("feed"),
        "file_id",
        "landed_at",
        "line_no",
        "line",
        *(
            nullif(get("_fields", index), lit("")).alias(name)
            for name, index in positions.items()
        ),
        reason.alias("reason"),
    )


def to_staging_rows(records: DataFrame, table: Table) -> DataFrame:
    """Return the well-formed records, conformed to the staging table's schema."""
    return conform_columns(records.filter("reason IS NULL"), table.columns)


def quarantine_lines(load: Load, records: DataFrame) -> int:
    """Upsert malformed lines into quarantine, keyed by file and line, and return their count."""
    return load.upsert(REJECTED_LINES, records.filter("reason IS NOT NULL"))


def stage_clients(
    load: Load,
    path: str,
    null_tokens: Sequence[str] = (),
    only: DataFrame | None = None,
) -> StagingCounts:
    """Overwrite the client staging table from all files, or from those listed in ``only``."""
    return _stage_records(
        load, STG_CLIENTS, read_client_records(load.spark, path, null_tokens, only)
    )


def stage_products(
    load: Load, path: str, only: DataFrame | None = None
) -> StagingCounts:
    """Overwrite the product staging table from all files, or from those listed in ``only``."""
    lines = read_landed_lines(load.spark, path, only=only)
    return _stage_records(load, STG_PRODUCTS, parse_product_records(lines))


def stage_lapses(load: Load, path: str) -> StagingCounts:
    """Overwrite the lapse staging table from the Parquet file, matching columns by name."""
    lapses = read_landed_rows(load.spark, path, STG_LAPSES)
    return _log_staging_counts(
        STG_LAPSES, StagingCounts(load.replace(STG_LAPSES, lapses), 0)
    )


def _stage_records(load: Load, table: Table, records: DataFrame) -> StagingCounts:
    conformed = conform_columns(records, {**table.columns, **REJECTED_LINES.columns})
    accepted, rejected = load.write_split(
        table, REJECTED_LINES, conformed, isnotnull("reason")
    )
    counts = StagingCounts(
        load.replace(table, accepted), load.upsert(REJECTED_LINES, rejected)
    )
    return _log_staging_counts(table, counts)


def _log_staging_counts(table: Table, counts: StagingCounts) -> StagingCounts:
    log.info("%s: loaded %d rows, rejected %d", table.name, *counts)
    return counts


_FEEDS = {
    "clients": (CLIENT_FILES, stage_clients),
    "products": (PRODUCT_FILES, stage_products),
    "lapses": (RAW_LAPSES, stage_lapses),
}


def locate_feeds(
    spark: SparkSession,
    landing_dir: str,
    feeds: Sequence[str] = tuple(_FEEDS),
    **paths: str | None,
) -> dict[str, str]:
    """Resolve each feed's path. All feeds must have landed; ``paths`` holds per-feed overrides."""
    return {
        feed: locate_feed(spark, landing_dir, _FEEDS[feed][0], paths.get(feed))
        for feed in feeds
    }


def stage_feeds(load: Load, paths: Mapping[str, str]) -> dict[str, StagingCounts]:
    """Stage the feeds at the given paths in parallel."""
    steps = (partial(_FEEDS[feed][1], load, path) for feed, path in paths.items())
    return dict(zip(paths, run_in_parallel(load.spark, *steps)))


def load_client_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    path: str | None = None,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Load the landed client CSV files, whose headers differ, into the client staging table.

    Columns are matched by normalised name: missing ones are null and extra ones are dropped. Values
    remain untrimmed strings. Only empty fields and ``null_tokens``, such as "N/A", become null.
    Lines with the wrong field count and files with duplicate column names are quarantined.
    ``path`` overrides the default input file or directory. Returns the staged rows.
    """
    path = locate_feed(spark, data_dir, CLIENT_FILES, path)
    with open_warehouse(spark, data_dir, warehouse_dir).load() as load:
        stage_clients(load, path, null_tokens)
    return load.read(STG_CLIENTS).select("file_id", *CLIENT_FIELDS)


def load_product_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    path: str | None = None,
) -> DataFrame:
    """Load the pipe-delimited product exports into the product staging table.

    The first line of each file is a banner and is always skipped. Lines without
    exactly four fields are quarantined. ``path`` overrides the default input file or
    directory. Returns the staged rows.
    """
    path = locate_feed(spark, data_dir, PRODUCT_FILES, path)
    with open_warehouse(spark, data_dir, warehouse_dir).load() as load:
        stage_products(load, path)
    return load.read(STG_PRODUCTS).select("file_id", *PRODUCT_FIELDS)


def load_lapse_file(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    path: str | None = None,
) -> DataFrame:
    """Load the Parquet lapse file into the lapse staging table, overwriting existing rows.

    Values are not cleaned or validated. A trial run has no existing table to overwrite, so it loads
    the file twice. ``path`` overrides the default input file or directory. Returns the
    staged rows.
    """
    path = locate_feed(spark, data_dir, RAW_LAPSES, path)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    for _ in range(1 if warehouse_dir else 2):
        with warehouse.load() as load:
            stage_lapses(load, path)
    return warehouse.read(STG_LAPSES)


def load_all_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite all three staging tables atomically and return each feed's row counts."""
    paths = locate_feeds(spark, data_dir)
    with open_warehouse(spark, data_dir, warehouse_dir).load() as load:
        counts_by_feed = stage_feeds(load, paths)
    report = [
        {"feed": feed, "rows_read": sum(counts), **counts._asdict()}
        for feed, counts in counts_by_feed.items()
    ]
    return create_literal_df(
        spark,
        report,
        "feed string, rows_read bigint, rows_loaded bigint, rows_rejected bigint",
    )


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine every malformed line with its location and reason, for the data provider.

    Returns the quarantine table. Reruns do not create duplicates.
    """
    paths = locate_feeds(spark, data_dir, FILE_FEEDS)
    clients = read_client_records(spark, paths["clients"]).select(
        *REJECTED_LINES.columns
    )
    products = parse_product_records(read_landed_lines(spark, paths["products"]))
    with open_warehouse(spark, data_dir, warehouse_dir).load() as load:
        quarantine_lines(load, clients.union(products.select(*REJECTED_LINES.columns)))
    return load.read(REJECTED_LINES)
