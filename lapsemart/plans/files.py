"""File-level jobs for the landing zone: checksums, header drift detection and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from lapsemart.functions.delimited import quoted_csv_line
from lapsemart.operators.sequences import look_back
from lapsemart.operators.skew import skew_aware_join
from lapsemart.plans.staging import (
    FILE_FEEDS,
    has_duplicates,
    parse_header_names,
    locate_feeds,
    parse_product_records,
    quarantine_lines,
)
from lapsemart.session import run_in_parallel
from lapsemart.sources.exports import write_files
from lapsemart.sources.landing import (
    read_landed_files,
    read_landed_headers,
    read_landed_lines,
    locate_feed,
)
from lapsemart.sources.scratch import materialize, scratch_path
from lapsemart.sources.warehouse import open_warehouse
from lapsemart.tables import (
    CLIENT_FIELDS,
    CLIENT_FILES,
    FILE_MANIFEST,
    PRODUCT_FIELDS,
    PRODUCT_FILES,
)


def compute_file_checksums(files: DataFrame, feed: str) -> DataFrame:
    """Compute the size and SHA-256 checksum of each file's raw bytes."""
    return files.select(
        lit(feed).alias("feed"),
        "file_id",
        "file_name",
        "landed_at",
        octet_length("content").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )


def classify_deliveries(manifest: DataFrame) -> DataFrame:
    """Label each file NEW, CHANGED or UNCHANGED against the previous delivery of the same name."""
    lagged_df = look_back(
        manifest,
        ["feed", "file_name"],
        ["landed_at", "file_id"],
        previous={"before": col("sha256")},
    )
    delivery_status = (
        when(col("before").isNull(), "NEW")
        .when(col("before") == col("sha256"), "UNCHANGED")
        .otherwise("CHANGED")
    )
    return lagged_df.withColumn("delivery", delivery_status).drop("landed_at", "before")


def source_checksums(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record each landed file's checksum and classify the file as new, changed or unchanged.

    The manifest retains entries from earlier runs, so duplicate deliveries are still detected
    after the landing directory has been cleared.
    """
    paths = locate_feeds(spark, data_dir, FILE_FEEDS)
    clients, products = (
        compute_file_checksums(read_landed_files(spark, paths[feed]), feed)
        for feed in paths
    )
    with open_warehouse(spark, data_dir, warehouse_dir).load() as load:
        load.upsert(FILE_MANIFEST, clients.union(products))
    return classify_deliveries(load.read(FILE_MANIFEST))


def client_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client file's missing staging columns and the extra columns a load would drop."""
    headers = read_landed_headers(
        spark, locate_feed(spark, data_dir, CLIENT_FILES)
    ).select(
        "file_id",
        coalesce(parse_header_names(col("header")), array()).alias("header_columns"),
    )
    header_columns = col("header_columns")
    return headers.select(
        "*",
        array_except(lit(list(CLIENT_FIELDS)), header_columns).alias("missing_columns"),
        F.filter(header_columns, lambda name: ~name.isin(*CLIENT_FIELDS)).alias(
            "extra_columns"
        ),
        has_duplicates(header_columns).alias("has_collision"),
    )


def convert_product_lines(lines: DataFrame) -> DataFrame:
    """Convert each product ``line`` to quoted CSV, unless it has a rejection ``reason``."""
    csv_line = quoted_csv_line(array(*PRODUCT_FIELDS))
    line = when(isnull("reason"), csv_line).otherwise(col("line")).alias("line")
    return parse_product_records(lines).select(
        "feed", "file_id", "line_no", line, "reason"
    )


def convert_product_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Convert each product export to fully quoted CSV and write the raw file's checksum beside it.

    Writes ``<file_id>_<name>.csv`` and ``<file_id>_<name>.sha256`` to ``export_dir`` for every
    source file, and quarantines rejected lines. Returns the lines of the converted files.
    """
    path = locate_feed(spark, data_dir, PRODUCT_FILES)
    sanitized_name = regexp_replace(
        regexp_replace("file_name", r"\.\w*\z", ""), r"[^\w-]", "_"
    )
    stem = format_string("%s_%.200s", "file_id", sanitized_name).alias("stem")
    checksums = compute_file_checksums(read_landed_files(spark, path), "products")
    files = materialize(checksums.select("file_id", stem, "sha256"))
    records = materialize(convert_product_lines(read_landed_lines(spark, path)))

    first_line_no = lit(1).cast("bigint").alias("line_no")
    header = quoted_csv_line(lit(list(PRODUCT_FIELDS))).alias("line")
    valid_lines = records.filter("reason IS NULL").select("file_id", "line_no", "line")
    lines = files.select("file_id", first_line_no, header).union(valid_lines)
    csv_df = skew_aware_join(lines, files, ["file_id"], "inner").select(
        concat("stem", lit(".csv")).alias("name"),
        "line_no",
        concat("line", lit("\n")).alias("content"),
    )
    export_df = csv_df.union(
        files.select(concat("stem", lit(".sha256")), first_line_no, "sha256")
    )
    with open_warehouse(spark, data_dir, warehouse_dir).load() as load:
        run_in_parallel(
            spark,
            lambda: write_files(
                export_df, export_dir or scratch_path(spark), order="line_no"
            ),
            lambda: quarantine_lines(load, records),
        )
    numbered_lines = look_back(
        lines, ["file_id"], ["line_no"], running={"position": lit(1)}
    )
    return numbered_lines.select("file_id", col("position").alias("line_no"), "line")
