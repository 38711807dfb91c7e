"""Export the client dimension for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first

from lapsemart.sources.exports import write_sorted_csv
from lapsemart.sources.scratch import scratch_path
from lapsemart.sources.warehouse import read_table
from lapsemart.tables import CLIENT_FIELDS, DIM_CLIENTS


def sorted_client_export(
    spark: SparkSession, data_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Export all clients as quoted CSV, sorted by province, income (descending) and id.

    Nulls sort as the greatest value, as they do in PostgreSQL. Reading the files in ``export_dir``
    in name order preserves the global sort order. Returns the rows with their sort positions.
    """
    clients = read_table(spark, data_dir, DIM_CLIENTS).select(*CLIENT_FIELDS)
    sort_order = [
        asc_nulls_last("province"),
        desc_nulls_first("income"),
        "client_id",
        "name",
    ]
    sorted_df = write_sorted_csv(
        clients, sort_order, export_dir or scratch_path(spark), "sort_position"
    )
    return sorted_df.select("sort_position", *CLIENT_FIELDS)
