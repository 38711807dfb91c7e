"""Pre-load reports on the data quality of the staged feeds and the changes they would apply."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)

from lapsemart.functions.dates import in_calendar
from lapsemart.functions.money import parse_money, total
from lapsemart.functions.text import is_blank, normalize_code
from lapsemart.operators.checks import check_status
from lapsemart.operators.merge import find_new_rows
from lapsemart.plans.dimensions import CLIENTS, PRODUCTS, Dimension
from lapsemart.sources.literals import create_literal_df
from lapsemart.sources.warehouse import read_tables
from lapsemart.tables import (
    DIM_CLIENTS,
    DIM_PRODUCTS,
    FCT_LAPSES,
    RAW_LAPSES,
    STG_CLIENTS,
    STG_PRODUCTS,
)


def staging_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five data quality checks on the staged data to show what a load must repair or drop.

    A lapse's client or product counts as known if it exists in the dimension or in staging.
    """
    clients, products, lapses, stored_clients, stored_products = read_tables(
        spark,
        data_dir,
        STG_CLIENTS,
        STG_PRODUCTS,
        RAW_LAPSES,
        DIM_CLIENTS,
        DIM_PRODUCTS,
    )
    client_id = col("client_id")
    product_code = normalize_code("product_code")
    known_ids = stored_clients.select(client_id).union(clients.select(client_id))
    known_codes = stored_products.select("product_code").union(
        products.select(product_code)
    )
    client_counts = clients.groupBy(client_id).count()
    is_duplicate = ~is_blank(client_id) & (col("count") > 1)
    counts = {
        "blank_income": clients.agg(count_if(is_blank("income")), count("*")),
        "duplicate_clients": client_counts.agg(count_if(is_duplicate), F.sum("count")),
        "unknown_client": _count_unknown_keys(lapses, client_id, known_ids),
        "unknown_product": _count_unknown_keys(lapses, product_code, known_codes),
        "invalid_date": lapses.agg(
            count_if(~in_calendar(spark, "lapse_date")), count("*")
        ),
    }
    results = (df.select(lit(name), "*") for name, df in counts.items())
    checks = reduce(DataFrame.union, results).toDF(
        "check_name", "rows_affected", "rows_checked"
    )
    status = check_status(col("rows_affected")).alias("status")
    return checks.fillna(0).select(
        "check_name", status, "rows_affected", "rows_checked"
    )


def _count_unknown_keys(
    lapses: DataFrame, key: Column, known_keys: DataFrame
) -> DataFrame:
    """Return one row with the count of lapses whose key is blank or unknown, and the total."""
    lapse_keys = lapses.select(key.alias("key"), lit(False).alias("is_known"))
    all_keys = lapse_keys.union(known_keys.withColumn("is_known", lit(True)))
    per_key = all_keys.groupBy("key").agg(
        bool_or("is_known").alias("is_known"),
        count_if(~col("is_known")).alias("lapses"),
    )
    is_unknown = is_blank("key") | ~col("is_known")
    return per_key.agg(F.sum(when(is_unknown, col("lapses"))), F.sum("lapses"))


def profile_text_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the null, blank, padded and distinct values in every string column of the tables.

    Each table is scanned once and aggregated to value counts before the metrics are computed.
    """
    value_dfs, defaults = [], []
    for table_name, df in tables.items():
        names = [name for name, dtype in df.dtypes if dtype == "string"]
        defaults += [
            {"table_name": table_name, "column_name": name, "count": 0}
            for name in names
        ]
        unpivoted = df.unpivot([], names, "column_name", "value")
        value_dfs.append(unpivoted.select(lit(table_name).alias("table_name"), "*"))
    counts = (
        reduce(DataFrame.union, value_dfs)
        .groupBy("table_name", "column_name", "value")
        .count()
    )
    # Zero-count placeholder rows keep the columns of an empty table in the profile.
    schema = "table_name string, column_name string, value string, count bigint"
    counts = counts.union(create_literal_df(counts.sparkSession, defaults, schema))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    value, trimmed = col("value"), trim("value")
    return counts.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(trimmed == "").alias("blank_count"),
        count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_count"),
        count(value).alias("distinct_count"),
        count_distinct(normalize_code(value)).alias("normalized_distinct_count"),
        F.max(length(value)).alias("max_length"),
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the three staged feeds. All counts are exact."""
    feeds = (STG_CLIENTS, STG_PRODUCTS, RAW_LAPSES)
    tables = read_tables(spark, data_dir, *feeds)
    return profile_text_columns({feed.name: df for feed, df in zip(feeds, tables)})


def find_pending_overwrites(
    dimension: Dimension, staged: DataFrame, stored: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Diff stored against latest staged records: one row per changed field, values as strings."""
    latest_staged = dimension.winners(dimension.screen(staged).accepted)
    comparisons = (
        struct(
            lit(name).alias("field_name"),
            col(f"old.{name}").cast("string").alias("old_value"),
            col(f"new.{name}").cast("string").alias("new_value"),
        )
        for name in fields
    )
    key = dimension.natural_key
    joined = stored.alias("old").join(latest_staged.alias("new"), key)
    field_values = joined.select(key, inline(array(*comparisons)), "new.origin.seq")
    return field_values.filter("old_value IS DISTINCT FROM new_value")


def client_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored client values that the next upsert would overwrite, one row per field.

    The dimension keeps no history (SCD Type 1), so the upsert discards the old values.
    """
    staged, stored = read_tables(spark, data_dir, STG_CLIENTS, DIM_CLIENTS)
    return find_pending_overwrites(
        CLIENTS, staged, stored, ["name", "income", "province"]
    )


def product_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored product values the next upsert would overwrite, with affected fact counts.

    A new tier or status restates all of a product's past lapses in every report.
    """
    staged, stored, facts = read_tables(
        spark, data_dir, STG_PRODUCTS, DIM_PRODUCTS, FCT_LAPSES
    )
    changes = find_pending_overwrites(
        PRODUCTS, staged, stored, ["product_name", "tier", "is_active"]
    )
    counts = _with_lapse_count(stored, facts, "product_key").select(
        "product_code", "lapse_count"
    )
    return changes.join(counts, "product_code")


def clients_missing_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored clients absent from staging, with the number of facts that reference each.

    An upsert never deletes, so these would otherwise go unnoticed.
    """
    stored, staged, facts = read_tables(
        spark, data_dir, DIM_CLIENTS, STG_CLIENTS, FCT_LAPSES
    )
    missing = find_new_rows(
        stored, staged.select("client_id").distinct(), ["client_id"]
    )
    details = missing.select("client_key", "client_id", "name", "province")
    return _with_lapse_count(details, facts, "client_key")


def _with_lapse_count(
    dimension: DataFrame, facts: DataFrame, join_key: str
) -> DataFrame:
    counts = facts.groupBy(join_key).agg(count("*").alias("lapse_count"))
    return dimension.join(counts, join_key, "left").fillna({"lapse_count": 0})


def late_arriving_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that are referenced by raw lapses but are not in the dimension yet.

    ``outlook`` is STAGED if the next load will insert the client, REJECTED if all of their staged
    rows have an unparseable income, and UNKNOWN if they are not staged at all.
    """
    lapses, stored, staged = read_tables(
        spark, data_dir, RAW_LAPSES, DIM_CLIENTS, STG_CLIENTS
    )
    with_client_id = lapses.filter(~is_blank("client_id"))
    client_totals = with_client_id.groupBy("client_id").agg(
        count("*").alias("lapse_count"),
        total("premium_amount").alias("premium_total"),
        F.min("received_at").alias("first_received_at"),
    )
    is_loadable = is_blank("income") | parse_money("income").isNotNull()
    staging_status = staged.groupBy("client_id").agg(
        F.min(when(is_loadable, col("batch_date"))).alias("first_batch_date"),
        when(bool_or(is_loadable), "STAGED").otherwise("REJECTED").alias("outlook"),
    )
    late_clients = find_new_rows(client_totals, stored, ["client_id"])
    return late_clients.join(staging_status, "client_id", "left").fillna(
        {"outlook": "UNKNOWN"}
    )
