"""Load source lapse rows into fact tables by full rebuild, merge or append."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from lapsemart.functions.dates import date_key, in_calendar, month_key
from lapsemart.functions.money import total
from lapsemart.functions.text import normalize_code
from lapsemart.operators.dedup import get_latest_per_key
from lapsemart.operators.merge import (
    find_new_rows,
    except_all_by_checksum,
    get_latest_surrogate_keys,
    prefilter_target,
)
from lapsemart.operators.numbering import max_id_subquery
from lapsemart.operators.row_ids import fill_row_ids, with_row_ids
from lapsemart.operators.skew import (
    hot_key_filter,
    is_broadcastable,
    skew_aware_join,
    estimate_size_in_bytes,
)
from lapsemart.session import run_in_parallel
from lapsemart.sources.warehouse import Load, open_warehouse
from lapsemart.tables import (
    DIM_CLIENTS,
    DIM_PRODUCTS,
    FCT_LAPSES,
    LAPSES_BY_MONTH,
    MONTH_COLUMN,
    RAW_LAPSES,
    UNDATED_LAPSES,
    UNMERGED_LAPSES,
    Table,
)

# Default cutoff: rows received at or after this time are treated as late-arriving.
LATE_ARRIVAL_CUTOFF = datetime(2026, 12, 1, tzinfo=timezone.utc)

# A lapse event is identified by its date and policy.
_EVENT_KEY = ["lapse_date_key", "policy_id"]
_FACT_VALUE_COLUMNS = ["client_key", "product_key", "premium_amount", "lapse_status"]


def lapse_month() -> Column:
    """Truncate ``lapse_date`` to the first day of its month."""
    return trunc("lapse_date", "month").alias("lapse_month")


def filter_to_lapse_dates(lapses: DataFrame, target_df: DataFrame) -> DataFrame:
    """Filter month-partitioned facts to the dates in ``lapses``, pruning other partitions."""
    date_key_col = date_key("lapse_date")
    key_rows = lapses.select(date_key_col, month_key(date_key_col)).distinct().collect()
    for index, column in enumerate(["lapse_date_key", MONTH_COLUMN]):
        values = {row[index] for row in key_rows}
        in_list = ", ".join(map(str, values - {None})) or "NULL"
        target_df = target_df.filter(
            f"{column} IN ({in_list}) OR {column} IS NULL AND {None in values}"
        )
    return target_df


def with_product_columns(
    lapses: DataFrame,
    products: DataFrame,
    how: str = "left",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join lapses to ``products``, which must have one row per code, on the normalised code."""
    normalized_code = normalize_code("product_code")
    return skew_aware_join(
        lapses.withColumn("_code", normalized_code),
        products.withColumnRenamed("product_code", "_code"),
        ["_code"],
        how,
        skew_of=(skew_of or lapses).withColumn("_code", normalized_code),
    ).drop("_code")


def resolve_keys(
    lapses: DataFrame,
    clients: DataFrame,
    products: DataFrame,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Add client_key, product_key and lapse_date_key. Unmatched keys are null.

    Client ids must match exactly; product codes are trimmed and upper-cased first. If ``lapses``
    is expensive to compute, pass its source table as ``skew_of`` for skew detection.
    """
    product_keys = get_latest_surrogate_keys(products, "product_code", "product_key")
    client_keys = get_latest_surrogate_keys(clients, "client_id", "client_key")
    joined_df = with_product_columns(lapses, product_keys, skew_of=skew_of)
    joined_df = skew_aware_join(
        joined_df, client_keys, ["client_id"], skew_of=skew_of or lapses
    )
    return joined_df.withColumn("lapse_date_key", date_key("lapse_date"))


def _count_distinct_facts(
    lapses: DataFrame, clients: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct facts derived from the source rows, each with its ``count``.

    Duplicate facts of a matched client share a client id, so one shuffle serves both the join and
    the aggregation. Only rows with hot, null or unmatched ids are shuffled on all fact columns.
    """
    fact_columns = [*_EVENT_KEY, *_FACT_VALUE_COLUMNS]
    is_hot = hot_key_filter(lapses, ["client_id"])
    is_null_or_hot = isnull("client_id") | (lit(False) if is_hot is None else is_hot)
    null_or_hot_df = resolve_keys(
        lapses.filter(is_null_or_hot), clients, products, skew_of=lapses
    )

    product_keys = get_latest_surrogate_keys(products, "product_code", "product_key")
    joined_df = (
        with_product_columns(
            lapses.filter(~is_null_or_hot), product_keys, skew_of=lapses
        )
        .withColumn("lapse_date_key", date_key("lapse_date"))
        .repartition("client_id")
        .join(
            get_latest_surrogate_keys(clients, "client_id", "client_key"),
            "client_id",
            "left",
        )
    )
    is_matched = isnotnull("client_key")
    matched_counts = (
        joined_df.filter(is_matched)
        .groupBy("client_id", *fact_columns)
        .count()
        .drop("client_id")
    )
    remaining_df = (
        joined_df.filter(~is_matched)
        .select(*fact_columns)
        .union(null_or_hot_df.select(*fact_columns))
    )
    return matched_counts.union(remaining_df.groupBy(*fact_columns).count())


def build_lapse_facts(
    lapses: DataFrame, clients: DataFrame, products: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one fact per source row, with deterministic ids derived from the row values."""
    fact_counts = _count_distinct_facts(lapses, clients, products)
    facts_with_ids = with_row_ids(
        fact_counts,
        "count",
        "lapse_id",
        FCT_LAPSES.month(),
        estimate_size_in_bytes(lapses),
    )
    return facts_with_ids.withColumn("loaded_at", lit(run_time))


def get_fact_changes(
    lapses: DataFrame,
    target_df: DataFrame,
    clients: DataFrame,
    products: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return the facts to insert or update, using the latest received row for each event."""
    order_by = [
        "received_at",
        "premium_amount",
        "lapse_status",
        "client_id",
        "product_code",
    ]
    events = lapses.withColumn("lapse_date_key", date_key("lapse_date"))
    events = events.filter("policy_id IS NOT NULL AND lapse_date_key IS NOT NULL")
    latest_events = get_latest_per_key(events, _EVENT_KEY, order_by)

    existing_facts = filter_to_lapse_dates(lapses, target_df).select(
        "lapse_id", *_EVENT_KEY
    )
    candidate_facts = (
        prefilter_target(existing_facts, events, _EVENT_KEY)
        if is_broadcastable(lapses)
        else existing_facts
    )
    if (is_hot := hot_key_filter(existing_facts, _EVENT_KEY)) is None:
        changes = latest_events.join(candidate_facts, _EVENT_KEY, "left")
    else:
        # This outer join cannot be salted, so the target's hot keys are joined separately.
        hot_events = latest_events.filter(is_hot)
        hot_facts = existing_facts.filter(is_hot)
        new_events = find_new_rows(
            hot_events, hot_facts.select(*_EVENT_KEY).distinct(), _EVENT_KEY
        )
        changes = (
            latest_events.filter(~is_hot)
            .join(candidate_facts.filter(~is_hot), _EVENT_KEY, "left")
            .unionByName(
                skew_aware_join(
                    hot_facts, hot_events, _EVENT_KEY, "inner", skew_of=existing_facts
                )
            )
            .unionByName(new_events, allowMissingColumns=True)
        )

    facts = resolve_keys(changes, clients, products, skew_of=lapses)
    facts_with_ids = fill_row_ids(
        facts.select("lapse_id", *_EVENT_KEY, *_FACT_VALUE_COLUMNS),
        "lapse_id",
        max_id_subquery(target_df, "lapse_id"),
        FCT_LAPSES.month(),
        estimate_size_in_bytes(lapses)
        + (0 if is_hot is None else estimate_size_in_bytes(existing_facts)),
    )
    return facts_with_ids.withColumn("loaded_at", lit(run_time))


def failed_rule_names(**rules: Column) -> Column:
    """Return an array of the rule names whose failure condition is true, in argument order."""
    names = (
        when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    )
    return array_remove(array(*names), "")


def rebuild_facts(load: Load, source: Table = RAW_LAPSES) -> int:
    """Overwrite the fact table from the source and return the row count."""
    clients = load.read(DIM_CLIENTS)
    products = load.read(DIM_PRODUCTS)
    facts = build_lapse_facts(load.read(source), clients, products, load.run_time)
    return load.replace(
        FCT_LAPSES, load.write(FCT_LAPSES, facts, grouped_by_month=True)
    )


def get_unmergeable_lapses(lapses: DataFrame) -> DataFrame:
    """Return the source rows with a null policy id or lapse date, with rejection ``reasons``."""
    missing_policy = isnull("policy_id")
    missing_date = isnull("lapse_date")
    reasons = failed_rule_names(
        MISSING_POLICY=missing_policy, MISSING_DATE=missing_date
    )
    return lapses.filter(missing_policy | missing_date).withColumn("reasons", reasons)


def merge_facts(load: Load, source: Table = RAW_LAPSES) -> int:
    """Merge the source rows into the fact table and return the number of facts written."""
    input_dfs = (
        load.read(table) for table in (source, FCT_LAPSES, DIM_CLIENTS, DIM_PRODUCTS)
    )
    changes = get_fact_changes(*input_dfs, load.run_time)
    return load.upsert(
        FCT_LAPSES, load.write(FCT_LAPSES, changes, grouped_by_month=True)
    )


def get_new_lapses(lapses: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the source rows missing from ``target_df``, with EXCEPT ALL semantics for duplicates.

    Only target rows whose ``received_at`` is null or within the source's range are read, and
    only hourly buckets whose checksums differ are compared row by row.
    """
    if target_df.isEmpty():
        return lapses
    received_at = col("received_at")
    bounds = lapses.agg(
        *(unix_micros(agg_fn(received_at)) for agg_fn in (F.min, F.max))
    ).first()
    start, end = (timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
    candidate_df = target_df.filter(
        received_at.between(start, end) | received_at.isNull()
    )
    return except_all_by_checksum(
        lapses, candidate_df, floor(unix_seconds(received_at) / 3600)
    )


def append_unstored(load: Load, table: Table, lapses: DataFrame) -> int:
    """Append the source rows not already in the table and return the number appended."""
    return load.append(table, get_new_lapses(lapses, load.read(table, or_empty=True)))


def append_received_lapses(load: Load, until: datetime | None = None) -> int:
    """Append new source rows received before ``until``.

    New rows are detected by content rather than by watermark, so the load is idempotent and picks
    up late arrivals with an old ``received_at``. Existing files are never rewritten. Rows dated
    outside the calendar are quarantined. Returns the number of rows appended.
    """
    lapses, is_in_calendar = load.read(RAW_LAPSES), in_calendar(
        load.spark, "lapse_date"
    )
    if until:
        lapses = lapses.filter(col("received_at") < lit(until))
    return run_in_parallel(
        load.spark,
        lambda: append_unstored(load, LAPSES_BY_MONTH, lapses.filter(is_in_calendar)),
        lambda: append_unstored(load, UNDATED_LAPSES, lapses.filter(~is_in_calendar)),
    )[0]


def build_lapse_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the fact table, partitioned by month, with one fact per source row.

    Rows with an unmatched client or product are kept with a null key so the quality checks can
    flag them. Ids do not depend on input order or partitioning. Returns the table.
    """
    warehouse = open_warehouse(
        spark,
        data_dir,
        warehouse_dir,
        inputs=[RAW_LAPSES],
        stored=[DIM_CLIENTS, DIM_PRODUCTS],
    )
    with warehouse.load(run_time) as load:
        rebuild_facts(load)
    return load.read(FCT_LAPSES).select(*FCT_LAPSES.columns)


def merge_lapse_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Incrementally merge new, late-arriving and corrected source rows into the fact table.

    Facts that match on policy and date are updated and keep their ids; other events are inserted.
    Only changed facts are written. Rows without a policy or a date are quarantined.
    Returns the table.
    """
    stored_tables = [FCT_LAPSES, DIM_CLIENTS, DIM_PRODUCTS]
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, inputs=[RAW_LAPSES], stored=stored_tables
    )
    with warehouse.load(run_time) as load:
        rejected_df = get_unmergeable_lapses(load.read(RAW_LAPSES))
        quarantine = partial(append_unstored, load, UNMERGED_LAPSES, rejected_df)
        run_in_parallel(spark, partial(merge_facts, load), quarantine)
    return load.read(FCT_LAPSES).select(*FCT_LAPSES.columns)


def refresh_late_lapse_months(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    late_from: datetime = LATE_ARRIVAL_CUTOFF,
) -> DataFrame:
    """Append late-arriving lapses, writing only to the affected month partitions.

    Rows received before ``late_from`` are loaded first, and the rest follow as an increment.
    Returns each month's row counts for both loads, and whether the increment affected it.
    """
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, inputs=[RAW_LAPSES], stored=[LAPSES_BY_MONTH]
    )
    for until in (late_from, None):
        with warehouse.load() as load:
            append_received_lapses(load, until)
    is_late = col("received_at") >= lit(late_from)
    by_month = load.read(LAPSES_BY_MONTH).groupBy(lapse_month())
    return by_month.agg(
        count_if(~is_late).alias("rows_before"),
        count_if(is_late).alias("rows_added"),
        bool_or(is_late).alias("touched"),
        total("premium_amount").alias("premium_total"),
    )
