"""Client-level lapse reports. Lapses are included regardless of status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lag,
    least,
    lit,
    map_from_entries,
    months_between,
    row_number,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from lapsemart.functions.dates import calendar_bounds, date_key, utc_day
from lapsemart.functions.money import zero_if_null, total
from lapsemart.operators.sequences import look_back
from lapsemart.operators.skew import skew_aware_join
from lapsemart.plans.cleaning import with_imputed_incomes
from lapsemart.reports.star import StarSchema, join_calendar, lapse_totals
from lapsemart.sources.scratch import materialize
from lapsemart.sources.warehouse import read_tables
from lapsemart.tables import CLIENT_AUDIT, CLIENT_FIELDS, DIM_CLIENTS, FCT_LAPSES

INCOME_BAND_WIDTH = 10_000
TOP_INCOME_BAND = 200_000


def top_clients_by_premium(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the top clients by lapsed premium per province and year, for retention work.

    Ties are broken by ascending ``client_key``.
    """
    star = StarSchema.read(spark, data_dir)
    yearly_totals = (
        star.product_lapses().groupBy("client_key", "year").agg(*lapse_totals())
    )
    # Spark pushes the rank limit down to each task before the shuffle, so even a large province
    # shuffles only each task's top rows for the final ranking.
    rank_window = Window.partitionBy("year", "province").orderBy(
        desc("premium_total"), "client_key"
    )
    ranked = yearly_totals.join(star.clients, "client_key").select(
        "year",
        "province",
        row_number().over(rank_window).alias("premium_rank"),
        "client_key",
        "client_id",
        col("name").alias("client_name"),
        "lapse_count",
        "premium_total",
    )
    return ranked.filter(col("premium_rank") <= top)


def lapse_rate_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of clients with lapses per income band, split by imputation flag.

    Missing incomes are imputed first. Out-of-range incomes are clamped to the lowest or top band.
    """
    star = StarSchema.read(spark, data_dir)
    client_totals = star.product_lapses().groupBy("client_key").agg(*lapse_totals())
    band = floor(col("income") / INCOME_BAND_WIDTH) * INCOME_BAND_WIDTH
    band = (
        when(band < 0, 0).when(band > TOP_INCOME_BAND, TOP_INCOME_BAND).otherwise(band)
    )
    band_totals = (
        with_imputed_incomes(star.clients)
        .join(client_totals, "client_key", "left")
        .groupBy(
            band.cast("int").alias("band_start"),
            coalesce("income_imputed", lit(False)).alias("income_imputed"),
        )
        .agg(
            count("*").alias("client_count"),
            count("lapse_count").alias("lapsed_clients"),
            coalesce(F.sum("lapse_count"), lit(0)).alias("lapse_count"),
            total("premium_total").alias("premium_total"),
        )
    )
    return band_totals.withColumn(
        "lapse_rate", col("lapsed_clients") / col("client_count")
    )


def client_lapse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each client's lapses by date, with days since the last one and cumulative premium."""
    star = StarSchema.read(spark, data_dir)
    lapses = star.lapses(client=["client_id"])
    history = look_back(
        lapses.select(
            "client_key", "client_id", "full_date", "lapse_id", "premium_amount"
        ),
        ["client_key"],
        ["full_date", "lapse_id"],
        previous={"previous_date": col("full_date")},
        running={
            "lapse_number": lit(1),
            "premium_to_date": zero_if_null("premium_amount"),
        },
        skew_of=star.facts,
    )
    return history.select(
        "lapse_id",
        "client_id",
        "full_date",
        "lapse_number",
        datediff("full_date", "previous_date").alias("days_since_previous"),
        zero_if_null("premium_to_date").alias("premium_to_date"),
    )


def repeat_lapse_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into cohorts by first lapse month and count how many lapse in each later month.

    Every cohort has a row for each month up to the end of the calendar, with or without lapses.
    """
    star = StarSchema.read(spark, data_dir)
    # The collected set is bounded by the calendar's months, however many lapses a client has.
    months = collect_set(trunc("full_date", "month")).alias("months")
    client_months = star.product_lapses().groupBy("client_key").agg(months)
    monthly_counts = (
        client_months.join(star.clients, "client_key", "left_semi")
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", "month")
        .count()
    )
    cohorts = monthly_counts.groupBy("cohort_month").agg(
        map_from_entries(collect_list(struct("month", "count"))).alias("clients")
    )
    _, last_day = calendar_bounds(spark)
    max_offset = months_between(trunc(lit(last_day), "month"), "cohort_month").cast(
        "int"
    )
    cohort_size = col("clients")[col("cohort_month")]
    month = add_months("cohort_month", "months_since")
    lapsed_clients = coalesce(try_element_at("clients", month), lit(0))
    return cohorts.withColumn(
        "months_since", explode(sequence(lit(0), max_offset))
    ).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        lapsed_clients.alias("lapsed_clients"),
        (lapsed_clients / cohort_size).alias("repeat_rate"),
    )


def client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild SCD Type 2 history from the audit log, as the client dimension keeps no history.

    Each stored client gets one numbered version per archived record and one for the current row.
    A version is valid from ``valid_from`` up to ``valid_to``; a null bound is open-ended.

    The log contains records dropped by deduplication, but not stored rows overwritten by a load.
    Those are missing here; ``client_change_report`` shows them before the load.
    """
    clients, audit = read_tables(spark, data_dir, DIM_CLIENTS, CLIENT_AUDIT)
    archived = skew_aware_join(
        audit, clients.select("client_id", "client_key"), ["client_id"], "inner"
    )
    columns = ["client_key", *CLIENT_FIELDS]
    prior_versions = archived.select(
        *columns, col("archived_at").alias("valid_to"), "audit_id"
    )
    versions = prior_versions.unionByName(
        clients.select(*columns), allowMissingColumns=True
    )
    history = look_back(
        versions.withColumn("is_current", isnull("audit_id")),
        ["client_id"],
        ["is_current", "valid_to", "audit_id", "client_key"],
        previous={"valid_from": col("valid_to")},
        running={"version": lit(1)},
        skew_of=audit,
    )
    return history.select(*columns, "version", "valid_from", "valid_to", "is_current")


def get_archived_validity_periods(audit: DataFrame) -> DataFrame:
    """Return the validity period, ``first_day`` to ``last_day``, of each archived record.

    Validity is evaluated at the start of each calendar day. Records never valid at the start of
    a day are dropped, so a client has at most one record per day.
    """
    calendar_start, calendar_end = calendar_bounds(audit.sparkSession)
    last_day = utc_day(col("archived_at") - expr("INTERVAL 1 MICROSECOND"))
    record = struct("archived_at", "audit_id", "income", "province")
    periods = (
        audit.filter(last_day >= calendar_start)
        .groupBy("client_id", least(last_day, lit(calendar_end)).alias("last_day"))
        .agg(F.min(record).alias("archived"))
    )
    prev_end = lag("last_day").over(Window.partitionBy("client_id").orderBy("last_day"))
    return periods.withColumn(
        "first_day", coalesce(date_add(prev_end, 1), lit(calendar_start))
    )


def lapses_with_client_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lapse to the client's income and province as of the start of the lapse date.

    An archived record is valid until its ``archived_at``. After the last one, the current
    dimension values apply and ``audit_id`` is null.
    """
    facts, clients, audit = read_tables(
        spark, data_dir, FCT_LAPSES, DIM_CLIENTS, CLIENT_AUDIT
    )
    dated_facts = join_calendar(facts).select(
        "lapse_id", "client_key", "full_date", "lapse_date_key"
    )
    current_clients = clients.select("client_key", "client_id", "income", "province")
    lapses = skew_aware_join(
        dated_facts, current_clients, ["client_key"], "inner", skew_of=facts
    )

    # Bin the range join by exploding each period into the quarters it overlaps, so a lapse is
    # compared with at most 92 periods, however long its client's history is.
    quarters = sequence(
        _quarter_index(date_key("first_day")), _quarter_index(date_key("last_day"))
    )
    periods = materialize(
        get_archived_validity_periods(audit)
        .join(clients.select("client_id", "client_key"), "client_id")
        .drop("client_id")
        .withColumn("quarter", explode(quarters))
    )
    lapse_quarter = _quarter_index(col("lapse_date_key"))
    joined = skew_aware_join(
        lapses.withColumn("quarter", lapse_quarter),
        periods,
        ["client_key", "quarter"],
        condition=col("full_date").between(col("first_day"), col("last_day")),
        skew_of=facts.withColumn("quarter", lapse_quarter),
    )
    as_of_columns = (
        when(isnull("archived"), col(name)).otherwise(col("archived")[name]).alias(name)
        for name in ("income", "province")
    )
    return joined.select(
        "lapse_id", "client_id", "full_date", "archived.audit_id", *as_of_columns
    )


def _quarter_index(key: Column) -> Column:
    """Convert a date key to the number of quarters since year 0."""
    return floor(key / 10_000) * 4 + floor((key % 10_000 - 100) / 300)
