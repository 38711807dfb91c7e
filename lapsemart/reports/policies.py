"""Policy status transition and month-end snapshot reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lag,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    transform,
    trunc,
)

from lapsemart.functions.dates import calendar_bounds
from lapsemart.functions.money import zero_if_null
from lapsemart.functions.text import normalize_code
from lapsemart.operators.dedup import get_latest_per_key
from lapsemart.operators.sequences import look_back
from lapsemart.reports.star import join_calendar
from lapsemart.sources.warehouse import open_warehouse, read_table
from lapsemart.tables import FCT_LAPSES, POLICY_MONTH_ENDS


def get_status_events(facts: DataFrame) -> DataFrame:
    """Return facts with a policy ID, a calendar date and a non-blank, normalized ``status``."""
    status = normalize_code("lapse_status").alias("status")
    columns = "policy_id", "full_date", "lapse_id", "premium_amount"
    events = join_calendar(facts).select(*columns, status)
    return events.filter("policy_id IS NOT NULL AND status != ''")


def get_status_changes(facts: DataFrame) -> DataFrame:
    """Return events that change a policy's ``status``, with ``from_status`` and ``from_date``.

    Both are null for a policy's first status.
    """
    facts = facts.filter(isnotnull("policy_id"))
    add_lag = partial(
        look_back, keys=["policy_id"], order=["full_date", "lapse_id"], skew_of=facts
    )
    events = get_status_events(facts).drop("premium_amount")
    events = add_lag(events, previous={"from_status": col("status")})
    changes = events.filter(~col("from_status").eqNullSafe(col("status")))
    return add_lag(changes, previous={"from_date": col("full_date")})


def policy_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and mean elapsed days for each policy status transition.

    A null ``to_status`` counts the policies that are still in ``from_status``.
    """
    changes = get_status_changes(read_table(spark, data_dir, FCT_LAPSES))
    change_stats = changes.groupBy("from_status", "status").agg(
        count("*").alias("moves"), avg(datediff("full_date", "from_date")).alias("days")
    )
    # The number of policies still in a status is its entries minus its exits, so each transition
    # is expanded into three rows: the transition itself, an entry and an exit.
    stacked = change_stats.selectExpr("""stack(3,
            from_status, status, moves,  days,
            status,      NULL,   moves,  NULL,
            from_status, NULL,   -moves, NULL
        ) AS (from_status, to_status, moves, days)""")
    transitions = (
        stacked.filter(isnotnull("from_status"))
        .groupBy("from_status", "to_status")
        .agg(F.sum("moves").alias("transition_count"), F.max("days").alias("mean_days"))
        .filter("transition_count > 0")
    )
    from_status_total = F.sum("transition_count").over(
        Window.partitionBy("from_status")
    )
    share = (col("transition_count") / from_status_total).alias("share")
    return transitions.select(
        "from_status", "to_status", "transition_count", share, "mean_days"
    )


def get_month_end_states(facts: DataFrame) -> DataFrame:
    """Forward-fill each policy's status and premium to every month end from its first event on.

    Events are first deduplicated to the latest per policy and month to keep windows small.
    """
    events = get_status_events(facts).withColumn("month", trunc("full_date", "month"))
    monthly = get_latest_per_key(
        events, ["policy_id", "month"], ["full_date", "lapse_id"]
    )
    window = Window.partitionBy("policy_id").orderBy("month")
    calendar_end = lit(calendar_bounds(facts.sparkSession)[1])
    spans = monthly.withColumns(
        {
            "through": coalesce(date_sub(lead("month").over(window), 1), calendar_end),
            "changed": ~lag("status").over(window).eqNullSafe(col("status")),
        }
    )
    return spans.withColumn(
        "month_end", _month_ends(col("month"), col("through"))
    ).select(
        "month_end",
        "policy_id",
        col("status").alias("lapse_status"),
        "premium_amount",
        (col("changed") & (col("month_end") == last_day("month"))).alias(
            "is_new_status"
        ),
    )


def policy_month_end_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the month-end policy snapshot and return a monthly roll-forward by status.

    Overwrites the previous snapshot. The result has the opening, entered, left and closing policy
    counts and the closing premium for every month and status.
    """
    facts = read_table(spark, data_dir, FCT_LAPSES)
    with open_warehouse(spark, data_dir, warehouse_dir).load() as load:
        load.replace(POLICY_MONTH_ENDS, get_month_end_states(facts))
    keys = ["month_end", "lapse_status"]
    balances = load.read(POLICY_MONTH_ENDS).groupBy(*keys)
    balances = balances.agg(
        count("*").alias("closing_count"),
        count_if("is_new_status").alias("entered_count"),
        F.sum("premium_amount").alias("premium"),
    )
    statuses = (
        get_status_events(facts).select(col("status").alias("lapse_status")).distinct()
    )
    spine = statuses.withColumn(
        "month_end", _month_ends(*map(lit, calendar_bounds(spark)))
    )
    monthly = spine.join(balances, keys, "left").fillna(
        0, ["closing_count", "entered_count"]
    )
    opening_count = lag("closing_count", 1, 0).over(
        Window.partitionBy(keys[1]).orderBy(keys[0])
    )
    return monthly.select(
        *keys,
        opening_count.alias("opening_count"),
        "entered_count",
        (opening_count + col("entered_count") - col("closing_count")).alias(
            "left_count"
        ),
        "closing_count",
        zero_if_null("premium").alias("closing_premium"),
    )


def _month_ends(start_date: Column, end_date: Column) -> Column:
    """Explode a date range into month-end dates, including both its first and last month."""
    month_diff = months_between(last_day(end_date), last_day(start_date)).cast("int")
    offsets = sequence(lit(0), month_diff)
    return explode(transform(offsets, lambda n: last_day(add_months(start_date, n))))
