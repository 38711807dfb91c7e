"""Deduplicate a stored client dimension that has multiple rows per client id."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, when

from lapsemart.operators.merge import find_new_rows
from lapsemart.operators.skew import skew_aware_join
from lapsemart.plans.cleaning import AUDIT_ACTION, archive_clients
from lapsemart.session import run_in_parallel
from lapsemart.sources.scratch import materialize, materialize_with_count
from lapsemart.sources.warehouse import Load, open_warehouse
from lapsemart.tables import CLIENT_AUDIT, CLIENT_FIELDS, DIM_CLIENTS, FCT_LAPSES


def find_duplicate_clients(clients: DataFrame) -> DataFrame:
    """Return all but the highest-keyed row per client id, with that key as ``surviving_key``."""
    max_key = F.max("client_key").alias("surviving_key")
    id_counts = clients.groupBy("client_id").agg(max_key, count("*").alias("copies"))
    duplicate_ids = materialize(id_counts.filter("copies > 1").drop("copies"))
    return skew_aware_join(clients, duplicate_ids, ["client_id"], "inner").filter(
        "client_key < surviving_key"
    )


def repair_clients(load: Load) -> DataFrame:
    """Deduplicate the client dimension by id, archive the duplicates and reassign their facts.

    Returns every original row with the action taken and its fact counts before and after.
    """
    clients = load.read(DIM_CLIENTS)
    facts = load.read(FCT_LAPSES)
    duplicates, duplicate_count = materialize_with_count(
        find_duplicate_clients(clients)
    )
    key_mapping = duplicates.select("client_key", "surviving_key")

    def reassign_facts() -> int:
        affected_facts = skew_aware_join(facts, key_mapping, ["client_key"], "inner")
        return load.upsert(
            FCT_LAPSES, affected_facts.withColumn("client_key", col("surviving_key"))
        )

    if duplicate_count:
        run_in_parallel(
            load.spark,
            reassign_facts,
            lambda: archive_clients(load, duplicates, "client_key"),
            lambda: load.replace(
                DIM_CLIENTS, find_new_rows(clients, key_mapping, ["client_key"])
            ),
        )

    report = clients.join(key_mapping, "client_key", "left").select(
        "client_key",
        *CLIENT_FIELDS,
        when(isnull("surviving_key"), "KEPT").otherwise(AUDIT_ACTION).alias("action"),
        coalesce("surviving_key", "client_key").alias("surviving_key"),
    )
    for count_column, facts_df in (
        ("facts_before", facts),
        ("facts_after", load.read(FCT_LAPSES)),
    ):
        counts = facts_df.groupBy("client_key").agg(count("*").alias(count_column))
        report = report.join(counts, "client_key", "left").fillna({count_column: 0})
    return report


def repair_client_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Archive and delete duplicate clients in the stored dimension, keeping the highest key per id.

    Facts are reassigned to the surviving key and keep their ids. The dimension, facts and audit log
    are updated atomically, and the duplicate check passes afterwards. The repair is idempotent.
    """
    stored_tables = [DIM_CLIENTS, FCT_LAPSES, CLIENT_AUDIT]
    with open_warehouse(spark, data_dir, warehouse_dir, stored=stored_tables).load(
        run_time
    ) as load:
        return repair_clients(load)
