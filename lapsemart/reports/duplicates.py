"""Duplicate detection in staged and stored data: keys, facts, spelling variants and clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from lapsemart.functions.money import zero_if_null
from lapsemart.functions.text import is_blank, lower, normalize_code
from lapsemart.operators.components import connected_components
from lapsemart.operators.dedup import find_duplicate_keys, get_latest_per_key
from lapsemart.operators.sequences import look_back
from lapsemart.operators.similarity import (
    find_transposition_pairs,
    find_pairs_within_one_edit,
)
from lapsemart.operators.skew import skew_aware_join
from lapsemart.plans.cleaning import observed_income
from lapsemart.plans.dimensions import with_origin
from lapsemart.sources.scratch import materialize
from lapsemart.sources.warehouse import read_table
from lapsemart.tables import (
    DIM_CLIENTS,
    FCT_LAPSES,
    RAW_LAPSES,
    STG_CLIENTS,
    STG_PRODUCTS,
)


def duplicate_client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate client ids in staging and flag those with conflicting records.

    Records are compared as raw text. All null ids count as one key.
    """
    staged = read_table(spark, data_dir, STG_CLIENTS)
    version_count = count_distinct(struct("name", "income", "province"))
    key_stats = staged.groupBy("client_id").agg(
        count("*").alias("row_count"),
        version_count.alias("version_count"),
        (version_count > 1).alias("is_conflict"),
        F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"),
    )
    return key_stats.filter("row_count > 1")


def rank_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank staged product rows that share a normalized code by recency; a load keeps rank 1."""
    products_with_code = read_table(spark, data_dir, STG_PRODUCTS).filter(
        ~is_blank("product_code")
    )
    staged = with_origin(products_with_code).select(
        "origin",
        "seq",
        normalize_code("product_code").alias("product_code"),
        col("product_code").alias("raw_code"),
        "product_name",
        "tier",
        "status",
    )
    keys = ["product_code"]
    duplicates = skew_aware_join(
        staged, find_duplicate_keys(staged, keys), keys, "inner"
    )
    ranked = look_back(
        duplicates, keys, ["origin"], running={"age_rank": lit(1)}, skew_of=staged
    )
    recency_rank = (col("copies") - col("age_rank") + 1).alias("recency_rank")
    return ranked.select(*duplicates.columns, recency_rank).drop("origin")


def duplicate_lapse_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events loaded more than once and the amount by which they inflate premium totals.

    Facts are duplicates if they differ only in id and load time. Facts without a policy id cannot
    be told apart and are excluded.
    """
    facts = read_table(spark, data_dir, FCT_LAPSES).filter(~is_blank("policy_id"))
    event_columns = [
        name for name in FCT_LAPSES.columns if name not in ("lapse_id", "loaded_at")
    ]
    events = facts.groupBy(*event_columns).agg(
        F.min("lapse_id").alias("first_lapse_id"), count("*").alias("copies")
    )
    surplus_premium = zero_if_null(col("premium_amount") * (col("copies") - 1))
    return events.filter("copies > 1").withColumn("surplus_premium", surplus_premium)


def province_spelling_map(
    spark: SparkSession, data_dir: str, *, dominance: int = 10
) -> DataFrame:
    """Suggest a canonical spelling for each stored spelling of a province.

    Variants split a province in every report, and their clients are not imputed with its median
    income. Spellings that differ only in case and surrounding spaces map to the most frequent
    variant (``CASE``). That group is then mapped, transitively, to a name one edit or transposition
    away that is at least ``dominance`` times as frequent (``TYPO``). Every canonical spelling
    therefore maps to itself.
    """
    clients = read_table(spark, data_dir, DIM_CLIENTS).filter(~is_blank("province"))
    province_counts = clients.groupBy("province").agg(count("*").alias("client_count"))
    spellings = materialize(
        province_counts.withColumn("folded", lower(trim("province")))
    )
    names = get_latest_per_key(
        spellings, ["folded"], ["client_count"], uses=F.sum("client_count")
    )

    typos = _find_typo_corrections(names, dominance)
    canonical = names.select("folded", col("province").alias("usual")).join(
        typos, "folded", "left"
    )
    error_type = (
        when(isnotnull("corrected"), "TYPO")
        .when(col("province") != col("usual"), "CASE")
        .otherwise("NONE")
    )
    return spellings.join(canonical, "folded").select(
        "province",
        "client_count",
        coalesce("corrected", "usual").alias("usual_spelling"),
        error_type.alias("fault"),
    )


def _find_typo_corrections(names: DataFrame, dominance: int) -> DataFrame:
    """Resolve each misspelled ``folded`` name transitively to its final ``corrected`` spelling."""
    names = names.select("folded", "province", "uses", lit(0).alias("block"))
    edit_pairs = find_pairs_within_one_edit(
        names, "folded", ["block"], "folded"
    ).select("a", "b")
    transposition_pairs = find_transposition_pairs(names, "folded")
    source, target = (
        struct(f"{side}.uses", f"{side}.province", f"{side}.folded") for side in "ab"
    )
    corrections = materialize(
        transposition_pairs.union(edit_pairs)
        .union(edit_pairs.select("b", "a"))
        .filter((col("b.uses") >= col("a.uses") * dominance) & (target > source))
        .groupBy("a.folded")
        .agg(F.max(target).alias("to"))
    )
    # Pointer jumping halves each chain per pass. Chains lead to more frequent names, so never cycle.
    while True:
        next_hops = corrections.toDF("via", "next")
        joined = corrections.join(next_hops, col("to.folded") == col("via"), "left")
        if joined.filter(isnotnull("next")).isEmpty():
            return corrections.select("folded", col("to.province").alias("corrected"))
        corrections = materialize(
            joined.select("folded", coalesce("next", "to").alias("to"))
        )


def near_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of clients that are probably the same person, which deduplication by id misses.

    Two clients match if they have the same province and observed income, and their trimmed,
    lowercased names have an edit distance of at most 1.
    """
    clients = read_table(spark, data_dir, DIM_CLIENTS).select(
        "client_key",
        "client_id",
        "province",
        observed_income().alias("income"),
        lower(trim("name")).alias("name"),
    )
    candidates = clients.dropna(subset=["province", "income"]).filter("name != ''")
    pairs = find_pairs_within_one_edit(
        candidates, "client_key", ["province", "income"], "name"
    )
    return pairs.select(
        col("a.client_key").alias("client_key_a"),
        col("b.client_key").alias("client_key_b"),
        col("a.client_id").alias("client_id_a"),
        col("b.client_id").alias("client_id_b"),
        col("distance").alias("name_distance"),
    )


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client ids that are linked, directly or transitively, by a shared policy.

    ``group_id`` is the smallest client id in the group. An unlinked id forms its own group.
    """
    lapses = read_table(spark, data_dir, RAW_LAPSES)
    holders = lapses.filter(~is_blank("client_id") & ~is_blank("policy_id")).select(
        "policy_id", "client_id"
    )
    # Linking each holder to the policy's smallest client id connects them with one edge each.
    shared_policies = (
        holders.groupBy("policy_id")
        .agg(F.min("client_id").alias("smallest"), F.max("client_id").alias("largest"))
        .filter("smallest < largest")
    )
    edges = skew_aware_join(
        holders, materialize(shared_policies.drop("largest")), ["policy_id"], "inner"
    )
    roots = connected_components(edges.drop("policy_id")).toDF("client_id", "group_id")

    members = holders.select("client_id").distinct().join(roots, "client_id", "left")
    members = members.withColumn("group_id", coalesce("group_id", "client_id"))
    with_counts = skew_aware_join(
        members, roots.groupBy("group_id").count(), ["group_id"], skew_of=roots
    )
    size_with_root = coalesce("count", lit(0)) + 1
    return with_counts.select(
        "client_id", "group_id", size_with_root.alias("group_size")
    )
