"""Tests that the generic operators return exact results and distribute hot keys across tasks."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_first,
    expr,
    input_file_name,
    lag,
    lit,
    spark_partition_id,
)

from lapsemart.operators.checks import count_orphans, count_duplicate_keys
from lapsemart.operators.components import connected_components
from lapsemart.operators.conform import conform_columns, normalize_column_names
from lapsemart.operators.dedup import get_latest_per_key, find_superseded_rows
from lapsemart.operators.impute import impute_group_median
from lapsemart.operators.medians import compute_exact_medians
from lapsemart.operators.merge import assign_surrogate_keys, upsert, prefilter_target
from lapsemart.operators.numbering import number_rows
from lapsemart.operators.sequences import look_back
from lapsemart.operators.similarity import find_pairs_within_one_edit
from lapsemart.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    hot_key_filter,
    estimate_salt_counts,
    skew_aware_join,
)
from tests import brute_force
from tests.support import row_multiset, jobs_started, session_settings, tuples

ROW_COUNT = 9_000


@pytest.fixture
def skewed(spark, as_on_a_cluster):
    """Yield a skewed DataFrame: a third of the keys are 0, a third are null, the rest are rare."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "500"}):
        yield spark.range(ROW_COUNT, numPartitions=8).withColumn("key", key)


def get_max_row_share(df, group_col=None) -> float:
    """Return the largest fraction of rows in one partition, or one ``group_col`` group if given."""
    groups_df = df.select(
        (spark_partition_id() if group_col is None else group_col).alias("unit")
    )
    counts = Counter(tuples(groups_df))
    return max(counts.values()) / counts.total()


def test_detects_hot_keys_including_null(skewed):
    hot_df = skewed.filter(hot_key_filter(skewed, ["key"]))
    assert set(tuples(hot_df.select("key"))) == {(0,), (None,)}
    assert hot_key_filter(skewed, ["id"]) is None


def test_hot_key_count_is_not_capped(spark, as_on_a_cluster):
    df = spark.range(15_000).withColumn("key", col("id") % 1500)
    assert df.filter(hot_key_filter(df, ["key"])).count() == 15_000
    running_count_df = look_back(df, ["key"], ["id"], running={"place": lit(1)})
    assert all(
        row_number == 1 + row_id // 1500
        for row_id, _, row_number in tuples(running_count_df)
    )


def test_salt_counts_scale_with_key_frequency_and_reuse_sample(spark, as_on_a_cluster):
    key = expr("CASE WHEN id < 5000 THEN -1 WHEN id < 5100 THEN -2 ELSE id END")
    df = spark.range(10_000).withColumn("key", key)
    salt_counts = dict(tuples(df.select("key", estimate_salt_counts(df, ["key"]))))
    assert (salt_counts[-1], salt_counts[-2], salt_counts[9999]) == (8, 2, 1)
    with jobs_started(spark) as jobs:
        estimate_salt_counts(df.withColumn("other", lit(1)), ["key"])
    assert jobs == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(spark, skewed, how, match_nulls):
    labels = [(key, f"label {key}") for key in [None, *range(0, 1000, 2)]]
    lookup_df = spark.createDataFrame(labels, "key int, label string")
    join_condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if match_nulls
        else skewed.key == lookup_df.key
    )
    expected_df = skewed.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert row_multiset(
        skew_aware_join(skewed, lookup_df, ["key"], how, match_nulls=match_nulls)
    ) == row_multiset(expected_df)


@pytest.mark.parametrize("row_id", [None, "id"])
def test_salted_join_distributes_hot_key_across_tasks(spark, skewed, row_id):
    lookup_df = spark.range(1000).toDF("key")

    def get_max_hot_key_share(joined_df) -> float:
        with_partition_id_df = joined_df.withColumn("task", spark_partition_id())
        return get_max_row_share(with_partition_id_df.filter("key = 0"), col("task"))

    assert get_max_hot_key_share(skewed.join(lookup_df, "key")) == 1
    for df in (skewed, skewed.coalesce(1)):
        assert (
            get_max_hot_key_share(
                skew_aware_join(df, lookup_df, ["key"], "inner", row_id=row_id)
            )
            < 0.5
        )
    assert (
        get_max_hot_key_share(
            skew_aware_join(skewed.select("key"), lookup_df, ["key"], "inner")
        )
        < 0.5
    )


def test_salted_join_rejects_unsupported_join_type(skewed):
    with pytest.raises(ValueError, match="cannot be a full join"):
        skew_aware_join(skewed, skewed, ["key"], "full")


def test_look_back_on_skewed_keys_matches_single_window(skewed):
    value = expr("nullif(id % 7, 0)")
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select("*", lag(value).over(window), F.sum("id").over(window))
    actual_df = look_back(
        skewed,
        ["key"],
        ["id"],
        previous={"before": value},
        running={"total": col("id")},
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)
    assert len(actual_df.inputFiles()) == 8


def test_row_numbers_follow_sort_order_regardless_of_partitioning(skewed):
    order_by = [desc_nulls_first("key"), asc("id")]
    expected = row_multiset(
        skewed.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
    assert row_multiset(number_rows(skewed, order_by, "place")) == expected
    assert (
        row_multiset(number_rows(skewed.repartition(3), order_by, "place")) == expected
    )


def test_identical_rows_are_numbered_across_multiple_tasks(skewed):
    numbered_df = number_rows(
        skewed.select(lit("same").alias("text")), ["text"], "place"
    )
    assert sorted(row_number for _, row_number in tuples(numbered_df)) == list(
        range(1, ROW_COUNT + 1)
    )
    assert get_max_row_share(numbered_df, input_file_name()) < 0.4


def test_latest_and_superseded_rows_account_for_every_input_row(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, "old"),
            ("a", 3, None),
            ("a", 2, "old"),
            (None, 4, "x"),
            (None, 5, "y"),
        ],
        "key string, seq int, value string",
    )
    latest_rows = row_multiset(get_latest_per_key(df, ["key"], ["seq"]))
    assert latest_rows == Counter([("a", 3, None), (None, 5, "y")])
    assert latest_rows + row_multiset(
        find_superseded_rows(df, ["key"], "seq")
    ) == row_multiset(df)


def test_upsert_writes_nulls_keeps_unmatched_rows_and_assigns_surrogate_keys(spark):
    schema = "id bigint, code string, value string"
    target_df = spark.createDataFrame([(3, "a", "old"), (7, "b", "kept")], schema)
    batch_df = spark.createDataFrame(
        [(3, "a", None), (None, "9", "x"), (None, "10", "y")], schema
    )
    merged_df = upsert(
        target_df, assign_surrogate_keys(batch_df, target_df, "id", ["code"]), ["id"]
    )
    assert row_multiset(merged_df) == Counter(
        [(3, "a", None), (7, "b", "kept"), (8, "10", "y"), (9, "9", "x")]
    )


def test_target_prefilter_broadcasts_only_small_batches(spark):
    target_df = spark.range(2_000_000)
    assert sorted(tuples(prefilter_target(target_df, spark.range(-1, 2), ["id"]))) == [
        (0,),
        (1,),
    ]
    assert prefilter_target(target_df, spark.range(1, 2_000_000), ["id"]) is target_df


def test_medians_are_exact_to_the_cent(spark):
    rng = random.Random(1)
    cents = {
        None: [100, 201],
        0: [-100, -201],
        1: [10**14 - 1] * 2,
        2: [1 - 10**14, 10**14 - 2],
    }
    for group in range(3, 300):
        limit = 10 ** rng.randrange(14)
        cents[group] = [rng.randint(-limit, limit) for _ in range(rng.randint(1, 60))]
    amounts = {
        group: [Decimal(n).scaleb(-2) for n in values]
        for group, values in cents.items()
    }
    rows = [
        (group, amount)
        for group, values in amounts.items()
        for amount in [*values, None]
    ]
    df = spark.createDataFrame([*rows, (-1, None)], "group int, amount decimal(14,2)")
    assert dict(tuples(compute_exact_medians(df, ["group"], "amount"))) == {
        group: statistics.median(values).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for group, values in amounts.items()
    }


def run_median_imputation(spark, rows):
    df = spark.createDataFrame(rows, "group string, value decimal(14,2), flag boolean")
    return impute_group_median(df, "value", "group", "flag", min_known=30)


def test_imputation_uses_global_median_for_small_or_null_groups(spark):
    observed = [("enough", Decimal(1), False)] * 30 + [("short", Decimal(2), None)] * 29
    observed += [("middle", Decimal(5), False)] * 40 + [(None, Decimal(9), False)] * 30
    missing = [("enough", None, False), ("short", Decimal(2), True), (None, None, None)]
    imputed = [
        ("enough", Decimal(1), True),
        ("short", Decimal(5), True),
        (None, Decimal(5), True),
    ]
    assert row_multiset(run_median_imputation(spark, observed + missing)) == Counter(
        observed + imputed
    )
    assert row_multiset(run_median_imputation(spark, observed + imputed)) == Counter(
        observed + imputed
    )


def test_imputation_without_observed_values_returns_flagged_nulls(spark):
    rows = [("a", None, False), ("a", Decimal(3), True)]
    assert tuples(run_median_imputation(spark, rows)) == [("a", None, True)] * 2


def test_checks_count_duplicate_keys_and_orphan_rows(spark):
    keys_df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "key int")
    assert tuples(count_duplicate_keys(keys_df, ["key"])) == [(1,)]
    assert tuples(count_orphans(keys_df, keys_df.filter("key IS DISTINCT FROM 1"))) == [
        (4,)
    ]


def test_columns_are_matched_by_normalized_name(spark):
    source_df = spark.createDataFrame([("x", 7)], ["Extra.Column", " Client ID\t"])
    conformed_df = conform_columns(
        normalize_column_names(source_df), {"client_id": "string", "day": "date"}
    )
    assert conformed_df.dtypes == [("client_id", "string"), ("day", "date")]
    assert tuples(conformed_df) == [("7", None)]
    with pytest.raises(ValueError, match="collide once normalised: client_id"):
        normalize_column_names(source_df.toDF("client_id", "Client Id"))


def test_connected_components_on_path_star_and_random_graphs(spark, as_on_a_cluster):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(200), 200))) + list(
        pairwise(range(200, 300))
    )
    edges += [(450, leaf) for leaf in range(300, 600)] + [
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    expected = [
        (node, min(nodes))
        for nodes in brute_force.components(edges)
        for node in sorted(nodes)[1:]
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert row_multiset(components_df) == Counter(expected)


def test_all_pairs_within_one_edit_are_found_once(spark, as_on_a_cluster):
    texts = [
        "".join(letters)
        for n in range(5)
        for letters in product("aé\U0001f600", repeat=n)
    ]
    texts += (
        ["popular"] * 25 + ["populär"] * 7 + ["poplar", "xpopular", "popualr", "loner"]
    )
    rows = [(key, key % 5 == 0, text) for key, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "key int, block boolean, text string")
    pairs_df = find_pairs_within_one_edit(df, "key", ["block"], "text", tile_rows=4)
    assert row_multiset(pairs_df.select("a.key", "b.key", "distance")) == Counter(
        brute_force.close_pairs(rows)
    )


def test_long_strings_are_compared_without_truncation(spark):
    text = "".join(random.Random(3).choices("abc", k=2_500))
    rows = [(1, 0, text), (2, 0, text + "x"), (3, 0, text[:-2] + "yz")]
    df = spark.createDataFrame(rows, "key int, block int, text string")
    pairs_df = find_pairs_within_one_edit(df, "key", ["block"], "text")
    assert tuples(pairs_df.select("a.key", "b.key", "distance")) == [(1, 2, 1)]
