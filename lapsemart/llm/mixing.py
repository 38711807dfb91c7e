"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents, reshuffled for each pass. A document's virtual finish time
is the queue's cumulative word count through that document, divided by the source's target. Sorting
all queues by finish time interleaves them proportionally, and the mix is truncated at the budget.

Only ids and sizes are sorted, always with range partitioning, so skewed sources are supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from lapsemart.llm.corpus import (
    document_key,
    fetch_documents,
    sanitize_text,
    split_words,
)
from lapsemart.operators.numbering import number_rows
from lapsemart.operators.skew import skew_aware_join
from lapsemart.sources.literals import create_literal_df
from lapsemart.sources.scratch import materialize


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` per ``source`` by repeating ``cycle`` in code point order, nulls last."""
    sources = materialize(documents.select("source").distinct())
    ranked_df = number_rows(sources, [col("source").asc_nulls_last()], "rank")
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked_df.select(
        "source", lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_passes: int,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times, and at which offsets, each document appears in the mix.

    The budget is ``budget_share`` times the total word count. It is allocated by ``weights``, and
    sources without a weight get none. Each target is capped at ``max_passes`` times the source's
    word count, and the excess is redistributed. Documents are never truncated, so each source ends
    within one document of its target, and the mix stays within the budget.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, and
    ``offsets``: the word offset of each occurrence of the document in the mix.

    Rows are deduplicated on id, source and text, and identified by ``key``. Null ids and sources
    are ordinary values, and null text has size 0. Ties are broken by a hash of key and ``seed``, so
    the result does not depend on input partitioning. Other columns are ignored, and empty input
    returns no rows.
    """
    if budget_share < 0 or max_passes < 1:
        raise ValueError(
            "A mix needs a budget that is not negative, and at least one pass"
        )
    size = F.size(split_words(sanitize_text())).cast("long").alias("size")
    sizes = documents.select(document_key("source").alias("key"), "source", size)
    sizes = materialize(sizes.distinct())
    sources, budget = _compute_source_targets(sizes, weights, budget_share, max_passes)

    queues = _build_source_queues(sizes, sources, max_passes, seed)
    mix_df = _with_cumulative_words(queues, ["finish", "draw", "key"]).filter(
        col("words") <= budget
    )
    offsets = sort_array(collect_list(col("words") - col("size"))).alias("offsets")
    return (
        skew_aware_join(sizes, sources, ["source"], match_nulls=True)
        .join(mix_df.groupBy("key").agg(offsets), "key", "left")
        .withColumn("offsets", coalesce("offsets", array()))
        .select(
            "key.doc_id", "source", "size", "source_size", "target", "offsets", "key"
        )
    )


def mix_documents(
    documents: DataFrame, plan: DataFrame, in_order: bool = False
) -> DataFrame:
    """Return each document, with all its columns, once per occurrence in the ``plan_mix`` plan.

    ``in_order`` sorts the rows by mix offset, at the cost of a second shuffle of the text.
    """
    selected_df = fetch_documents(
        documents, document_key("source"), plan.select("key", "offsets")
    )
    exploded_df = selected_df.select("document", explode("offsets").alias("offset"))
    return (exploded_df.orderBy("offset") if in_order else exploded_df).select(
        "document.*"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_passes: int
) -> tuple[DataFrame, float]:
    """Return each ``source_size`` and ``target``, and the budget, without collecting sources."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        skew_aware_join(totals, weights, ["source"], match_nulls=True)
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = greatest("weight", lit(0.0))
    cap = max_passes * col("source_size")

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        sums = F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        capped_words, uncapped_weight = sources.agg(*sums).first()
        if not uncapped_weight or (budget - capped_words) / uncapped_weight <= level:
            break
        level = (budget - capped_words) / uncapped_weight
    target = least(cap.cast("double"), level * weight).alias("target")
    return sources.select("source", "source_size", target), budget


def _build_source_queues(
    sizes: DataFrame, sources: DataFrame, max_passes: int, seed: int
) -> DataFrame:
    """Queue each source's documents until its target is met, and add virtual ``finish`` times."""
    passes = sizes.withColumn("pass", explode(lit(list(range(max_passes)))))
    hashed_df = passes.withColumn("draw", xxhash64(lit(seed), "pass", "key"))
    cumulative_df = _with_cumulative_words(hashed_df, ["source", "pass", "draw", "key"])
    offsets = cumulative_df.groupBy("source").agg(
        F.min(col("words") - col("size")).alias("earlier")
    )
    source_stats = materialize(
        skew_aware_join(sources, offsets, ["source"], match_nulls=True)
    )
    queued_words = col("words") - col("earlier")
    return (
        skew_aware_join(
            cumulative_df, source_stats, ["source"], "inner", match_nulls=True
        )
        .filter(queued_words - col("size") < col("target"))
        .select("key", "size", "draw", (queued_words / col("target")).alias("finish"))
    )


def _with_cumulative_words(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``words``, the inclusive running total of ``size`` over rows sorted by ``order``.

    Running totals are materialized per range partition; only one total per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = sorted_df.withColumns(
        {"range": spark_partition_id(), "words": col("size")}
    )
    partial_sums = materialize(
        sorted_df.mapInArrow(_accumulate_words, sorted_df.schema)
    )
    offsets, running_total = [], 0
    for partition_id, words in sorted(
        partial_sums.groupBy("range").sum("size").collect()
    ):
        offsets.append({"range": partition_id, "shift": running_total})
        running_total += words
    offsets_df = broadcast(
        create_literal_df(df.sparkSession, offsets, "range int, shift bigint")
    )
    words = (col("words") + col("shift")).alias("words")
    return partial_sums.join(offsets_df, "range").select(*df.columns, words)


def _accumulate_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        yield batch.drop_columns("words").append_column(
            "words", running_total + np.cumsum(sizes)
        )
        running_total += sizes.sum()
