"""Maximum inner product search with multiprobe p-stable locality-sensitive hashing (LSH).

Each row hashes to one bucket per table, and a query probes its own buckets and the most likely
adjacent ones. Spark cogroups rows and queries into tiles of bounded size, so buckets are never
truncated. Each tile merges the candidates from its tables, scores them exactly and emits the top k.

A tile normally covers all tables for its rows, so vectors are not replicated per table. When there
are so many tiles that replicating every query to all of them costs more, each table's buckets are
partitioned into cells, and a query goes only to the cells it probes. Both give the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)

from lapsemart.llm.batches import lengths_to_offsets
from lapsemart.llm.stable_hashing import (
    HashTables,
    map_to_unit_sphere,
    tune_hash_tables,
)
from lapsemart.operators.skew import skew_aware_join
from lapsemart.sources.scratch import materialize, materialize_with_count

_CANDIDATE_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building an LSH index.

    Hashes per table, bucket width and probes are tuned until ``sample_queries`` queries reach the
    target ``recall`` against an exact search of all rows. The cost of each configuration is
    estimated from ``sample_rows`` rows. Only these samples are collected. ``tile_values`` roughly
    caps the vector components per side of a tile; it bounds task memory without affecting results.
    """

    tables: int = 16
    recall: float = 0.95
    sample_queries: int = 128
    sample_rows: int = 2048
    tile_values: int = 1 << 22


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision, with ties broken by ascending id. A query never matches its own id. Queries with
    fewer than ``k`` candidates fall back to exact search, so they get fewer only if no more exist.

    Rows are dropped if the id or vector is null, or if the vector is zero, has a null or non-finite
    component or differs from the most common dimension. Duplicate ids are reduced to their highest
    score. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("A search must ask for at least one neighbour")
    rows = _prepare_vectors(vectors)
    dim_stats = rows.groupBy(F.size("embedding").alias("length"))
    dim_stats = dim_stats.agg(F.count("*").alias("rows"), F.max("norm"))
    dim, num_rows, max_norm = dim_stats.orderBy(desc("rows"), "length").first() or (
        1,
        0,
        1.0,
    )
    rows, queries = (
        df.filter(F.size("embedding") == dim).drop("norm")
        for df in (rows, _prepare_vectors(queries))
    )
    tile_rows = max(1, settings.tile_values // dim)
    scorer = _TileScorer(HashTables.single_bucket(dim + 1), max_norm, k)
    exact_index = _Index(rows, num_rows, tile_rows, scorer)

    results = materialize(
        _tune_index(exact_index, queries, settings).search(queries, queries.count())
    )
    complete_ids = results.filter(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    fallback_df, num_fallback = materialize_with_count(
        queries.join(complete_ids, "vec_id", "left_anti")
    )
    if not num_fallback:
        return results
    complete_df = results.join(
        fallback_df.select(col("vec_id").alias("query_id")), "query_id", "left_anti"
    )
    return complete_df.unionByName(exact_index.search(fallback_df, num_fallback))


@dataclass(frozen=True)
class _TileScorer:
    """Scores the queries in one tile against that tile's rows."""

    tables: HashTables
    max_norm: float
    k: int

    def best(self, rows: pa.Table, queries: pa.Table) -> pa.Table:
        """Score the rows in each query's buckets and return its top ``k`` distinct ids."""
        if not (rows.num_rows and queries.num_rows):
            return _CANDIDATE_ARROW_SCHEMA.empty_table()
        ids = rows["vec_id"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(rows["embedding"])
        query_vectors = _to_matrix(queries["embedding"])
        candidates = self.tables.candidates(
            map_to_unit_sphere(vectors, self.max_norm),
            map_to_unit_sphere(query_vectors),
        )
        fetch_k = self.k + len(ids) - len(np.unique(ids))
        results = []
        for query_id, query, indices in zip(query_ids, query_vectors, candidates):
            indices = indices[ids[indices] != query_id]
            # Unlike a BLAS product, this sums every row in the same order, so equal vectors tie.
            scores = np.einsum("ij,j->i", vectors.take(indices, axis=0), query)
            if len(indices) > fetch_k:
                meets_cutoff = scores >= np.partition(scores, -fetch_k)[-fetch_k]
                indices = indices[meets_cutoff]
                scores = scores[meets_cutoff]
            top = np.lexsort([ids[indices], -scores])[:fetch_k]
            if fetch_k > self.k:
                top = top[
                    np.sort(np.unique(ids[indices[top]], return_index=True)[1])[
                        : self.k
                    ]
                ]
            results.append(
                (np.full(len(top), query_id), ids[indices[top]], scores[top])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            schema=_CANDIDATE_ARROW_SCHEMA,
        )


@dataclass(frozen=True)
class _Index:
    rows: DataFrame
    count: int
    tile_rows: int
    scorer: _TileScorer

    def search(self, queries: DataFrame, num_queries: int) -> DataFrame:
        """Return each query's ranked neighbours, using the strategy with the smaller shuffle."""
        by_bucket = is_cheaper_by_bucket(
            self.count, num_queries, self.tile_rows, self.scorer.tables
        )
        candidates = (
            self._by_bucket(queries)
            if by_bucket
            else self._with_all_tables(queries, num_queries)
        )
        return _rank_top_k(candidates, self.scorer.k)

    def _with_all_tables(self, queries: DataFrame, num_queries: int) -> DataFrame:
        scorer = self.scorer
        # Shrink tiles to use every core, as long as replicated queries do not outnumber the rows.
        cores = queries.sparkSession.sparkContext.defaultParallelism
        row_stripes = max(
            1,
            ceil(self.count / self.tile_rows),
            min(cores, self.count // max(num_queries, 1)),
        )
        query_stripes = max(1, ceil(num_queries / self.tile_rows))
        stripes = {"across": lit(row_stripes), "down": lit(query_stripes)}
        row_groups, query_groups = _group_by_tile(
            self.rows.withColumns(stripes), queries.withColumns(stripes)
        )

        def score_tile(rows: pa.Table, queries: pa.Table) -> pa.Table:
            return scorer.best(rows, queries)

        return row_groups.cogroup(query_groups).applyInArrow(
            score_tile, _CANDIDATE_SCHEMA
        )

    def _by_bucket(self, queries: DataFrame) -> DataFrame:
        scorer, tables = self.scorer, self.scorer.tables
        num_cells = _cells_per_table(self.count, self.tile_rows)

        def get_buckets(vectors: np.ndarray) -> Iterator[np.ndarray]:
            yield tables.buckets(map_to_unit_sphere(vectors, scorer.max_norm))[
                ..., None
            ]

        def get_probes(vectors: np.ndarray) -> Iterator[np.ndarray]:
            return tables.probes_in_slices(map_to_unit_sphere(vectors))

        def score_tile(
            key: tuple[pa.Scalar, ...], rows: pa.Table, queries: pa.Table
        ) -> pa.Table:
            return replace(
                scorer, tables=tables.only(key[0].as_py() // num_cells)
            ).best(rows, queries)

        sides = _assign_cells(self.rows, get_buckets, num_cells), _assign_cells(
            queries, get_probes, num_cells
        )
        row_groups, query_groups = _group_by_tile(
            *_with_stripe_counts(*sides, self.tile_rows), "cell"
        )
        return row_groups.cogroup(query_groups).applyInArrow(
            score_tile, _CANDIDATE_SCHEMA
        )


def is_cheaper_by_bucket(
    rows: int, num_queries: int, tile_rows: int, tables: HashTables
) -> bool:
    """Return whether partitioning each table's buckets into cells shuffles fewer vectors."""

    def estimate_shuffle(num_rows: float, num_queries: float) -> float:
        return num_rows * ceil(num_queries / tile_rows) + num_queries * ceil(
            num_rows / tile_rows
        )

    num_cells = _cells_per_table(rows, tile_rows)
    cell_cost = estimate_shuffle(
        rows / num_cells, num_queries * min(1, len(tables.crossings) / num_cells)
    )
    return len(tables.shifts) * num_cells * cell_cost < estimate_shuffle(
        rows, num_queries
    )


def _cells_per_table(rows: int, tile_rows: int) -> int:
    """Size cells to half a tile on average, so that only skewed cells need more than one tile."""
    return max(1, ceil(2 * rows / tile_rows))


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Materialize the valid rows with a salt, ``draw``, that distinguishes even duplicate rows."""
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    df = vectors.select(
        col("vec_id").cast("long"), "embedding", sqrt(squared_norm).alias("norm")
    )
    norm = col("norm")
    df = df.filter(col("vec_id").isNotNull() & (norm > 0) & (norm < float("inf")))
    return materialize(df.withColumn("draw", F.hash(monotonically_increasing_id())))


def _tune_index(
    exact_index: _Index, queries: DataFrame, settings: SearchSettings
) -> _Index:
    """Tune the hash tables against the exact neighbours of a sample of the queries."""

    def sample(df: DataFrame, size: int) -> DataFrame:
        return df.orderBy(xxhash64("vec_id", "embedding")).limit(size)

    def collect_deduplicated(df: DataFrame) -> pa.Table:
        vectors = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        return vectors.toArrow().sort_by("vec_id")

    scorer = exact_index.scorer
    query_sample = collect_deduplicated(sample(queries, settings.sample_queries))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from scorer.best(pa.table(batch), query_sample).to_batches()

    pairs = _rank_top_k(
        exact_index.rows.mapInArrow(score_partition, _CANDIDATE_SCHEMA), scorer.k
    )
    pairs = pairs.toArrow().sort_by("query_id")
    if not pairs.num_rows:
        return exact_index
    neighbour_ids = broadcast(
        queries.sparkSession.createDataFrame(pairs.select(["vec_id"]))
    )
    neighbours = collect_deduplicated(
        exact_index.rows.join(neighbour_ids, "vec_id", "left_semi")
    )
    row_sample = sample(exact_index.rows, settings.sample_rows).toArrow()
    tables = tune_hash_tables(
        map_to_unit_sphere(_to_matrix(query_sample["embedding"])),
        map_to_unit_sphere(_to_matrix(neighbours["embedding"]), scorer.max_norm)[
            _find_row_indices(pairs["vec_id"], neighbours)
        ],
        _find_row_indices(pairs["query_id"], query_sample),
        map_to_unit_sphere(_to_matrix(row_sample["embedding"]), scorer.max_norm),
        exact_index.count,
        settings.tables,
        settings.recall,
    )
    return replace(exact_index, scorer=replace(scorer, tables=tables))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated_df = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = deduplicated_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _find_row_indices(ids: pa.ChunkedArray, table: pa.Table) -> np.ndarray:
    return np.searchsorted(table["vec_id"].to_numpy(), ids.to_numpy())


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)


def _assign_cells(
    vectors: DataFrame,
    bucket_fn: Callable[[np.ndarray], Iterator[np.ndarray]],
    num_cells: int,
) -> DataFrame:
    """Explode each vector into one row per ``cell`` its buckets map to, ``num_cells`` per table."""

    @arrow_udf("array<long>")
    def get_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for buckets in bucket_fn(_to_matrix(batch)):
                num_vectors, num_tables, num_probes = buckets.shape
                cell_ids = (
                    np.arange(num_tables)[:, None] * num_cells
                    + (buckets >> 16) % num_cells
                )
                offsets = lengths_to_offsets(
                    np.full(num_vectors, num_tables * num_probes)
                )
                yield pa.ListArray.from_arrays(offsets, cell_ids.ravel())

    assigned_df = materialize(
        vectors.withColumn("cell", array_distinct(get_cells("embedding")))
    )
    return assigned_df.withColumn("cell", explode("cell"))


def _with_stripe_counts(
    rows: DataFrame, queries: DataFrame, tile_rows: int
) -> list[DataFrame]:
    """Add each cell's stripe counts for rows (``across``) and queries (``down``) to both sides."""

    def count_stripes(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias(name))

    counts = materialize(
        count_stripes(rows, "across").join(count_stripes(queries, "down"), "cell")
    )
    return [
        skew_aware_join(df, counts, ["cell"], "inner", row_id="draw")
        for df in (rows, queries)
    ]


def _group_by_tile(
    rows: DataFrame, queries: DataFrame, *group_cols: str
) -> list[GroupedData]:
    """Group both sides by tile, pairing every row stripe with every query stripe."""

    def salt_and_group(df: DataFrame, salt_col: str, replicate_col: str) -> GroupedData:
        return (
            df.withColumn(salt_col, pmod("draw", salt_col))
            .withColumn(
                replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
            )
            .drop("draw")
            .groupBy(*group_cols, "across", "down")
        )

    return [
        salt_and_group(rows, "across", "down"),
        salt_and_group(queries, "down", "across"),
    ]
