"""Connected components of an arbitrary graph.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never increases, and the number of
iterations is logarithmic in component size, so long chains are cheap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least, lit

from lapsemart.operators.skew import skew_aware_join
from lapsemart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, which is its smallest node.

    ``edges`` must have two non-null columns of the same type. Root nodes get no row of their own.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    directed_edges = materialize(
        _combine_edges_per_batch(directed_edges.filter("node != root").distinct())
    )
    while not _has_converged(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges


def local_connected_components(src: pa.Array, dst: pa.Array) -> pa.RecordBatch:
    """Compute ``connected_components`` for an in-memory edge list."""
    endpoints = pa.concat_arrays([src, dst])
    nodes = endpoints.unique().sort()
    edges = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    parents = np.arange(len(nodes), dtype=edges.dtype)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    leaves = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "root": nodes.take(parents[leaves])}
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    root_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = skew_aware_join(edges, root_neighbours, ["root"])
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _smallest_neighbours(edges)
    siblings = skew_aware_join(edges, min_neighbours, ["node"], "inner").filter(
        "root != smallest"
    )
    return (
        min_neighbours.union(siblings.select("root", "smallest"))
        .toDF("node", "root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    leaves = edges.select("node", lit(True).alias("is_leaf"))
    endpoints = leaves.union(edges.select("root", lit(False)))
    is_unconverged = bool_or("is_leaf") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _combine_edges_per_batch(edges: DataFrame) -> DataFrame:
    """Reduce each Arrow batch to star graphs, a map-side combine that saves distributed passes."""
    return edges.mapInArrow(
        lambda batches: (local_connected_components(*b.columns) for b in batches),
        edges.schema,
    )
