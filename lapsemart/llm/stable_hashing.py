"""Multi-probe locality-sensitive hashing (LSH) with 2-stable projections.

The hash functions follow Datar et al. (2004), and query-directed probing follows Lv et al.,
"Multi-Probe LSH" (2007). Inner product search is reduced to nearest neighbour search using the
extra coordinate of Neyshabur and Srebro (2015), which maps every vector onto the unit sphere.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from lapsemart.llm.batches import narrow, concat_ranges, run_starts

# Tuning grid: hashes per table, and bucket widths as multiples of the mean neighbour distance.
_HASH_COUNTS = (1, 2, 4, 6, 8, 10, 12, 16, 20, 24)
_BUCKET_WIDTHS = (2.0, 3.0)
_MAX_PROBES = 256
_MAX_PROBES_IN_MEMORY = 1 << 20

# Probing a bucket costs about as much as scoring this many rows.
_ROWS_PER_PROBE = 2


def map_to_unit_sphere(
    vectors: np.ndarray, max_norm: float | None = None
) -> np.ndarray:
    """Map vectors onto the unit sphere. Pass ``max_norm`` for indexed vectors, but not for queries.

    The closer an indexed point is to a query point, the larger the original vectors' inner product.
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = norms if max_norm is None else max_norm
    return np.hstack(
        [vectors / scale, np.sqrt(np.maximum(0, 1 - (norms / scale) ** 2))]
    )


@dataclass(frozen=True)
class HashTables:
    """LSH tables that quantise random projections into slots. A bucket is one slot per projection.

    Bucket keys are linear in the slot indices, so moving to an adjacent slot takes one addition.
    """

    lines: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    # One row per probe, flagging the slot boundaries to cross, ordered by distance from the query.
    crossings: np.ndarray

    @classmethod
    def draw(cls, dimensions: int, tables: int, hashes: int, width: float, probes: int):
        rng = np.random.default_rng(0)
        return cls(
            rng.standard_normal((dimensions, tables, hashes)) / width,
            rng.random((tables, hashes)),
            rng.integers(-(2**63), 2**63, (tables, hashes)),
            build_probe_sequence(hashes, probes),
        )

    @classmethod
    def single_bucket(cls, dimensions: int) -> HashTables:
        """Create a single table with no hash functions, for exact search."""
        return cls.draw(dimensions, tables=1, hashes=0, width=1.0, probes=1)

    def only(self, table_index: int) -> HashTables:
        table_slice = slice(table_index, table_index + 1)
        shifts = self.shifts[table_slice]
        multipliers = self.multipliers[table_slice]
        return HashTables(
            self.lines[:, table_slice], shifts, multipliers, self.crossings
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table."""
        return np.hstack(
            [self.only(table)._locate(points)[0] for table in range(len(self.shifts))]
        )

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each point and table, most promising first."""
        bucket_keys, slot_offsets = self._locate(points)
        boundary_order = np.concatenate(
            [slot_offsets, 1 - slot_offsets], axis=2
        ).argsort(axis=2)
        key_deltas = np.hstack([-self.multipliers, self.multipliers])[None]
        return (
            bucket_keys[..., None]
            + np.take_along_axis(key_deltas, boundary_order, 2) @ self.crossings.T
        )

    def probes_in_slices(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``probes`` in batches, since they use far more memory than the points."""
        batch_size = max(
            1, _MAX_PROBES_IN_MEMORY // (len(self.shifts) * len(self.crossings))
        )
        return (
            self.probes(points[start : start + batch_size])
            for start in range(0, len(points), batch_size)
        )

    def candidates(
        self, points: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the distinct indices of the points in each query's probed buckets."""
        num_tables = len(self.shifts)
        # Every table has a bucket with key 0, so offset the keys per table to avoid collisions.
        table_offsets = np.arange(num_tables)
        keys = (self.buckets(points) + table_offsets).ravel()
        order = np.argsort(keys)
        point_indices = narrow(order // num_tables)
        starts = run_starts(keys[order])
        bucket_keys = pd.Index(keys[order[starts]])
        sizes = np.diff(starts, append=len(keys))
        for probes in self.probes_in_slices(queries):
            bucket_indices = bucket_keys.get_indexer(
                (probes + table_offsets[:, None]).ravel()
            )
            for buckets in bucket_indices.reshape(len(probes), -1):
                buckets = buckets[buckets >= 0]
                is_candidate = np.zeros(len(points), dtype=bool)
                is_candidate[
                    point_indices.take(concat_ranges(starts[buckets], sizes[buckets]))
                ] = True
                yield np.flatnonzero(is_candidate)

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = np.tensordot(points, self.lines, 1) + self.shifts
        slots = np.floor(projections)
        return (slots.astype(np.int64) * self.multipliers).sum(
            axis=2
        ), projections - slots


def build_probe_sequence(hashes: int, probes: int) -> np.ndarray:
    """Return the most likely perturbation sets (boundaries to cross), starting with the empty set.

    The probability of finding a neighbour decreases with the sum of the expected squared distances
    to a set's boundaries. Boundaries ``j`` and ``2 * hashes - 1 - j`` are opposite ends of the
    same slot, so no set contains both.
    """
    ranks = np.arange(1, hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (hashes + 1) + near_costs)[::-1]]
    ).tolist()
    perturbations = [()]
    heap = [(costs[0], (0,))] if hashes else []
    while heap and len(perturbations) < probes:
        cost, (*prefix, last) = heapq.heappop(heap)
        is_valid = len(costs) - 1 - last not in prefix
        if is_valid:
            perturbations.append((*prefix, last))
        if last + 1 < len(costs):
            heapq.heappush(
                heap, (cost - costs[last] + costs[last + 1], (*prefix, last + 1))
            )
            if is_valid:
                heapq.heappush(
                    heap, (cost + costs[last + 1], (*prefix, last, last + 1))
                )
    crossings = np.zeros((len(perturbations), len(costs)), dtype=np.int64)
    for row, boundaries in zip(crossings, perturbations):
        row[list(boundaries)] = 1
    return crossings


def tune_hash_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    query_indices: np.ndarray,
    sample: np.ndarray,
    total_rows: int,
    tables: int,
    recall: float,
) -> HashTables:
    """Return the lowest-cost hash tables that reach the target ``recall`` on the queries.

    All points must already be mapped to the unit sphere. ``query_indices`` maps each true neighbour
    to its query. Candidate counts are estimated on ``sample`` and scaled up to ``total_rows``.
    """
    mean_distance = max(
        np.linalg.norm(queries[query_indices] - neighbours, axis=1).mean(), 1e-6
    )
    options = [(np.inf, HashTables.single_bucket(queries.shape[1]))]
    for width in _BUCKET_WIDTHS:
        for hashes in _HASH_COUNTS:
            index = HashTables.draw(
                queries.shape[1], tables, hashes, width * mean_distance, _MAX_PROBES
            )
            probes = index.probes(queries)
            num_probes = _min_probes_for_recall(
                probes, index.buckets(neighbours), query_indices, recall
            )
            if num_probes is None:
                break
            num_candidates = (
                _mean_candidates_per_query(
                    probes[..., :num_probes], index.buckets(sample)
                )
                * total_rows
                / len(sample)
            )
            cost = num_candidates + _ROWS_PER_PROBE * tables * num_probes
            options.append(
                (cost, replace(index, crossings=index.crossings[:num_probes]))
            )
    return min(options, key=lambda option: option[0])[1]


def _min_probes_for_recall(
    probes: np.ndarray, buckets: np.ndarray, query_indices: np.ndarray, recall: float
) -> int | None:
    cumulative_hits = np.zeros(probes.shape[2])
    starts = run_starts(query_indices)
    for query, neighbour_buckets in zip(
        query_indices[starts], np.split(buckets, starts[1:])
    ):
        is_hit = (probes[query] == neighbour_buckets[..., None]).any(axis=1)
        cumulative_hits += np.logical_or.accumulate(is_hit, axis=1).sum(axis=0)
    qualifying_probes = np.flatnonzero(cumulative_hits >= recall * len(query_indices))
    return int(qualifying_probes[0]) + 1 if len(qualifying_probes) else None


def _mean_candidates_per_query(probes: np.ndarray, buckets: np.ndarray) -> float:
    total = 0
    for probe_keys, bucket_keys in zip(
        probes.swapaxes(0, 1), np.sort(buckets, axis=0).T
    ):
        total += (
            np.searchsorted(bucket_keys, probe_keys, "right")
            - np.searchsorted(bucket_keys, probe_keys)
        ).sum()
    return total / len(probes)
