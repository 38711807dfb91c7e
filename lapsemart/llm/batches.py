"""Array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``limit``. An oversized row gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        max_offset = cumulative_sizes[start] - sizes[start] + limit
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Batch whole texts by byte size so memory use does not depend on Spark's rows per batch."""
    for rows in bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), dtype=bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def narrow(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype for faster sorts and gathers."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group non-negative integers into (value, indices) pairs, with indices in ascending order."""
    values = narrow(values)
    order = np.argsort(values, kind="stable")
    starts = run_starts(values[order])
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))
