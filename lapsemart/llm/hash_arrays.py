"""Read-only maps from 64-bit hashes to integer rows, backed by memory-mapped sorted arrays.

Each shard is one Arrow file containing the sorted keys, a directory of bucket offsets indexed by
the leading hash bits, and the dictionary-encoded rows (distinct rows plus a row index per key).
The operating system pages data in on demand and shares it between workers on the same host.
"""

from __future__ import annotations

import os
import shutil
from contextlib import suppress
from dataclasses import dataclass
from functools import lru_cache
from tempfile import NamedTemporaryFile
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem

from lapsemart.llm.batches import narrow, lengths_to_offsets, positions_by_value

_KEYS_PER_BUCKET = 16
_MAX_MAPPED_SHARDS = 4096
_BYTES_PER_READ = 8 << 20


def extend_hash(hashes: np.ndarray | np.uint64, values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more integer, using the SplitMix64 finalizer."""
    mixed = hashes + values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def hash_columns(matrix: np.ndarray) -> np.ndarray:
    """Compute one hash per column of an integer matrix."""
    hashes = np.uint64(0)
    for values in matrix:
        hashes = extend_hash(hashes, values)
    return hashes


@dataclass(frozen=True)
class HashMapLayout:
    """Storage layout of a map whose rows contain ``width`` non-negative integers.

    Unless ``whole_hashes`` is set, keys are truncated to the 32 bits after the bucket prefix. The
    false positive rate is then below one in 250 million lookups, regardless of map size.
    """

    name: str
    shards: int
    width: int
    whole_hashes: bool = False

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard index of each hash, matching Spark's ``pmod`` of the signed hash."""
        return hashes.view(np.int64) % self.shards

    def file_name(self, shard: int) -> str:
        return f"{self.name}-{shard:06}.arrow"

    def write(
        self,
        folder: tuple[FileSystem, str],
        shard: int,
        hashes: np.ndarray,
        values: np.ndarray,
    ) -> None:
        """Write a shard from its sorted hashes and one column of ``values`` per hash.

        The write is atomic and idempotent across task attempts.
        """
        codes, uniques = pd.factorize(hash_columns(values))
        rows = np.zeros((len(uniques), self.width), dtype=np.int64)
        rows[codes] = values.T
        prefix_bits = max(1, (len(hashes) // _KEYS_PER_BUCKET).bit_length())
        buckets, keys = self.split(hashes, prefix_bits)
        bucket_offsets = lengths_to_offsets(
            np.bincount(buckets, minlength=2**prefix_bits)
        )
        arrays = narrow(bucket_offsets), keys, narrow(codes), narrow(rows.ravel())
        columns = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        batch = pa.record_batch(columns, names=["directory", "keys", "codes", "rows"])

        fs, path = folder
        target_path = f"{path}/{self.file_name(shard)}"
        tmp_path = f"{path}/_{uuid4().hex}"
        if not fs.get_file_info(target_path).is_file:
            with fs.open_output_stream(tmp_path) as out, pa.ipc.new_file(
                out, batch.schema
            ) as file:
                file.write(batch)
            fs.move(tmp_path, target_path)

    def split(
        self, hashes: np.ndarray, prefix_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into a bucket index (its leading ``prefix_bits`` bits) and a key."""
        keys = (
            hashes
            if self.whole_hashes
            else (hashes >> (32 - prefix_bits)).astype(np.uint32)
        )
        return (hashes >> (64 - prefix_bits)).astype(np.int64), keys


class MappedHashMap:
    """A hash map that serves lookups from memory-mapped shards in a local directory.

    If ``origin`` is set, the directory acts as a cache: shards are copied from the origin on first
    access, so an executor that replaces a lost one simply populates its own cache.
    """

    def __init__(
        self,
        layout: HashMapLayout,
        folder: str,
        origin: tuple[FileSystem, str] | None = None,
    ) -> None:
        self._layout = layout
        self._folder = folder
        self._origin = origin
        self._shard = lru_cache(_MAX_MAPPED_SHARDS)(self._map)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the row for each hash, returning zeros for missing hashes."""
        result = np.zeros((len(hashes), self._layout.width), dtype=np.int64)
        for shard, indices in positions_by_value(self._layout.shard_of(hashes)):
            offsets, keys, codes, rows = self._shard(shard)
            if not len(keys):
                continue
            buckets, query_keys = self._layout.split(
                hashes[indices], len(offsets).bit_length() - 1
            )
            low = offsets[buckets].astype(np.int64)
            end = offsets[buckets + 1]
            # Vectorized binary search for the last key <= the query key in each bucket.
            for power in reversed(range(int((end - low).max()).bit_length())):
                probe = low + (1 << power)
                can_advance = (probe < end) & (
                    keys.take(probe, mode="clip") <= query_keys
                )
                low = np.where(can_advance, probe, low)
            is_hit = (low < end) & (keys.take(low, mode="clip") == query_keys)
            result[indices[is_hit]] = rows.take(codes[low[is_hit]], axis=0)
        return result

    def column(self, shard: int, index: int) -> np.ndarray:
        """Return the value in column ``index`` for every entry in a shard."""
        *_, codes, rows = self._shard(shard)
        return rows[:, index].astype(np.int64)[codes]

    def _map(self, shard: int) -> tuple[np.ndarray, ...]:
        name = self._layout.file_name(shard)
        if self._origin and not os.path.exists(f"{self._folder}/{name}"):
            self._fetch(name)
        with pa.memory_map(f"{self._folder}/{name}") as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        *arrays, rows = (column.values.to_numpy() for column in batch.columns)
        return *arrays, rows.reshape(-1, self._layout.width)

    def _fetch(self, name: str) -> None:
        """Atomically copy a shard to the local cache. If workers race, the first copy is kept."""
        fs, path = self._origin
        os.makedirs(self._folder, exist_ok=True)
        with NamedTemporaryFile(dir=self._folder) as tmp_file:
            with fs.open_input_stream(f"{path}/{name}") as source:
                shutil.copyfileobj(source, tmp_file, _BYTES_PER_READ)
            tmp_file.flush()
            with suppress(FileExistsError):
                os.link(tmp_file.name, f"{self._folder}/{name}")
