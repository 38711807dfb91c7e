"""Packing examples into training sequences by vector bin packing.

Each sequence has limits on its tokens, segments and loss tokens. Sequences are filled using the
dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011): among the
segments that fit, pick the one whose demand vector best aligns with the remaining capacity.

Each task tokenizes and packs its own partition, one bounded window of segments at a time. There is
no shuffle and no sequence spans tasks, so a task retry only replaces whole sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from lapsemart.llm.batches import bounded_slices
from lapsemart.llm.corpus import sanitize_text
from lapsemart.llm.tokens import Encoder

_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary, "
    "sequence_id long, offset long"
)
_MAX_TEXT_BYTES_IN_MEMORY = 32 << 20


class Limits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


class _Segment(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: Limits = Limits(),
    *,
    prompt: str | None = None,
    end_id: int = 0,
    window: int = 4096,
) -> DataFrame:
    """Tokenize the examples and assign every token to exactly one segment of one sequence.

    An example is the token ids of its optional ``prompt`` column and its ``text``, then ``end_id``.
    Prompt tokens are excluded from the loss. An example is split only if it exceeds ``limits``.

    Returns one row per segment: ``doc_id``, ``start`` within the example, ``length``, the number of
    trailing ``loss_tokens``, the example's ``doc_tokens``, ``ids`` as little-endian 32-bit
    integers, ``sequence_id`` and ``offset`` within the sequence. Segments are contiguous.

    A null text or prompt is treated as empty, so the example still gets its end token. Null ids are
    kept, and rows are not deduplicated. Ties are broken in favour of the earlier segment. Other
    columns are ignored, and empty input returns no rows.
    """
    if min(*limits, window) < 1:
        raise ValueError("Every limit and the window must be at least 1")
    # The vocabulary is serialized with the task closure, so only the driver needs the file.
    encoder = Encoder(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for segments in batched(
            _tokenize_to_segments(batches, encoder, limits, end_id), window
        ):
            demands = np.array(
                [(segment.length, 1, segment.loss_tokens) for segment in segments]
            )
            bin_ids, offsets = pack_bins(demands, limits)
            yield _to_batch(segments, next_id + bin_ids, offsets)
            next_id += int(bin_ids.max()) + 1
        # Python workers are reused across tasks, so release this memory for later stages.
        pa.default_memory_pool().release_unused()

    prompt_col = sanitize_text(prompt) if prompt else lit("")
    input_df = examples.select(col("doc_id").cast("long"), prompt_col, sanitize_text())
    return input_df.toDF("doc_id", "prompt", "text").mapInArrow(
        pack_partition, _SEGMENT_SCHEMA
    )


def assemble_sequences(
    segments: DataFrame, max_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble the segments from ``pack_examples`` into one training row per ``sequence_id``.

    ``input_ids``, ``segment_ids`` and ``loss_mask`` have one entry per token. Segment ids are
    1-based indices into ``doc_ids``, which keeps nulls. A sequence is padded to ``max_length``
    unless its length is a power of two; padding has segment id 0 and is excluded from the loss.

    Each group is a single sequence, so its size is bounded. Other columns are ignored, and empty
    input returns no rows.
    """
    segment = struct("offset", "doc_id", "length", "loss_tokens", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("pieces"),
        F.sum("length").alias("length"),
    )
    pad_length = when(bit_count("length") == 1, 0).otherwise(max_length - col("length"))

    @arrow_udf("array<int>")
    def unpack_ids(packed_ids: pa.Array) -> pa.Array:
        ids = [
            np.frombuffer(b"".join(chunks), "<i4") for chunks in packed_ids.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def repeat(value: Column | int, count: Column) -> Column:
        return array_repeat(lit(value), count.cast("int"))

    def expand_and_pad(segment_fn: Callable[..., Column], pad_value: int) -> Column:
        return concat(
            flatten(transform("pieces", segment_fn)), repeat(pad_value, pad_length)
        )

    def build_loss_mask(segment: Column) -> Column:
        prompt_mask = repeat(False, segment.length - segment.loss_tokens)
        return concat(prompt_mask, repeat(True, segment.loss_tokens))

    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        concat(unpack_ids("pieces.ids"), repeat(pad_id, pad_length)).alias("input_ids"),
        expand_and_pad(lambda segment, i: repeat(i + 1, segment.length), 0).alias(
            "segment_ids"
        ),
        expand_and_pad(build_loss_mask, False).alias("loss_mask"),
    )


def pack_bins(
    demands: np.ndarray, limits: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and its offset in that bin along the first resource dimension.

    ``demands`` has one row per item, each within ``limits``. Resources are weighted by scarcity.
    """
    capacity = np.array(limits)
    weights = (demands / capacity).mean(axis=0) / capacity**2
    bin_ids, offsets = np.zeros((2, len(demands)), dtype=np.int64)
    fills_bin = demands[:, 0] == capacity[0]
    num_bins = np.count_nonzero(fills_bin)
    bin_ids[fills_bin] = np.arange(num_bins)

    items = np.flatnonzero(~fills_bin)
    item_demands = np.ascontiguousarray(demands[items].T, dtype=np.float64)
    is_unassigned = np.ones(len(items), dtype=bool)
    while is_unassigned.any():
        remaining = capacity.astype(np.float64)
        fits = is_unassigned
        while (fits := fits & (item_demands <= remaining[:, None]).all(axis=0)).any():
            best = np.where(fits, (weights * remaining) @ item_demands, -1).argmax()
            bin_ids[items[best]], offsets[items[best]] = (
                num_bins,
                capacity[0] - remaining[0],
            )
            remaining -= item_demands[:, best]
            is_unassigned[best] = fits[best] = False
        num_bins += 1
    return bin_ids, offsets


def _tokenize_to_segments(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, limits: Limits, end_id: int
) -> Iterator[_Segment]:
    end_token = np.array([end_id], dtype=np.uint32)
    for batch in batches:
        sizes = pc.add(
            pc.binary_length(batch["prompt"]), pc.binary_length(batch["text"])
        )
        for row_slice in bounded_slices(sizes.to_numpy(), _MAX_TEXT_BYTES_IN_MEMORY):
            doc_ids, *text_cols = batch[row_slice].columns
            for doc_id, prompt, text in zip(
                doc_ids.to_pylist(), *map(encoder.encode, text_cols)
            ):
                ids = np.concatenate([prompt, text, end_token], dtype="<u4")
                yield from _split_example(doc_id, ids, len(prompt), limits)


def _split_example(
    doc_id: int | None, ids: np.ndarray, prompt_tokens: int, limits: Limits
):
    """Split an example into the fewest segments that each fit in an empty sequence."""
    start = 0
    while start < len(ids):
        remaining_prompt = max(0, prompt_tokens - start)
        length = min(
            len(ids) - start, limits.tokens, remaining_prompt + limits.loss_tokens
        )
        id_bytes = ids[start : start + length].tobytes()
        yield _Segment(
            doc_id, start, length, max(0, length - remaining_prompt), len(ids), id_bytes
        )
        start += length


def _to_batch(
    segments: Sequence[_Segment], sequence_ids: np.ndarray, offsets: np.ndarray
):
    *int_cols, ids = zip(*segments)
    columns = [
        *(pa.array(values, pa.int64()) for values in int_cols),
        ids,
        sequence_ids,
        offsets,
    ]
    return pa.record_batch(columns, names=[*_Segment._fields, "sequence_id", "offset"])
