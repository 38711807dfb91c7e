"""File exports for downstream consumers. The output folder must not already exist."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lapsemart.operators.numbering import number_sorted_rows, range_partition_and_sort
from lapsemart.session import get_shuffle_partitions
from lapsemart.sources.filesystem import Folder
from lapsemart.sources.scratch import persisted

# Spark pads part file numbers to five digits; more files would break lexicographic ordering.
_MAX_SORTED_FILES = 100_000

_WRITE_BUFFER_BYTES = 1 << 16


def write_sorted_csv(
    df: DataFrame, order: Sequence[Column | str], folder: str, row_number_col: str
) -> DataFrame:
    """Write CSV files that are globally sorted when read in file name order.

    Each file has a header, and every field is quoted and untrimmed. Null is written as empty.
    Returns the rows with a 1-based ``row_number_col`` derived from the same sort.
    """
    over_limit = get_shuffle_partitions(df.sparkSession) > _MAX_SORTED_FILES
    with persisted(
        range_partition_and_sort(df, order, _MAX_SORTED_FILES if over_limit else 0)
    ) as sorted_df:
        sorted_df.write.csv(
            folder,
            header=True,
            quoteAll=True,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return number_sorted_rows(sorted_df, row_number_col)


def write_files(files: DataFrame, folder: str, order: str | None = None) -> None:
    """Write each row's ``content`` to the file ``name``, byte for byte, from the executors.

    With an ``order`` column, a file may have many rows, which are streamed to it in that order.

    Uses Arrow file systems because Spark's writers choose their own file names and end every
    record with a separator. Task retries are idempotent. A ``_SUCCESS`` marker indicates that
    the output is complete.
    """
    target = Folder(files.sparkSession, folder)
    if target.has(""):
        raise FileExistsError(target.uri)
    filesystem, root = target.in_arrow()
    filesystem.create_dir(root)

    def write_batches(batches):
        rows = (zip(batch["name"].to_pylist(), batch["content"]) for batch in batches)
        for name, chunks in groupby(chain.from_iterable(rows), itemgetter(0)):
            with filesystem.open_output_stream(
                f"{root}/{name}", compression=None, buffer_size=_WRITE_BUFFER_BYTES
            ) as stream:
                for _, content in chunks:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"name": [name]})

    if order:
        files = files.repartition("name").sortWithinPartitions("name", order)
    files.select("name", "content").mapInArrow(write_batches, "name string").count()
    target.create_text("_SUCCESS", "")
