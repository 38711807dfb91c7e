"""Readers for the three source feeds in the landing directory.

::

    <landing>/client_files/...       client CSV files, at any depth
    <landing>/product_files/...      product exports, at any depth
    <landing>/raw_lapses.parquet     lapses, as a single Parquet file or a directory of them

A file's ``landed_at`` is its modification time. Its ``file_id`` is a hash of its path and
``landed_at``, unless the file, or a directory containing only that file, is named ``file_id=<n>``.

Millions of small files are slow to list and open, so a file feed may instead be a bundle,
``<landing>/<feed>.parquet``, with one row per file: file_id, file_name, landed_at and content.

A feed can also be read from an explicit path: a single file of any name, a directory or a bundle.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    timestamp_micros,
    timestamp_millis,
    transform,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)

from lapsemart.functions.delimited import first_non_empty_line, lines_of
from lapsemart.operators.conform import conform_columns, normalize_column_names
from lapsemart.operators.skew import skew_aware_join
from lapsemart.sources.filesystem import Folder
from lapsemart.sources.literals import create_literal_df
from lapsemart.sources.scratch import materialize
from lapsemart.tables import CLIENT_FILES, Table

# Transforms the ``header`` column (one row per file) into the form needed to parse the lines.
HeaderReader = Callable[[DataFrame], DataFrame]

_BUNDLE_SCHEMA = CLIENT_FILES.schema
_CHUNK_LINES = 10_000


def locate_feed(
    spark: SparkSession, landing_dir: str, feed: Table, path: str | None = None
) -> str:
    """Resolve a feed's location: ``path`` if given, otherwise its name under ``landing_dir``.

    ``landing_dir`` may also point to a single file. Raises if the feed is missing or would be
    only partially read.
    """
    location = Folder(spark, path or landing_dir)
    if location.is_file() and location.uri.rpartition("/")[2].startswith((".", "_")):
        raise ValueError(
            f"Spark takes {location.uri} for a hidden file and would read none of it"
        )
    if location.is_file() or path and location.has(""):
        return location.uri
    matches = [
        location.path(name)
        for name in (f"{feed.name}.parquet", feed.name)
        if location.has(name)
    ]
    if not matches:
        raise FileNotFoundError(f"The feed {feed.name} is missing from {location.uri}")
    if len(matches) > 1:
        raise ValueError(
            f"Both {' and '.join(matches)} hold the feed; give the path of each in turn"
        )
    return matches[0]


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file: file_id, file_name, landed_at and binary ``content`` (under 2 GB).

    If a query prunes ``content``, it is never read and the size limit does not apply.
    """
    if _is_bundle(path):
        return _from_bundle(
            spark.read.schema(_BUNDLE_SCHEMA).parquet(_escape_glob(path))
        )
    files = spark.read.load(_escape_glob(path), "binaryFile", recursiveFileLookup=True)
    return _from_binary_files(files).union(_find_empty_files(spark, path))


def read_landed_rows(spark: SparkSession, path: str, feed: Table) -> DataFrame:
    """Read a Parquet feed by normalized column name. Missing columns are null; extras are dropped."""
    return conform_columns(
        normalize_column_names(spark.read.parquet(_escape_glob(path))), feed.columns
    )


def read_landed_lines(
    spark: SparkSession,
    path: str,
    read_header: HeaderReader | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Read a feed's non-empty lines as file_id, landed_at, line_no (1-based) and line.

    Lines end with LF or CRLF, and a leading byte-order mark is stripped. With ``read_header``,
    each file's first non-empty line is removed and attached to its other lines as ``header``.
    ``only`` optionally restricts the read to the files it lists by file_id and landed_at.
    """
    if _is_bundle(path):
        return split_lines(
            _filter_to_files(read_landed_files(spark, path), only), read_header
        )
    return _number_lines(_scan_blocks(spark, path, only), read_header)


def read_landed_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's file_id and first non-empty line as ``header`` (null if there is none)."""
    if _is_bundle(path):
        header = first_non_empty_line(col("content")).alias("header")
        return read_landed_files(spark, path).select("file_id", header)
    files = read_landed_files(spark, path).select("file_id")
    lines = _scan_blocks(spark, path).unionByName(files, allowMissingColumns=True)
    non_empty_line = when(col("line") != "", struct("_block", "_counter", "line"))
    return lines.groupBy("file_id").agg(F.min(non_empty_line)["line"].alias("header"))


def split_lines(files: DataFrame, read_header: HeaderReader | None = None) -> DataFrame:
    """Split a DataFrame of file contents into lines, with the same output as ``read_landed_lines``.

    Splitting is cheap but parsing is expensive, so the lines are repartitioned in chunks to
    spread a large file across many tasks.
    """
    files = files.select(
        "file_id", "landed_at", lines_of(col("content")).alias("_lines")
    )
    if read_header:
        is_non_empty = transform("_lines", lambda line: line != "")
        # Keep this non-nullable, or Spark splits every file a second time for the null check.
        header_no = coalesce(array_position(is_non_empty, True).cast("int"), lit(0))
        files = (
            files.withColumn("_header_no", header_no)
            .withColumn("header", get("_lines", col("_header_no") - 1))
            .transform(read_header)
        )
    chunk_starts = sequence(lit(1), size("_lines"), lit(_CHUNK_LINES))
    chunks = transform(
        chunk_starts,
        lambda start: struct(start, F.slice("_lines", start, _CHUNK_LINES)),
    )
    lines = (
        files.select("*", inline(chunks).alias("_start", "_chunk"))
        .drop("_lines")
        .repartition("file_id", "_start")
        .select("*", posexplode_outer("_chunk").alias("_offset", "line"))
        .withColumn("line_no", col("_start").cast("bigint") + col("_offset"))
    )
    return _select_data_lines(lines)


def _filter_to_files(
    rows: DataFrame, only: DataFrame | None, *extra_columns: Column
) -> DataFrame:
    """Filter rows to the files in ``only``. Files older than the earliest one are not opened.

    ``extra_columns`` are computed before any shuffle, while the rows are still in file order.
    """
    if only is None:
        return rows.select("*", *extra_columns)
    (earliest_micros,) = only.agg(unix_micros(F.min("landed_at"))).first()
    recent_rows = rows.filter(
        col("landed_at") >= timestamp_micros(lit(earliest_micros).cast("bigint"))
    )
    return recent_rows.select("*", *extra_columns).join(only, "file_id", "left_semi")


def _scan_blocks(
    spark: SparkSession, path: str, only: DataFrame | None = None
) -> DataFrame:
    """Read files of any size in parallel blocks. ``_counter`` is consecutive within a block."""
    text = spark.read.text(_escape_glob(path), lineSep="\n", recursiveFileLookup=True)
    lines = text.select(
        *_file_metadata_columns(),
        col("_metadata.file_block_start").alias("_block"),
        col("_metadata.file_size").alias("_file_bytes"),
        (octet_length("value") + 1).alias("_bytes"),
        col("value").endswith("\r").alias("_had_return"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    ).drop("file_name")
    return _filter_to_files(
        lines, only, monotonically_increasing_id().alias("_counter")
    )


def _number_lines(lines: DataFrame, read_header: HeaderReader | None) -> DataFrame:
    """Assign per-file line numbers using the cumulative line counts of the blocks."""
    lines = materialize(lines)
    file_window = Window.partitionBy("file_id")
    lines_before = F.sum("_size").over(file_window.orderBy("_block")) - col("_size")
    # Byte counts assume one LF per line and exclude the byte-order mark.
    missing_bytes = F.sum("_block_bytes").over(file_window) - col("_all_bytes")
    lacks_trailing_lf = missing_bytes.isin(1, 1 - len(BOM_UTF8))
    blocks = (
        lines.groupBy("file_id", "_block")
        .agg(
            count("*").alias("_size"),
            F.sum("_bytes").alias("_block_bytes"),
            F.max("_file_bytes").alias("_all_bytes"),
            F.min("_counter").alias("_first"),
            F.min(when(col("line") != "", struct("_counter", "line"))).alias("_filled"),
        )
        .withColumn("_shift", lines_before + 1 - col("_first"))
        .withColumn(
            "_unended", when(lacks_trailing_lf, F.sum("_size").over(file_window))
        )
    )
    if read_header:
        first_non_empty = struct(
            (col("_filled._counter") + col("_shift")).alias("_header_no"),
            col("_filled.line").alias("header"),
        )
        header = F.min(when(isnotnull("_filled"), first_non_empty)).over(file_window)
        blocks = read_header(
            blocks.withColumn("_header", header).select("*", "_header.*")
        )
    joined = skew_aware_join(lines, materialize(blocks), ["file_id", "_block"], "inner")
    line_no = col("_counter") + col("_shift")
    # A trailing CR without an LF is not a line terminator, so it is part of the last value.
    keep_cr = col("_had_return") & (line_no == col("_unended"))
    line = when(keep_cr, concat("line", lit("\r"))).otherwise(col("line"))
    return _select_data_lines(joined.withColumns({"line_no": line_no, "line": line}))


def _select_data_lines(lines: DataFrame) -> DataFrame:
    lines = lines.filter(col("line") != "")
    if "header" not in lines.columns:
        return lines.select("file_id", "landed_at", "line_no", "line")
    return lines.filter("line_no > _header_no").select(
        "file_id", "landed_at", "line_no", "line", "header"
    )


def stream_rows(
    spark: SparkSession, landing_dir: str, feed: Table, **options: str
) -> DataFrame:
    """Stream a Parquet feed, reading each file once. ``options`` are passed to the file source."""
    folder, name = locate_feed(spark, landing_dir, feed).rsplit("/", 1)
    # A glob pattern lets the path match either a single file or a directory.
    return (
        spark.readStream.schema(feed.schema)
        .options(**options)
        .parquet(f"{folder}/{{{name}}}")
    )


def stream_files(
    spark: SparkSession, landing_dir: str, feed: Table, **options: str
) -> DataFrame:
    """Stream a feed with the same schema as ``read_landed_files``, reading each file once."""
    path = locate_feed(spark, landing_dir, feed)
    if _is_bundle(path):
        return _from_bundle(stream_rows(spark, landing_dir, feed, **options))
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.options(recursiveFileLookup=True, **options)
    return _from_binary_files(reader.load(_escape_glob(path), "binaryFile", schema))


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _is_bundle(path: str) -> bool:
    return path.endswith(".parquet")


def _from_bundle(bundle: DataFrame) -> DataFrame:
    return bundle.withColumn("content", col("content").cast("binary"))


def _from_binary_files(files: DataFrame) -> DataFrame:
    return files.select(*_file_metadata_columns(), "content")


def _find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Find zero-byte files, which Spark's file scans skip.

    Directories are listed breadth-first on the executors.
    """
    filesystem, root = Folder(spark, path).in_arrow()
    schema = "file_path string, file_name string, millis bigint, is_file boolean"
    folders = create_literal_df(spark, [{"file_path": root}], "file_path string")
    levels = []
    while not levels or not folders.isEmpty():
        entries = folders.repartition("file_path").mapInArrow(
            partial(_list_folder_entries, filesystem), schema
        )
        levels.append(materialize(entries))
        folders = levels[-1].filter("NOT is_file")
    modified_at = timestamp_millis("millis").alias("file_modification_time")
    scan_columns = {
        "_metadata": struct("file_path", "file_name", modified_at),
        "content": lit(b""),
    }
    files = reduce(DataFrame.union, levels).filter("is_file")
    return _from_binary_files(files.withColumns(scan_columns))


def _list_folder_entries(
    filesystem: FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each directory's immediate subdirectories and empty files, skipping hidden entries."""
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        path_info = filesystem.get_file_info(path)
        entries = [
            {
                "file_path": entry.path,
                "file_name": quote(entry.base_name),
                "millis": (entry.mtime_ns or 0) // 1_000_000,
                "is_file": entry.is_file,
            }
            for entry in filesystem.get_file_info(
                [path] if path_info.is_file else FileSelector(path)
            )
            if not entry.size and not entry.base_name.startswith((".", "_"))
        ]
        if entries:
            yield pa.RecordBatch.from_pylist(entries)


def _file_metadata_columns() -> list[Column]:
    path = col("_metadata.file_path")
    landed_at = col("_metadata.file_modification_time")
    explicit_id = regexp_extract(path, r"/file_id=([0-9]+)[/.]", 1).try_cast("bigint")
    hashed_id = shiftrightunsigned(xxhash64(path, landed_at), 1)
    name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return [
        coalesce(explicit_id, hashed_id).alias("file_id"),
        name.alias("file_name"),
        landed_at.alias("landed_at"),
    ]
