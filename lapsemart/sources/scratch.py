"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lapsemart.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, TemporaryFolder] = {}
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path under ``spark.checkpoint.dir``.

    It is valid until the enclosing ``short_lived_scratch`` block, if any, or the application ends.
    """
    return (_block_folder.get() or _get_application_folder(spark)).path(uuid4().hex)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, as long-running streams require."""
    folder = TemporaryFolder(spark, _get_checkpoint_root(spark))
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and return them as a Parquet scan.

    This truncates the lineage, freezes non-deterministic values and gives downstream joins
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized, observation.get["rows"]


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    root = _get_checkpoint_root(spark)
    if root not in _application_folders:
        _application_folders[root] = TemporaryFolder(spark, root)
    return _application_folders[root]


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to local disk."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lapsemart-"))
    return context.getCheckpointDir()
