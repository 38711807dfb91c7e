"""Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes the old data before the new rows exist, and cannot span
multiple tables. So a load only writes new directories, and then publishes one small manifest
listing the directories that make up each table::

    <root>/<table>/load=<id>/...     immutable data, never deleted
    <root>/_versions/<n>.json        published manifests; readers use the latest version
    <root>/_runs/<run>/...           manifests of unfinished runs, for restarts

A table that is not in the manifest is read from ``<root>/<table>.parquet``, so any directory of
Parquet tables can be read as a warehouse.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from datetime import datetime, timezone
from functools import reduce
from itertools import groupby
from posixpath import basename, dirname
from threading import Lock
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lapsemart.operators.conform import conform_columns
from lapsemart.operators.dedup import get_latest_per_key
from lapsemart.operators.merge import find_new_rows, upsert
from lapsemart.operators.skew import is_broadcastable
from lapsemart.sources import catalog
from lapsemart.sources.filesystem import Folder
from lapsemart.sources.scratch import scratch_path
from lapsemart.tables import MONTH_COLUMN, Table

log = logging.getLogger(__name__)

# Trial runs use this timestamp instead of the current time, so that their output is reproducible.
TRIAL_RUN_TIME = datetime(2027, 1, 5, tzinfo=timezone.utc)

# Maximum number of pending upserts per table before they are merged into one.
MAX_PENDING_UPSERTS = 8

# Temp views per session: view name -> (warehouse root, view definition).
_views: WeakKeyDictionary[SparkSession, dict[str, tuple[str, Callable]]] = (
    WeakKeyDictionary()
)


class ConcurrentLoadError(RuntimeError):
    """Another load was published first; none of this load's changes became visible."""


class WriteResult(NamedTuple):
    """The directories and row count of data that is written but not yet part of a table."""

    folders: list[str]
    rows: int


class Snapshot:
    """A view of the warehouse's tables as of one manifest."""

    def __init__(self, spark: SparkSession, root: Folder, manifest: dict) -> None:
        self.spark = spark
        self._root = root
        self._manifest = manifest

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def marks(self) -> dict[str, int]:
        """Progress markers, such as a stream's last batch ID, published with the tables."""
        return self._manifest["marks"]

    def has(self, table: Table) -> bool:
        return table.name in self._manifest["tables"] or self._root.has(
            f"{table.name}.parquet"
        )

    def read(self, table: Table, *, or_empty: bool = False) -> DataFrame:
        """Read the table as of this snapshot. Later loads do not affect the returned DataFrame."""
        if or_empty and not self.has(table):
            return self._scan(table, [])
        return self._read(table, **self.folders(table))

    def folders(self, table: Table) -> dict[str, list]:
        """Return the directories of the table's base ``rows`` and each of its pending ``upserts``."""
        if not self.has(table):
            raise FileNotFoundError(
                f"There is no table {table.name} in {self._root.uri}"
            )
        default_entry = {
            "rows": [self._root.path(f"{table.name}.parquet")],
            "upserts": [],
        }
        return deepcopy(self._manifest["tables"].get(table.name, default_entry))

    def _read(
        self, table: Table, rows: list[str], upserts: list[list[str]]
    ) -> DataFrame:
        base_rows = self._scan(table, rows)
        return (
            upsert(base_rows, self._changes(table, upserts), table.key)
            if upserts
            else base_rows
        )

    def _changes(self, table: Table, upserts: list[list[str]]) -> DataFrame:
        """Return the latest upserted row for each key."""
        scans = [self._scan(table, folders) for folders in upserts]
        if len(scans) == 1:
            return scans[0]
        indexed_scans = (
            scan.withColumn("_upsert", lit(index)) for index, scan in enumerate(scans)
        )
        changes = reduce(DataFrame.union, indexed_scans)
        return get_latest_per_key(changes, table.key, ["_upsert"]).drop("_upsert")

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        scans = []
        for base_path, paths in groupby(folders, _month_partition_parent):
            if base_path:
                reader = self.spark.read.schema(
                    f"{table.schema}, load string, {MONTH_COLUMN} int"
                )
                scans.append(
                    reader.option("basePath", base_path).parquet(*paths).drop("load")
                )
            else:
                reader = self.spark.read.schema(table.schema)
                scans.append(_with_month(reader.parquet(*paths), table))
        if not scans:
            return _with_month(
                conform_columns(self.spark.range(0).limit(0), table.columns), table
            )
        return reduce(DataFrame.unionByName, scans)


class Load(Snapshot):
    """A transaction. It reads its own writes, which are hidden from others until it is published.

    ``replace``, ``append`` and ``upsert`` return the number of input rows.
    """

    def __init__(self, base: Snapshot, run_time: datetime) -> None:
        super().__init__(base.spark, base._root, base._manifest)
        self.run_time = run_time
        self.defers_upserts = False
        self._lock = Lock()

    def create(self, *tables: Table) -> None:
        """Create each table as empty if it does not exist."""
        for table in tables:
            if not self.has(table):
                self._point(table, rows=[], upserts=[])

    def adopt(self, table: Table, source: Snapshot) -> None:
        """Shallow-clone a table from ``source``, referencing its files without copying them."""
        self._point(table, **source.folders(table))

    def replace(self, table: Table, rows: DataFrame | WriteResult) -> int:
        """Overwrite the table with the given rows."""
        result = self._stored(table, rows)
        self._point(table, rows=list(result.folders), upserts=[])
        return result.rows

    def append(self, table: Table, rows: DataFrame | WriteResult) -> int:
        """Append rows without rewriting existing files."""
        result = self._stored(table, rows)
        with self._lock:
            self._entry(table)["rows"].extend(result.folders)
        return result.rows

    def upsert(self, table: Table, rows: DataFrame | WriteResult) -> int:
        """Upsert rows, which must be unique by the table's key and stay in their month partition.

        Upserts stay pending and are merged on read while they are small enough to broadcast.
        Beyond that they are merged into the base data, unless ``defers_upserts`` is set, as it is
        for streaming loads: then only ``compact`` rewrites the table.
        """
        result = self._stored(table, rows)
        with self._lock:
            entry = self._entry(table)
            if not entry["rows"]:
                entry["rows"].extend(result.folders)
            elif result.folders:
                entry["upserts"].append(result.folders)
                changes = self._changes(table, entry["upserts"])
                if not (
                    self.defers_upserts or is_broadcastable(changes.select(*table.key))
                ):
                    self.fold_upserts(table)
                elif len(entry["upserts"]) > MAX_PENDING_UPSERTS:
                    entry["upserts"] = [self.write(table, changes).folders]
        return result.rows

    def fold_upserts(self, table: Table) -> None:
        """Merge pending upserts into the base data, skipping unaffected month partitions."""
        folders = self.folders(table)
        affected_partitions = {
            basename(path) for paths in folders["upserts"] for path in paths
        }
        if not affected_partitions:
            return
        unchanged_paths, stale_paths = [], []
        for path in folders["rows"]:
            is_unaffected_month = (
                _month_partition_parent(path)
                and basename(path) not in affected_partitions
            )
            (unchanged_paths if is_unaffected_month else stale_paths).append(path)
        # Nothing overrides the last upsert, so its files are added to the table without a rewrite.
        *earlier_upserts, last_upsert = folders["upserts"]
        existing = self._read(table, stale_paths, earlier_upserts)
        key = col(table.key[0])
        # Keys above the existing maximum, such as newly assigned IDs, cannot match an existing row.
        candidate_updates = self._scan(table, last_upsert).filter(
            key <= existing.agg(F.max(key)).scalar()
        )
        retained_rows = find_new_rows(existing, candidate_updates, table.key)
        self._point(
            table,
            rows=unchanged_paths
            + self.write(table, retained_rows).folders
            + last_upsert,
            upserts=[],
        )

    def compact(self, table: Table) -> None:
        """Rewrite a table fragmented by appends or upserts into a single directory."""
        self.replace(table, self.read(table))

    def write(
        self, table: Table, rows: DataFrame, *, grouped_by_month: bool = False
    ) -> WriteResult:
        """Cast the rows to the table's schema and write them to a new directory.

        Set ``grouped_by_month`` to skip the shuffle if the rows are already clustered by month.
        """
        rows = _with_month(rows.selectExpr(*_cast_expressions(table.columns)), table)
        if table.month and not grouped_by_month:
            # Rebalancing avoids small files while still splitting a large month across tasks.
            rows = rows.hint("rebalance", MONTH_COLUMN)
        if table.order:
            rows = rows.sortWithinPartitions(MONTH_COLUMN, *table.order)
        folder = _new_load_path(table)
        observation = Observation()
        rows.observe(observation, count("*").alias("rows")).write.parquet(
            self._root.path(folder),
            partitionBy=MONTH_COLUMN if table.month else None,
            compression=table.compression,
        )
        return self._written(table, folder, observation.get["rows"])

    def write_split(
        self, table: Table, quarantine: Table, rows: DataFrame, is_rejected: Column
    ) -> tuple[WriteResult, WriteResult]:
        """Write accepted rows for the table and rejected rows for its quarantine in one pass."""
        rejected = col("rejected")
        rows = rows.withColumn("rejected", is_rejected).selectExpr(
            *_cast_expressions({**table.columns, **quarantine.columns}), "rejected"
        )
        for target, other, condition in (
            (table, quarantine, ~rejected),
            (quarantine, table, rejected),
        ):
            exclusive_columns = (
                name for name in target.columns if name not in other.columns
            )
            rows = rows.withColumns(
                {name: when(condition, col(name)) for name in exclusive_columns}
            )
        folder = _new_load_path(table)
        observation = Observation()
        counts = count_if(~rejected).alias("false"), count_if(rejected).alias("true")
        rows.observe(observation, *counts).write.parquet(
            self._root.path(folder), partitionBy="rejected"
        )
        return (
            self._written(table, f"{folder}/rejected=false", observation.get["false"]),
            self._written(
                quarantine, f"{folder}/rejected=true", observation.get["true"]
            ),
        )

    def publish(self) -> None:
        """Atomically commit this load's changes, making them visible to readers."""
        new_manifest = {**self._manifest, "version": self.version + 1}
        try:
            self._root.create_text(
                f"_versions/{self.version + 1:010}.json", json.dumps(new_manifest)
            )
        except FileExistsError as exc:
            raise ConcurrentLoadError(f"Another load has published {exc}") from exc
        self._manifest = new_manifest
        self._refresh_views()

    def keep_in_catalog(
        self, database: str, tables: Iterable[Table], views: Mapping[str, str]
    ) -> None:
        """Register tables and SQL views in a database, refreshed by this and all later loads."""
        table_specs = [[table.name, table.columns, table.key] for table in tables]
        self._manifest.setdefault("catalog", {})[database] = {
            "tables": table_specs,
            "views": views,
        }

    def _refresh_views(self) -> None:
        for database, entry in self._manifest.get("catalog", {}).items():
            if self.spark.catalog.databaseExists(catalog.quote_identifier(database)):
                tables = (Table(*spec) for spec in entry["tables"])
                queries = {
                    t.name: catalog.build_table_query(t, **self.folders(t))
                    for t in tables
                }
                catalog.replace_views(self.spark, database, queries, entry["views"])
            else:
                log.warning(
                    "This session's catalog has no database %s to keep current",
                    database,
                )
        for session, views in list(_views.items()):
            for name, (root, build_view) in list(views.items()):
                if (
                    root == self._root.uri
                    and session.sparkContext is self.spark.sparkContext
                ):
                    snapshot = Snapshot(session, self._root, self._manifest)
                    build_view(snapshot).createOrReplaceTempView(name)

    def _stored(self, table: Table, rows: DataFrame | WriteResult) -> WriteResult:
        return rows if isinstance(rows, WriteResult) else self.write(table, rows)

    def _written(self, table: Table, folder: str, rows: int) -> WriteResult:
        """Build a ``WriteResult``, listing month partitions separately so each can be replaced."""
        path = self._root.path(folder)
        if table.month:
            return WriteResult(
                [f"{path}/{month}" for month in self._root.names(folder)], rows
            )
        return WriteResult([path] if rows else [], rows)

    def _point(self, table: Table, rows: list[str], upserts: list[list[str]]) -> None:
        self._manifest["tables"][table.name] = {"rows": rows, "upserts": upserts}

    def _entry(self, table: Table) -> dict[str, list]:
        self.create(table)
        return self._manifest["tables"].setdefault(table.name, self.folders(table))


class Run(Load):
    """A named load that checkpoints its progress so that it can resume after a restart.

    A checkpoint is valid only for the version the run started from: if another load was published
    in the meantime, the run starts over.
    """

    def __init__(self, base: Snapshot, run_time: datetime, name: str) -> None:
        super().__init__(base, run_time)
        self.finished_steps: list[str] = []
        self._mark = f"run:{name}"
        self._progress = f"_runs/run-{quote(name, safe='')}/{self.version}"
        checkpoint = _read_latest_manifest(self._root, self._progress)
        if checkpoint:
            self.finished_steps = checkpoint.pop("steps")
            self.run_time = datetime.fromisoformat(checkpoint.pop("run_time"))
            self._manifest = checkpoint

    @property
    def is_published(self) -> bool:
        return self._mark in self.marks

    def save_progress(self, steps: Iterable[str]) -> None:
        """Mark the steps as finished and checkpoint them with the current manifest."""
        self.finished_steps.extend(steps)
        progress = {"steps": self.finished_steps, "run_time": self.run_time.isoformat()}
        checkpoint_path = f"{self._progress}/{len(self.finished_steps):04}.json"
        self._root.create_text(
            checkpoint_path, json.dumps({**self._manifest, **progress})
        )

    def publish(self) -> None:
        self.marks[self._mark] = self.version + 1
        super().publish()


class Warehouse:
    """A directory of tables, modified by one load at a time.

    A load's run time defaults to ``fixed_time`` if set, otherwise to the current time.
    """

    def __init__(
        self, spark: SparkSession, root: str, fixed_time: datetime | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._fixed_time = fixed_time

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot."""
        empty_manifest = {"version": 0, "tables": {}, "marks": {}}
        return Snapshot(
            self.spark,
            self.root,
            _read_latest_manifest(self.root, "_versions") or empty_manifest,
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def load(self, run_time: datetime | None = None) -> Iterator[Load]:
        """Start a load and publish it on exit, unless the block raises."""
        load = Load(self.snapshot(), run_time or self.now())
        yield load
        load.publish()

    def run(self, name: str, run_time: datetime | None = None) -> Run:
        """Start the named run, or resume it from its checkpoint."""
        return Run(self.snapshot(), run_time or self.now(), name)

    def create_view(
        self, name: str, build_view: Callable[[Snapshot], DataFrame]
    ) -> DataFrame:
        """Create or replace a temp view, refreshed whenever this application publishes a load."""
        build_view(self.snapshot()).createOrReplaceTempView(name)
        _views.setdefault(self.spark, {})[name] = (self.root.uri, build_view)
        return self.spark.table(name)

    def now(self) -> datetime:
        """Return the default run time for a load."""
        return self._fixed_time or datetime.now(timezone.utc)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables from one snapshot of a warehouse or a directory of Parquet tables."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    return [snapshot.read(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from a warehouse or a directory of Parquet tables."""
    return Warehouse(spark, data_dir).read(table)


def open_existing_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open a warehouse or a directory of Parquet tables, raising if the path does not exist."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.root.has(""):
        raise FileNotFoundError(f"There is no folder {data_dir}")
    return warehouse


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    inputs: Iterable[Table] = (),
    stored: Iterable[Table] = (),
) -> Warehouse:
    """Open a job's target warehouse and link it to the tables in ``data_dir``.

    ``inputs`` must exist in ``data_dir`` and are read from there. ``stored`` tables keep their
    existing warehouse rows; a missing one is initialized from ``data_dir`` if present there, or
    else created empty. Without ``warehouse_dir`` the job is a trial run in a scratch warehouse.
    """
    source = open_existing_warehouse(spark, data_dir).snapshot()
    if warehouse_dir:
        warehouse = Warehouse(spark, warehouse_dir)
    else:
        warehouse = Warehouse(spark, scratch_path(spark), TRIAL_RUN_TIME)
    current = warehouse.snapshot()
    changed_inputs = [
        t
        for t in inputs
        if not current.has(t) or current.folders(t) != source.folders(t)
    ]
    missing_tables = [table for table in stored if not current.has(table)]
    if changed_inputs or missing_tables:
        with warehouse.load() as load:
            for table in changed_inputs + [
                table for table in missing_tables if source.has(table)
            ]:
                load.adopt(table, source)
            load.create(*missing_tables)
    return warehouse


def _read_latest_manifest(root: Folder, subfolder: str) -> dict | None:
    names = root.names(subfolder)
    return json.loads(root.read_text(f"{subfolder}/{names[-1]}")) if names else None


def _new_load_path(table: Table) -> str:
    return f"{table.name}/load={uuid4().hex}"


def _month_partition_parent(folder: str) -> str | None:
    """Return the table's base path if ``folder`` is a month partition of a load, else None."""
    return (
        dirname(dirname(folder))
        if basename(folder).startswith(f"{MONTH_COLUMN}=")
        else None
    )


def _cast_expressions(columns: Mapping[str, str]) -> list[str]:
    return [
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in columns.items()
    ]


def _with_month(rows: DataFrame, table: Table) -> DataFrame:
    return rows.withColumn(MONTH_COLUMN, table.month()) if table.month else rows
