"""Versioned store for the tables, models and reports that jobs produce.

Versions are immutable. Each write goes to a new directory ``<root>/<name>/<number>-<kind>`` and is committed once
its manifest exists. An interrupted job therefore leaves the previous version readable and is safe to retry, and a
table can be overwritten with data read from itself. Each name supports one writer at a time. The store never deletes
data; ``Store.superseded`` lists the versions that a retention policy may expire.

Two mechanisms keep related tables consistent. A *run* pins the versions that one job read and wrote, and its
directory can be opened as a store that exposes only that snapshot. A table can also record its lineage in
``made_from``, so that it is treated as stale once any upstream table changes.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placegauge.storage import files
from placegauge.storage.buckets import join_by_place, read_bucketed, write_bucketed
from placegauge.storage.runs import MANIFEST_FILE, RUNS_DIR, STARTED_FILE, RunRecord
from placegauge.storage.scratch import ensure_checkpoint_dir
from placegauge.storage.tables import MissingTable, write_parquet

log = logging.getLogger(__name__)

KIND_FULL = "full"
KIND_CHANGES = "changes"

# Maximum number of change sets merged on read; the next upsert compacts them into a full version.
MAX_PENDING_CHANGES = 8


def _parse_version_kind(version: str) -> str:
    return version.partition("-")[2]


def _parse_version_number(version: str) -> int:
    return int(version.rpartition("/")[2].partition("-")[0])


def _get_active_versions(versions: list[str]) -> list[str]:
    """Return the latest full version and its subsequent change sets, or else the latest version of each part."""
    full_indices = [
        i
        for i, version in enumerate(versions)
        if _parse_version_kind(version) == KIND_FULL
    ]
    if full_indices:
        return versions[full_indices[-1] :]
    return sorted(
        {_parse_version_kind(version): version for version in versions}.values()
    )


def _apply_changes(
    base_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], by_place: bool
) -> DataFrame:
    unchanged_df = (
        join_by_place(base_df, changes_df, "anti", keys)
        if by_place
        else base_df.join(changes_df, list(keys), "anti")
    )
    return unchanged_df.unionByName(changes_df).select(*base_df.columns)


class Store:
    """Named, versioned results under one root, which defaults to a new directory in the checkpoint directory.

    If the root is a ``run`` directory, tables are read from that run's ``home`` at the versions it pinned.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{ensure_checkpoint_dir(spark)}/placegauge-results-{uuid.uuid4().hex}"
        )
        self.run = RunRecord.at(spark, self.root)
        self.home = self.run.home if self.run else self.root

    def has(self, name: str) -> bool:
        """Return whether a committed version exists under this name."""
        return bool(self.versions(name))

    def versions(self, name: str) -> list[str]:
        """Return the committed versions that currently make up a table, or an empty list if there are none."""

        def get_latest_versions() -> list[str]:
            return _get_active_versions(self._finished(name))

        return (
            self.run.versions(name, get_latest_versions)
            if self.run
            else get_latest_versions()
        )

    def number(self, name: str) -> int:
        """Return the 1-based number of the latest committed version."""
        return _parse_version_number(self.path(name))

    def path(self, name: str) -> str:
        """Return the directory of the latest committed version."""
        return self._folders(name)[-1]

    def notes(self, name: str) -> dict[str, Any]:
        """Return the manifest metadata of the latest committed version."""
        return files.read_json(self.spark, f"{self.path(name)}/{MANIFEST_FILE}")

    def buckets(self, name: str) -> int | None:
        """Return the table's bucket count, or None if it is not bucketed by place."""
        return self.notes(name).get("buckets")

    def stamp(self, *names: str) -> dict[str, list[str]]:
        """Return the current versions of these tables, for use as a derived table's ``made_from`` lineage."""
        return {name: self.versions(name) for name in names}

    def is_current(self, name: str) -> bool:
        """Return whether a table exists and none of its direct or transitive dependencies has changed."""
        if not self.has(name):
            return False
        sources = self.notes(name).get("made_from", {})
        return self.stamp(*sources) == sources and all(
            self.is_current(source) for source in sources if sources[source]
        )

    @contextmanager
    def new_version(
        self, name: str, kind: str = KIND_FULL, /, **notes: Any
    ) -> Iterator[str]:
        """Yield an output directory and commit it as the latest version if the block succeeds."""
        if self.run and self.run.manifest:
            raise PermissionError(
                f"the run {self.run.name} has finished and can't be written to"
            )
        version = f"{self._next_number(name):08d}-{kind}"
        previous_versions = (
            self.versions(name) if self.run and kind != KIND_FULL else []
        )
        version_dir = f"{self.home}/{name}/{version}"
        yield version_dir
        files.write_json(self.spark, f"{version_dir}/{MANIFEST_FILE}", notes)
        if self.run:
            self.run.pin(name, _get_active_versions([*previous_versions, version]))
        log.info("wrote %s", version_dir)

    def report(self, name: str, /, **notes: Any) -> None:
        """Log a small set of metrics or settings and persist them for retrieval with ``notes``."""
        with self.new_version(name, **notes):
            log.info("%s: %s", name, notes)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: int | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Overwrite a table and return the stored data. It can be either partitioned or bucketed by place."""
        return self._write(name, KIND_FULL, df, partition_by, buckets, notes)

    def append(self, name: str, df: DataFrame, part: int | str) -> None:
        """Append a part to a multi-part table. Idempotent: writing the same part again replaces it."""
        with self.new_version(
            name, f"part-{part}", schema=df.schema.jsonValue()
        ) as version_dir:
            write_parquet(df, version_dir)

    def upsert(self, name: str, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert whole rows by their unique, non-null keys. Only those rows are written unless compaction is due."""
        if not self.has(name):
            self.write(name, changes_df)
            return
        buckets = self.buckets(name)
        self._write(name, KIND_CHANGES, changes_df, (), buckets, {"keys": list(keys)})
        if len(self.versions(name)) > 1 + MAX_PENDING_CHANGES:
            merged_df = self.read(name)
            self.write(
                name,
                merged_df.repartition(buckets, "geo") if buckets else merged_df,
                buckets=buckets,
            )

    def read(
        self, name: str, versions: Sequence[str] = (), by_place: bool = False
    ) -> DataFrame:
        """Read a snapshot of a table at its current or the given ``versions``. Later writes don't affect it.

        With ``by_place``, any bucketing is preserved so that windows and joins on place can use it.
        """
        version_dirs = self._folders(name, versions)
        notes = files.read_json(self.spark, f"{version_dirs[-1]}/{MANIFEST_FILE}")
        schema = StructType.fromJson(notes["schema"])
        buckets = notes.get("buckets") if by_place else None

        def read_paths(paths: Sequence[str]) -> DataFrame:
            if len(paths) == 1:
                return read_bucketed(self.spark, paths[0], schema, buckets)
            return self.spark.read.schema(schema).parquet(*paths)

        if not version_dirs[-1].endswith(f"-{KIND_CHANGES}"):
            return read_paths(version_dirs)
        changes_df = read_paths(version_dirs[1:])
        if len(version_dirs) > 2:
            latest_record = F.max_by(
                F.struct(*changes_df.columns), "_metadata.file_path"
            )
            changes_df = (
                changes_df.groupBy(*notes["keys"])
                .agg(latest_record.alias("newest"))
                .select("newest.*")
            )
        return _apply_changes(
            read_paths(version_dirs[:1]), changes_df, notes["keys"], bool(buckets)
        )

    def superseded(self, name: str) -> list[str]:
        """List committed versions that neither ``read`` nor any run needs. Expiring a run releases its pins."""
        committed = self._finished(name)
        pinned = (
            self.open_run(run).run.tables().get(name, [])
            for run in self._finished(RUNS_DIR, STARTED_FILE)
        )
        unreferenced = set(committed).difference(
            _get_active_versions(committed), *pinned
        )
        return [f"{self.home}/{name}/{version}" for version in sorted(unreferenced)]

    def start_run(self, job: str, base_run: str | None = None) -> Store:
        """Start a run and return its store. The run inherits the pinned tables of ``base_run``, if given."""
        record = RunRecord(
            self.spark, self.home, f"{self._next_number(RUNS_DIR):08d}-{job}"
        )
        record.start(self.open_run(base_run).run.tables() if base_run else {})
        return self.open_run(record.name)

    @contextmanager
    def new_run(self, job: str) -> Iterator[Store]:
        """Start a run, yield its store, and mark the run as finished if the block succeeds."""
        run_store = self.start_run(job)
        yield run_store
        run_store.run.seal()

    def open_run(self, name: str) -> Store:
        """Open the store at the named run's snapshot. Its ``root`` can be used wherever a store root is expected."""
        return Store(self.spark, f"{self.home}/{RUNS_DIR}/{name}")

    def finished_runs(self, job: str | None = None) -> list[str]:
        """Return the names of finished runs, oldest first, optionally filtered by job."""
        return [
            name
            for name in self._finished(RUNS_DIR)
            if job in (None, _parse_version_kind(name))
        ]

    def _write(
        self,
        name: str,
        kind: str,
        df: DataFrame,
        partition_by: Sequence[str],
        buckets: int | None,
        notes: dict,
    ) -> DataFrame:
        with self.new_version(
            name, kind, schema=df.schema.jsonValue(), buckets=buckets, **notes
        ) as version_dir:
            if buckets:
                write_bucketed(df, version_dir, buckets)
            else:
                write_parquet(df, version_dir, partition_by)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def _finished(self, name: str, marker_file: str = MANIFEST_FILE) -> list[str]:
        return [
            path.split("/")[-2]
            for path in files.glob_paths(
                self.spark, f"{self.home}/{name}/*/{marker_file}"
            )
        ]

    def _next_number(self, name: str) -> int:
        existing_dirs = files.glob_paths(self.spark, f"{self.home}/{name}/[0-9]*-*")
        return _parse_version_number(existing_dirs[-1]) + 1 if existing_dirs else 1

    def _folders(self, name: str, versions: Sequence[str] = ()) -> list[str]:
        if not (versions := versions or self.versions(name)):
            raise MissingTable(
                f"{name} hasn't been written under {self.root}; run the job that makes it"
            )
        return [f"{self.home}/{name}/{version}" for version in versions]


def get_store_if_current(
    spark: SparkSession, root: str | None, name: str
) -> Store | None:
    """Return the store at ``root`` if a root is given and the named table is up to date, otherwise None."""
    store = Store(spark, root) if root else None
    return store if store and store.is_current(name) else None


def get_version_stamp(
    store: Store, root: str | None, *names: str
) -> dict[str, list[str]]:
    """Return ``Store.stamp`` for tables looked up at ``root``. Tables from another store are recorded as missing."""
    return (
        store.stamp(*names)
        if str(root).rstrip("/") == store.root
        else {name: [] for name in names}
    )


def read_or_compute(
    spark: SparkSession, root: str | None, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table from the store at ``root`` if it is available and up to date, otherwise compute it."""
    if store := get_store_if_current(spark, root, name):
        return store.read(name)
    if root:
        log.warning("%s has no current table %s, so it is computed", root, name)
    return compute()
