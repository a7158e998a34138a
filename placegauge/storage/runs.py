"""Run metadata: the version of each table that a job run read or wrote.

A run record is stored in ``<store>/_runs/<number>-<job>`` and contains no table data. During the run, a small pin file
is created when a table is first read and each time it is written. On success, the latest pins are committed to a
single immutable manifest. Versions are recorded relative to the store, so the store can be relocated.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from placegauge.storage import files

RUNS_DIR = "_runs"
MANIFEST_FILE = "_manifest.json"
STARTED_FILE = "_started.json"

_pin_lock = threading.RLock()


class RunRecord:
    """The table versions pinned by the run ``name`` in the store at ``store_root``."""

    def __init__(self, spark: SparkSession, store_root: str, name: str) -> None:
        self.spark = spark
        self.home = store_root
        self.name = name
        self.folder = f"{store_root}/{RUNS_DIR}/{name}"
        self._manifest: dict[str, Any] | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> RunRecord | None:
        """Return the run record at ``path``, or None if the path is not a run directory."""
        store_root, _, name = path.rpartition(f"/{RUNS_DIR}/")
        if not store_root or "/" in name:
            return None
        if not files.exists(spark, f"{path}/{STARTED_FILE}"):
            raise FileNotFoundError(f"{store_root} has no run {name}")
        return cls(spark, store_root, name)

    @property
    def manifest(self) -> dict[str, Any] | None:
        """The run's pinned ``tables`` and other metadata, or None if the run has not finished."""
        if self._manifest is None and files.exists(
            self.spark, f"{self.folder}/{MANIFEST_FILE}"
        ):
            self._manifest = files.read_json(
                self.spark, f"{self.folder}/{MANIFEST_FILE}"
            )
        return self._manifest

    def start(self, inherited_pins: Mapping[str, Sequence[str]]) -> None:
        """Create the run record, initialized with any pins inherited from another run."""
        for table_name, versions in inherited_pins.items():
            self.pin(table_name, versions)
        files.write_json(
            self.spark,
            f"{self.folder}/{STARTED_FILE}",
            {"application": self.spark.sparkContext.applicationId},
        )

    def pin(self, table_name: str, versions: Sequence[str]) -> None:
        """Pin a table to the given versions for this run."""
        with _pin_lock:
            files.write_json(
                self.spark,
                f"{self.folder}/{table_name}/{versions[-1]}.json",
                list(versions),
            )

    def versions(
        self, table_name: str, get_latest_versions: Callable[[], list[str]]
    ) -> list[str]:
        """Return the table's pinned versions. An in-progress run pins the latest versions on first access."""
        if self.manifest:
            return self.manifest["tables"].get(table_name, [])
        with _pin_lock:
            if pin_paths := files.glob_paths(
                self.spark, f"{self.folder}/{table_name}/*.json"
            ):
                return files.read_json(self.spark, pin_paths[-1])
            if versions := get_latest_versions():
                self.pin(table_name, versions)
            return versions

    def tables(self) -> dict[str, list[str]]:
        """Return the versions of all tables pinned so far, keyed by table name."""
        if self.manifest:
            return self.manifest["tables"]
        latest_pins = {
            path.split("/")[-2]: path
            for path in files.glob_paths(self.spark, f"{self.folder}/*/*.json")
        }
        return {
            table_name: files.read_json(self.spark, path)
            for table_name, path in latest_pins.items()
        }

    def seal(self, **metadata: Any) -> None:
        """Mark the run as finished by writing its manifest. This freezes its set of tables and makes it read-only."""
        files.write_json(
            self.spark,
            f"{self.folder}/{MANIFEST_FILE}",
            {**metadata, "tables": self.tables()},
        )
