"""Readers for input tables, stored as ``<table>.parquet`` files or directories under one data directory."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from placegauge.schemas import EXTRACTS, SCHEMAS, CatalogEntry
from placegauge.storage import files
from placegauge.storage.tables import MissingTable, collect_small_table, create_small_df

log = logging.getLogger(__name__)

MAX_INDICATORS = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists."""
    return files.exists(spark, table_path(data_dir, name))


def _require_table(spark: SparkSession, data_dir: str, name: str) -> None:
    if not table_exists(spark, data_dir, name):
        raise MissingTable(
            f"the table {name} is missing: nothing found at {table_path(data_dir, name)}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    _require_table(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    _require_table(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A literal path must be a directory, so use a glob pattern to also match single-file tables.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def read_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, or return an empty DataFrame with the same schema if it is missing."""
    if table_exists(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    log.warning("the table %s is missing and reads as empty", name)
    return create_small_df(spark, [], SCHEMAS[name])


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the stored source extracts, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in EXTRACTS}


def stored_columns(spark: SparkSession, data_dir: str, name: str) -> list[str] | None:
    """Return the column names in an input table's physical schema, or None if the table is missing."""
    return (
        spark.read.parquet(table_path(data_dir, name)).columns
        if table_exists(spark, data_dir, name)
        else None
    )


def read_catalog(
    spark: SparkSession, data_dir: str, extra_entries: Iterable[CatalogEntry] = ()
) -> list[CatalogEntry]:
    """Read the catalog, which defines each indicator's source series and role in the index, in column order.

    ``extra_entries`` are merged in and override any stored entry for the same indicator.
    """
    rows = collect_small_table(
        read_table(spark, data_dir, "indicator_catalog"), MAX_INDICATORS, "the catalog"
    )
    entries = {
        entry.indicator: entry
        for entry in (
            *(CatalogEntry(**row) for row in rows.to_pylist()),
            *extra_entries,
        )
    }
    return sorted(entries.values(), key=lambda entry: entry.ordinal)


def get_series_mapping(
    catalog: Iterable[CatalogEntry], source_table: str
) -> dict[str, str]:
    """Map each series code of a source table to its indicator."""
    return {
        entry.series_code: entry.indicator
        for entry in catalog
        if entry.source_table == source_table
    }
