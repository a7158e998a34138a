"""Helpers for writing Parquet, creating small DataFrames and collecting them with a row limit."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType


class MissingTable(FileNotFoundError):
    """Raised when a required table does not exist."""


def get_measure_columns(table: DataFrame) -> list[str]:
    """Return the names of the table's ``DoubleType`` columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, DoubleType)
    ]


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table, this is the total size of its files."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def make_parquet_writer(table: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer that skips dictionary encoding for measure columns, whose values rarely repeat."""
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name in get_measure_columns(table)
    }
    return table.write.format("parquet").options(**encoding_options)


def write_parquet(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a table as Parquet to a new directory."""
    make_parquet_writer(table).partitionBy(*partition_by).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a report or empty table. Uses Arrow so that reads start no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_small_table(table: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small table, such as a config table, to the driver. Raise ValueError if it exceeds ``max_rows``."""
    arrow_table = table.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return arrow_table
