"""Helpers for building small test inputs and comparing results against DuckDB."""

import math
import shutil
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placegauge.schemas import SCHEMAS


def query(data_dir, sql):
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return conn.sql(sql).to_arrow_table()


def _is_close(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def _to_sorted_rows(table):
    """Return the rows sorted by non-float columns first, so rounding errors don't affect the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*sorted_table.to_pydict().values(), strict=True))


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame matches the result of a DuckDB query on the tables in ``data_dir``."""
    assert_tables_equal(df.toArrow(), query(data_dir, sql))


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_arrow_input(name, records):
    """Build an Arrow input table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_input_df(spark, name, records):
    """Return the result of ``make_arrow_input`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_input(name, records))


def read_sample_table(data_dir, name):
    """Read a sample table into Arrow, for example to derive a modified copy."""
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def write_input_dir(folder, base_dir=None, **tables):
    """Write input tables, given as Arrow tables or lists of dicts, to ``folder`` and return its path.

    Unspecified tables are copied from ``base_dir``, if given. Pass None for a table to omit it.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = tables.get(name)
        path = folder / f"{name}.parquet"
        if table is not None:
            pq.write_table(
                make_arrow_input(name, table) if isinstance(table, list) else table,
                path,
            )
        elif base_dir and name not in tables:
            shutil.copyfile(Path(base_dir, path.name), path)
    return str(folder)


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def force_large_table_plans(spark):
    """Disable auto-broadcast joins and AQE partition coalescing so small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return configured(spark, settings)
