"""SQL templates for applying the same expression to many columns.

A SQL string reaches the JVM in one call, while the same expression built from ``Column`` objects takes
several calls per operator. Across the 73 features, this saves a second of planning time per step.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replaces non-finite values with null. Spark orders NaN above infinity, so one comparison excludes both.
FINITE_OR_NULL = "CASE WHEN abs({c}) < double('inf') THEN {c} END"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a value as a SQL double without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def string(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build columns from a mapping of alias to SQL expression."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def apply_template(
    columns: Iterable[str], template: str, name: str = "{}"
) -> list[Column]:
    """Apply ``template`` to each column, substituted for ``{c}``. ``name`` is the format string for the aliases."""
    return aliased_columns(
        {name.format(column): template.format(c=quoted(column)) for column in columns}
    )


def struct_array(records: Iterable[Mapping[str, str]]) -> Column:
    """Build an array with one struct per record, where each record maps field names to SQL expressions."""
    fields = (
        ", ".join(f"{string(name)}, {value}" for name, value in record.items())
        for record in records
    )
    return F.expr(
        "array(" + ", ".join(f"named_struct({record})" for record in fields) + ")"
    )


def unpivot_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator expression that unpivots each input row into one multi-column row per record."""
    return F.inline(struct_array(records))
