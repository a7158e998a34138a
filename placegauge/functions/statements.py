"""SQL fragments shared by the DuckDB statements in the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable

GRID_PREDICATE = "length(geo) = 6 AND year BETWEEN 2000 AND 2024"
DISPLAY_NAME = "coalesce(nullif(geo_name, ''), geo) AS display_name"
PILLARS = ("health", "economy", "education", "environment", "safety_infra")


def render_each(names: Iterable[str], template: str, separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for ``{0}``, and join the results."""
    return separator.join(template.format(name) for name in names)


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t\n\v\f\r\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def parse_finite_sql(expr: str) -> str:
    """Return SQL that parses a string in decimal notation as a double, or null if it is malformed or not finite."""
    is_decimal = rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def to_decimal_sql(expr: str) -> str:
    """Return SQL that casts a double to a decimal, recovering the value as originally written."""
    return f"CAST({expr} AS DECIMAL(18, 6))"


def round_half_even_sql(decimal_expr: str, digits: int) -> str:
    """Return SQL that rounds a decimal half to even and yields a double."""
    scaled = f"(({decimal_expr}) * {10**digits})"
    return f"(if(abs({scaled}) % 2 = 0.5, trunc({scaled}), round({scaled}))::DOUBLE / {10**digits})"


def rank_sql(score: str, partition_by: str = "") -> str:
    """Return SQL for a 1-based rank by descending score, with nulls last and ties broken by ``geo``."""
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    return (
        f"row_number() OVER ({partition_clause}ORDER BY {score} DESC NULLS LAST, geo)"
    )
