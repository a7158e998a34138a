"""Data quality checks, computed as table-level aggregates and combined into one pass/fail result."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placegauge.functions.numbers import TOLERANCE
from placegauge.functions.templates import apply_template, number, quoted
from placegauge.operators.panel import has_valid_code, in_year_range
from placegauge.schemas import KEYS
from placegauge.settings import PanelGrid
from placegauge.storage.tables import get_measure_columns, create_small_df

log = logging.getLogger(__name__)


class QualityError(ValueError):
    """Raised when data fails a check that the next step depends on."""


@dataclass(frozen=True)
class QualityReport:
    """Check results, one row per check, and a message for each problem found."""

    checks: DataFrame
    problems: Sequence[str]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        rows: Sequence[tuple],
        schema: str,
        problems: Iterable[str],
    ) -> QualityReport:
        """Build a report from check rows whose last field is the pass flag, plus any additional ``problems``."""
        checks = create_small_df(spark, rows, schema)
        failure_messages = [
            ", ".join(map("{}={}".format, checks.columns, row[:-1]))
            for row in rows
            if not row[-1]
        ]
        return cls(checks, [*problems, *failure_messages])

    @property
    def passed(self) -> bool:
        """Whether no problems were found."""
        return not self.problems

    def announce(self, dataset_name: str, strict: bool = False) -> DataFrame:
        """Log the result and return the checks. If ``strict``, raise ``QualityError`` on failure instead."""
        if self.passed:
            log.info("%s passed all checks", dataset_name)
        elif strict:
            raise QualityError(f"{dataset_name} failed: {'; '.join(self.problems)}")
        else:
            log.warning("%s failed: %s", dataset_name, "; ".join(self.problems))
        return self.checks


def find_schema_errors(
    table: str, columns: Sequence[str] | None, required_columns: Iterable[str]
) -> list[str]:
    """Return an error for each missing required column, or for a missing table if ``columns`` is None."""
    if columns is None:
        return [f"{table} is missing"]
    return [
        f"{table} lacks the column {name}"
        for name in required_columns
        if name not in columns
    ]


def key_violations(grid: PanelGrid) -> dict[str, Column]:
    """Return the checks on a raw row's place and year, as predicates that are true on violation and never null."""
    return {
        "null_geo": F.col("geo").isNull(),
        "geo_length": F.col("geo").isNotNull() & ~has_valid_code(grid),
        "year_range": F.col("year").isNull() | ~in_year_range(grid),
    }


def key_violation_counts(grid: PanelGrid) -> list[Column]:
    """Return aggregates for ``row_count`` and the violation count of each check in ``key_violations``."""
    counts = (
        F.count_if(is_violated).alias(name)
        for name, is_violated in key_violations(grid).items()
    )
    return [F.count("*").alias("row_count"), *counts]


def get_rejected_rows(source: DataFrame, grid: PanelGrid) -> DataFrame:
    """Return the rows that fail a key check, with the check names in ``failed_checks``."""
    check_names = F.array(
        *(
            F.when(is_violated, name)
            for name, is_violated in key_violations(grid).items()
        )
    )
    rejected_df = source.filter(
        ~(has_valid_code(grid) & in_year_range(grid)).eqNullSafe(True)
    )
    return rejected_df.withColumn("failed_checks", F.array_compact(check_names))


def check_values(table: DataFrame, indicators: Sequence[str]) -> dict[str, int]:
    """Count a scored table's all-null columns, infinite values, null indicator values and scores outside 0-100."""
    in_range_count = F.count_if(
        F.col("target_score").between(-TOLERANCE, 100 + TOLERANCE)
    ).alias("_in_range")
    measures_sql = ", ".join(map(quoted, get_measure_columns(table)))
    infinite_count = F.expr(
        f"sum(size(filter(array({measures_sql}), cell -> abs(cell) = {number(math.inf)}))) AS _infinite"
    )
    counts = table.agg(
        F.count("*").alias("_rows"),
        in_range_count,
        infinite_count,
        *apply_template(table.columns, "count({c})"),
    ).first()
    return {
        "empty_columns": sum(counts[name] == 0 for name in table.columns),
        "infinite_values": counts["_infinite"] or 0,
        "null_indicators": sum(counts["_rows"] - counts[name] for name in indicators),
        "score_range": counts["_rows"] - counts["_in_range"],
    }


def check_keys(table: DataFrame) -> dict[str, int]:
    """Count a table's duplicate rows (beyond the first per place and year) and its distinct places."""
    key_counts = table.groupBy(*KEYS).count()
    duplicate_count = F.expr("coalesce(sum(count - 1), 0) AS repeated_keys")
    return (
        key_counts.agg(duplicate_count, F.count_distinct("geo").alias("place_count"))
        .first()
        .asDict()
    )


def assert_rows(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Return ``df`` with a lazy assertion that fails on any row where ``condition`` is false or null.

    Applied before a write, it needs no extra pass and prevents an invalid table from being published.
    """
    error_message = F.concat_ws(" ", F.lit(f"{message}, at"), *KEYS)
    return df.filter(F.assert_true(condition, error_message).isNull())
