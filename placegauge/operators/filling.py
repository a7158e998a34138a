"""Forward and backward filling of each place's time series, and null profiling."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegauge.functions.templates import (
    unpivot_records,
    apply_template,
    quoted,
    string,
)

# Indicators that can legitimately be negative. All others are clipped at 0.
SIGNED_INDICATORS = ("co2_emissions_per_capita",)

# One time series per place. Panel keys are unique, so a window partition has at most one row per grid year.
SERIES_WINDOW = "PARTITION BY geo ORDER BY year"

# Forward filling leaves only leading nulls, which take the series' first non-null value, so both directions
# share one sort. The RANGE frame lets Spark evaluate the first values of all columns together.
_FILL_TEMPLATE = f"""coalesce(
    last({{c}}, true) OVER ({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first({{c}}, true) OVER ({SERIES_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"""

# Number of bits used in each word of a bitmask.
_WORD_BITS = 63


def _apply_column_template(
    panel: DataFrame, columns: Sequence[str], template: str
) -> DataFrame:
    column_exprs = dict(zip(columns, apply_template(columns, template), strict=True))
    return panel.select(
        *(column_exprs.get(name, quoted(name)) for name in panel.columns)
    )


def fill_gaps(panel: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Forward-fill nulls within each place, then backfill any leading nulls."""
    return _apply_column_template(panel, indicators, _FILL_TEMPLATE)


def clip_non_negative(
    panel: DataFrame,
    indicators: Sequence[str],
    signed_indicators: Collection[str] = SIGNED_INDICATORS,
) -> DataFrame:
    """Clip negative values to 0, except in ``signed_indicators``. Nulls are preserved."""
    return _apply_column_template(
        panel,
        [name for name in indicators if name not in signed_indicators],
        "if({c} < 0, 0D, {c})",
    )


def build_null_mask(indicators: Sequence[str]) -> Column:
    """Build a bitmask of the row's null indicators, stored as an array of as many words as needed."""
    bits = [
        f"if({quoted(name)} IS NULL, {1 << bit % _WORD_BITS}L, 0L)"
        for bit, name in enumerate(indicators)
    ]
    words = (
        " | ".join(bits[start : start + _WORD_BITS])
        for start in range(0, len(bits), _WORD_BITS)
    )
    return F.expr(f"array({', '.join(words)})")


def mask_bit_sql(mask: str, position: str | int) -> str:
    """Return SQL that tests the bit at a zero-based position in a mask from ``build_null_mask``."""
    return f"getbit({mask}[{position} div {_WORD_BITS}], {position} % {_WORD_BITS}) = 1"


def mask_bit_count_sql(mask: str) -> str:
    """Return SQL that counts the set bits in a mask from ``build_null_mask``."""
    return f"aggregate({mask}, 0, (marked, word) -> marked + bit_count(word))"


def profile_nulls(panel: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Count nulls before and after ``fill_gaps``, per indicator and in an 'all' total row.

    Only all-null series stay null after filling, so per-place counts give both results without running the fill.
    """
    place_counts = panel.groupBy("geo").agg(
        F.count("*").alias("_years"), *apply_template(indicators, "count({c})")
    )
    series_counts = place_counts.select(
        "_years",
        unpivot_records(
            {"indicator": string(name), "known": quoted(name)} for name in indicators
        ),
    )
    # A zero-count placeholder keeps each indicator in the profile even when the panel is empty.
    placeholders = panel.sparkSession.range(0, 1, numPartitions=1).select(
        unpivot_records(
            {"_years": "0L", "indicator": string(name), "known": "0L"}
            for name in indicators
        )
    )
    totals = (
        series_counts.unionByName(placeholders)
        .rollup("indicator")
        .agg(
            F.expr("sum(_years) AS cells"),
            F.expr("sum(_years - known) AS nulls_before"),
            F.expr("sum(if(known = 0, _years, 0)) AS nulls_after"),
        )
    )
    return totals.withColumns(
        {
            "indicator": F.coalesce("indicator", F.lit("all")),
            "share_before": F.try_divide("nulls_before", "cells"),
            "share_after": F.try_divide("nulls_after", "cells"),
        }
    )
