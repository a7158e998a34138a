"""Exact and approximate column medians that scale to any number of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegauge.functions.templates import (
    unpivot_records,
    apply_template,
    number,
    quoted,
    string,
)

BUCKETS = 4096

# The relative rank error of an approximate median is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000


class _MedianBounds(NamedTuple):
    """A value range containing both middle values, and their zero-based positions within it."""

    low: float
    high: float
    lower_middle: int
    upper_middle: int


def _compute_histograms(
    df: DataFrame, bounds_by_column: Mapping[str, _MedianBounds]
) -> pa.Table:
    """Compute the count, min and max of each equal-width bucket within each column's bounds."""
    records = []
    for name, bounds in bounds_by_column.items():
        value = quoted(name)
        low = number(bounds.low)
        high = number(bounds.high)
        bucket = f"floor(({value} - {low}) / ({high} - {low}) * {BUCKETS})"
        bucket_or_null = f"CASE WHEN {value} BETWEEN {low} AND {high} THEN {bucket} END"
        records.append({"name": string(name), "bucket": bucket_or_null, "value": value})
    values_df = df.select(unpivot_records(records)).filter(F.col("bucket").isNotNull())
    bucket_aggs = [
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    return (
        values_df.groupBy("name", "bucket")
        .agg(*bucket_aggs)
        .toArrow()
        .sort_by("bucket")
    )


def _narrow_bounds(bounds: _MedianBounds, histogram: pa.Table) -> _MedianBounds:
    counts, lows, highs = (
        histogram[column].to_numpy() for column in ("rows", "low", "high")
    )
    lower_idx, upper_idx = np.searchsorted(
        counts.cumsum(), [bounds.lower_middle, bounds.upper_middle], side="right"
    )
    if lower_idx != upper_idx:
        median = float(highs[lower_idx] + lows[upper_idx]) / 2
        return _MedianBounds(median, median, 0, 0)
    rows_below = int(counts[:lower_idx].sum())
    return _MedianBounds(
        float(lows[lower_idx]),
        float(highs[lower_idx]),
        bounds.lower_middle - rows_below,
        bounds.upper_middle - rows_below,
    )


def compute_exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column, omitting all-null columns. Values must be finite.

    Spark's built-in ``median`` collects all distinct values in one task. Here each pass builds a histogram and
    narrows to the bucket containing the median, so a materialized table of any size needs only a few passes.
    """
    stats_template = (
        "named_struct('rows', count({c}), 'low', min({c}), 'high', max({c}))"
    )
    bounds_by_column = {
        name: _MedianBounds(
            stats.low, stats.high, (stats.rows - 1) // 2, stats.rows // 2
        )
        for name, stats in df.agg(*apply_template(columns, stats_template))
        .first()
        .asDict()
        .items()
        if stats.rows
    }
    while unresolved := {
        name: bounds
        for name, bounds in bounds_by_column.items()
        if bounds.low < bounds.high
    }:
        histograms = _compute_histograms(df, unresolved)
        for name, bounds in unresolved.items():
            bounds_by_column[name] = _narrow_bounds(
                bounds, histograms.filter(pc.field("name") == name)
            )
    return {name: bounds.low for name, bounds in bounds_by_column.items()}


def compute_approximate_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float]:
    """Approximate each column's median in one pass with mergeable sketches, omitting all-null columns."""
    medians = df.agg(
        *apply_template(columns, f"approx_percentile({{c}}, 0.5, {SKETCH_ACCURACY})")
    ).first()
    return {
        name: median for name, median in medians.asDict().items() if median is not None
    }
