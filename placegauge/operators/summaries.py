"""Exact and sketch-based summary statistics for table coverage and value ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegauge.functions.templates import (
    FINITE_OR_NULL,
    unpivot_records,
    apply_template,
    aliased_columns,
    quoted,
    string,
)
from placegauge.operators.lookups import add_display_names
from placegauge.operators.panel import filter_to_grid, union_by_name
from placegauge.operators.ranking import rank_rows
from placegauge.schemas import KEYS
from placegauge.settings import PanelGrid
from placegauge.storage.tables import get_measure_columns, create_small_df

# 2^14 HyperLogLog registers keep the standard error of a distinct count under 1%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of an approximate quartile is at most 1 / accuracy.
QUANTILE_SKETCH_ACCURACY = 500


def _select_finite_values(source: DataFrame, grid: PanelGrid) -> DataFrame:
    return filter_to_grid(source, grid).select(
        *KEYS, *apply_template(get_measure_columns(source), FINITE_OR_NULL)
    )


def _aggregate_per_indicator(
    df: DataFrame, agg_templates: Mapping[str, str], *by: str
) -> DataFrame:
    """Apply the aggregate templates to every measure in one pass and return one row per measure and group."""
    indicators = get_measure_columns(df)
    columns_per_stat = (
        apply_template(indicators, template, f"{{}}_{stat}")
        for stat, template in agg_templates.items()
    )
    wide_df = df.groupBy(*by).agg(
        *(column for columns in columns_per_stat for column in columns)
    )
    return wide_df.select(
        unpivot_records(
            {
                "indicator": string(name),
                **{stat: quoted(f"{name}_{stat}") for stat in agg_templates},
            }
            for name in indicators
        )
    )


def summarize_indicators(sources: Sequence[DataFrame], grid: PanelGrid) -> DataFrame:
    """Compute exact counts, year range, min, max and mean of each indicator's finite values within the grid."""
    place_aggs = {
        "rows": "count({c})",
        "first_year": "min(if({c} IS NULL, NULL, year))",
        "last_year": "max(if({c} IS NULL, NULL, year))",
        "low": "min({c})",
        "high": "max({c})",
        "total": "sum({c})",
    }
    place_stats = [
        _aggregate_per_indicator(_select_finite_values(source, grid), place_aggs, "geo")
        for source in sources
    ]
    placeholder_rows = [
        (name, 0) for source in sources for name in get_measure_columns(source)
    ]
    place_stats.append(
        create_small_df(
            sources[0].sparkSession, placeholder_rows, "indicator string, rows bigint"
        )
    )
    overall_aggs = {
        "value_count": "sum(rows)",
        "places": "count_if(rows > 0)",
        "first_year": "min(first_year)",
        "last_year": "max(last_year)",
        "min_value": "min(low)",
        "max_value": "max(high)",
        "mean_value": "try_divide(sum(total), sum(rows))",
    }
    return (
        union_by_name(place_stats)
        .groupBy("indicator")
        .agg(*aliased_columns(overall_aggs))
    )


def summarize_indicators_approx(
    sources: Sequence[DataFrame], grid: PanelGrid
) -> DataFrame:
    """Count each indicator's values and estimate its distinct places and quartiles. Only sketches are shuffled."""
    geo_sketch = f"hll_sketch_agg(if({{c}} IS NULL, NULL, geo), {DISTINCT_SKETCH_BITS})"
    agg_templates = {
        "value_count": "count({c})",
        "approx_places": f"hll_sketch_estimate({geo_sketch})",
        "quartiles": f"approx_percentile({{c}}, array(0.25, 0.5, 0.75), {QUANTILE_SKETCH_ACCURACY})",
    }
    stats_df = union_by_name(
        _aggregate_per_indicator(_select_finite_values(source, grid), agg_templates)
        for source in sources
    )
    quartiles = aliased_columns(
        {"q25": "quartiles[0]", "q50": "quartiles[1]", "q75": "quartiles[2]"}
    )
    return stats_df.select("*", *quartiles).drop("quartiles")


def describe_tables(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return each table's row count, distinct places and year range (if any), with its name in ``label_column``."""
    spark = next(iter(tables.values())).sparkSession
    placeholder_rows = [(name, None, 0, None) for name in tables]
    key_dfs = [
        create_small_df(
            spark,
            placeholder_rows,
            f"{label_column} string, geo string, rows int, year int",
        )
    ]
    for name, table in tables.items():
        keys = [key for key in KEYS if key in table.columns]
        key_dfs.append(
            table.select(F.lit(name).alias(label_column), F.lit(1).alias("rows"), *keys)
        )
    aggs = {
        "row_count": "sum(rows)",
        "places": "count(DISTINCT geo)",
        "first_year": "min(year)",
        "last_year": "max(year)",
    }
    return union_by_name(key_dfs).groupBy(label_column).agg(*aliased_columns(aggs))


def null_share(panel: DataFrame, indicators: Sequence[str]) -> float | None:
    """Return the fraction of indicator values that are null, or None for an empty panel."""
    row_count, *non_null_counts = panel.agg(
        F.count("*"), *apply_template(indicators, "count({c})")
    ).first()
    return (
        1 - sum(non_null_counts) / (row_count * len(indicators)) if row_count else None
    )


def summarize_scores(scores: DataFrame, *by: str) -> DataFrame:
    """Return the row count and the count, min, max and mean of the scores, overall or per group."""
    aggs = {
        "row_count": "count(*)",
        "scored_rows": "count(target_score)",
        "min_score": "min(target_score)",
        "max_score": "max(target_score)",
        "mean_score": "avg(target_score)",
    }
    return scores.groupBy(*by).agg(*aliased_columns(aggs))


def build_place_directory(scores: DataFrame, names: DataFrame) -> DataFrame:
    """List the scored places, numbered by display name, each with the year range of the whole table."""
    years = scores.select("year").distinct()
    bounds = years.selectExpr(
        "min(year) AS first_year", "max(year) AS last_year", "count(*) AS year_count"
    )
    places = add_display_names(scores.select("geo").distinct(), names)
    return rank_rows(
        places, [F.asc("display_name"), F.asc("geo")], rank="position"
    ).select(
        "*",
        F.expr("concat(display_name, ' (', geo, ')') AS option_label"),
        *(
            F.lit(value).cast("int").alias(name)
            for name, value in bounds.first().asDict().items()
        ),
    )
