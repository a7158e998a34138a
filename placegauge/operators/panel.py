"""Build a dense panel with one row per place and year from sparse sources with duplicate keys."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegauge.functions.templates import (
    FINITE_OR_NULL,
    apply_template,
    aliased_columns,
    quoted,
    string,
)
from placegauge.schemas import KEYS
from placegauge.settings import PanelGrid
from placegauge.storage.tables import get_measure_columns


def has_valid_code(grid: PanelGrid) -> Column:
    """Return a predicate that checks whether ``geo`` has the expected place code length."""
    return F.expr(f"length(geo) = {grid.code_length}")


def in_year_range(grid: PanelGrid) -> Column:
    """Return a predicate that checks whether ``year`` is within the grid's range."""
    return F.expr(f"year BETWEEN {grid.first_year} AND {grid.last_year}")


def filter_to_grid(df: DataFrame, grid: PanelGrid) -> DataFrame:
    """Keep rows with a valid place code and a year within the grid's range."""
    return df.filter(has_valid_code(grid) & in_year_range(grid))


def filter_scope(
    df: DataFrame,
    places: Collection[str] | None = None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Filter to the given places and inclusive year range. None disables the corresponding filter."""
    if places is not None:
        df = df.filter(F.col("geo").isin(list(places)))
    return df if years is None else df.filter(F.col("year").between(*years))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def average_duplicates(source: DataFrame, grid: PanelGrid) -> DataFrame:
    """Filter to the grid and deduplicate keys by averaging each measure's finite values.

    Partial aggregation runs before the shuffle, so even a heavily skewed place shuffles only one row per year
    and task.
    """
    return (
        filter_to_grid(source, grid)
        .groupBy(*KEYS)
        .agg(*apply_template(get_measure_columns(source), f"avg({FINITE_OR_NULL})"))
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` and dropping the ordering columns."""
    return _deduplicate_by_order(df, keys, order_by, "min_by")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by`` and dropping the ordering columns."""
    return _deduplicate_by_order(df, keys, order_by, "max_by")


def _deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    values = F.struct(
        *(column for column in df.columns if column not in (*keys, *order_by))
    )
    selected_row = F.call_function(agg_func, values, F.struct(*order_by)).alias("kept")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "kept.*")


def pivot_indicators(
    long_df: DataFrame, indicators: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot ``indicator`` and ``value`` rows to one column per indicator, followed by any ``extra_aggs``."""
    means = aliased_columns(
        {
            name: f"avg(value) FILTER (WHERE indicator = {string(name)})"
            for name in indicators
        }
    )
    return long_df.groupBy(*KEYS).agg(*means, *extra_aggs)


def filter_coverage(
    panel: DataFrame, indicators: Sequence[str], min_years: int
) -> DataFrame:
    """Keep places where some indicator has at least ``min_years`` non-null values. Keys must be unique."""
    counts = F.array(
        *(F.count(name).over(Window.partitionBy("geo")) for name in indicators)
    )
    return (
        panel.withColumn("_years", F.array_max(counts))
        .filter(F.col("_years") >= min_years)
        .drop("_years")
    )


def get_panel_places(primary_source: DataFrame, grid: PanelGrid) -> DataFrame:
    """Return the distinct valid place codes in the primary source, regardless of year."""
    return primary_source.filter(has_valid_code(grid)).select("geo").distinct()


def build_dense_grid(places: DataFrame, grid: PanelGrid) -> DataFrame:
    """Expand each row of ``places`` to one row per grid year."""
    return places.withColumn(
        "year", F.expr(f"explode(sequence({grid.first_year}, {grid.last_year}))")
    )


def harmonize(
    places: DataFrame,
    sources: Iterable[DataFrame],
    indicators: Sequence[str],
    grid: PanelGrid,
    revisions: Sequence[DataFrame] = (),
    ordered: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Merge the sources, each with its own indicators, onto the dense grid of ``places``.

    A value in ``revisions`` overrides the source values for its cell. Instead of one join per source, the
    deduplicated sources and the grid are unioned and shuffled once by place, a partitioning that downstream
    windows reuse. With ``ordered``, the panel is range-partitioned and sorted by place and year. Otherwise it is
    hash-partitioned into the given number of ``buckets``, ready for a bucketed write.
    """
    revised_names = {
        name: f"{name}_revised"
        for revision in revisions
        for name in get_measure_columns(revision)
    }
    union_df = union_by_name(
        [
            build_dense_grid(places, grid).withColumn("_on_grid", F.lit(True)),
            *(average_duplicates(source, grid) for source in sources),
            *(
                average_duplicates(revision.withColumnsRenamed(revised_names), grid)
                for revision in revisions
            ),
        ]
    )
    agg_exprs = {
        name: f"max({quoted(name)})" if name in union_df.columns else "double(NULL)"
        for name in indicators
    }
    agg_exprs |= {
        name: f"coalesce(max({quoted(column)}), {agg_exprs[name]})"
        for name, column in revised_names.items()
    }
    repartition = union_df.repartitionByRange if ordered else union_df.repartition
    partitioned_df = repartition(buckets, "geo") if buckets else repartition("geo")
    merged_df = partitioned_df.groupBy(*KEYS).agg(
        *aliased_columns(agg_exprs), F.max("_on_grid").alias("_on_grid")
    )
    panel = merged_df.filter("_on_grid").drop("_on_grid")
    return panel.sortWithinPartitions(*KEYS) if ordered else panel


def build_upsert_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the rows of ``updates_df`` with nulls filled from ``existing_df``, tagged with their ``origin``.

    A key is 'inserted' if it has only ever come from updates and 'merged' otherwise, so the upsert is idempotent.
    """
    joined_df = updates_df.alias("delivery").join(
        existing_df.alias("stored"), list(KEYS), "left"
    )
    origin = (
        F.when(F.col("stored.origin") != "inserted", "merged")
        .otherwise("inserted")
        .alias("origin")
    )
    return joined_df.select(
        *KEYS,
        origin,
        *apply_template(
            get_measure_columns(updates_df), "coalesce(delivery.{c}, stored.{c})"
        ),
    )
