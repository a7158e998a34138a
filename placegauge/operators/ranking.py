"""Distributed ranking of places and selection of their latest records."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegauge.functions.templates import unpivot_records, number, quoted
from placegauge.operators.lookups import skew_safe_join
from placegauge.storage.scratch import checkpoint, materialize
from placegauge.storage.tables import create_small_df

# Approximate ranking assigns each score to one of 2^8 equal-frequency bands for its year.
_BAND_BITS = 8
_SKETCH_ACCURACY = 1000


def ranking_order(score: Column | str) -> list[Column]:
    """Return the sort order for all rankings: score descending, nulls last, ties broken by place code."""
    return [F.desc_nulls_last(score), F.asc("geo")]


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    rank: str = "rank",
    total: str | None = None,
) -> DataFrame:
    """Number the rows from 1 within each ``by`` group. ``order_by`` must have no ties.

    A window would sort each group in a single task. Instead the rows are range-partitioned, so a group can span
    any number of partitions. Each partition numbers its own rows, and only the partition row counts are
    combined. ``total`` names an optional output column for the group size.
    """
    partitioned_df = _range_partition(df, order_by, by)
    offset_df = (
        _add_rank_offsets_by_group(partitioned_df, by)
        if by
        else _add_rank_offsets(partitioned_df)
    )
    total_cols = [F.col("_total").alias(total)] if total else []
    return offset_df.select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias(rank), *total_cols
    )


def add_previous_row(
    df: DataFrame,
    order_by: Sequence[Column],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``columns``, or null for the first row of a group.

    This is ``lag`` for groups of any size, including the whole table. ``order_by`` must have no ties. As in
    ``rank_rows``, the rows are range-partitioned. Each partition applies ``lag`` locally, and only its last row
    is carried over to the next partition.
    """
    partitioned_df = _range_partition(df, order_by, by).withColumn(
        "_own", F.struct(F.struct(*columns).alias("_values"), *by)
    )
    last_rows_df = partitioned_df.groupBy("_slice").agg(
        F.max_by("_own", "_serial").alias("_carried")
    )
    last_rows = sorted(last_rows_df.collect(), key=itemgetter(0))
    carryover_rows = [
        (next_partition_id, last_row)
        for (_, last_row), (next_partition_id, _) in pairwise(last_rows)
    ]
    # At most one row per shuffle partition is broadcast.
    carryover_df = F.broadcast(
        create_small_df(df.sparkSession, carryover_rows, last_rows_df.schema)
    )
    lagged = F.coalesce(
        F.lag("_own").over(Window.partitionBy("_slice").orderBy("_serial")), "_carried"
    )
    joined_df = partitioned_df.repartitionById(
        last_rows[-1][0] + 1 if last_rows else 1, "_slice"
    ).join(carryover_df, "_slice", "left")
    is_same_group = F.expr(
        " AND ".join(
            ["true", *(f"_before.{name} <=> {name}" for name in map(quoted, by))]
        )
    )
    previous = F.when(is_same_group, F.col("_before._values")).alias("previous")
    return joined_df.withColumn("_before", lagged).select(*df.columns, previous)


def _range_partition(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID ``_slice`` and an increasing row ID ``_serial``."""
    sort_keys = [*map(F.col, by), *order_by]
    # Range boundaries are sampled, so checkpoint to ensure that every read sees the same partitions.
    return checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def _count_partition_rows(partitioned_df: DataFrame, *by: str) -> DataFrame:
    return partitioned_df.groupBy(*by, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_start")
    )


def _add_rank_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Add the offset that converts ``_serial`` to a rank. Collects one row per shuffle partition to the driver."""
    offsets, total_rows = {}, 0
    for partition_id, row_count, first_row_id in sorted(
        _count_partition_rows(partitioned_df).collect()
    ):
        offsets[partition_id] = total_rows + 1 - first_row_id
        total_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return partitioned_df.selectExpr(
        "*", f"array({offsets_sql})[_slice] AS _offset", f"{total_rows}L AS _total"
    )


def _add_rank_offsets_by_group(
    partitioned_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add rank offsets for any number of groups. A group's window holds at most one row per shuffle partition."""
    keyed_df = partitioned_df.withColumn("_group", F.struct(*by))
    group_window = Window.partitionBy("_group")
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    offsets_df = _count_partition_rows(keyed_df, "_group").select(
        "_group",
        "_slice",
        (preceding_rows + 1 - F.col("_start")).alias("_offset"),
        F.sum("_rows").over(group_window).alias("_total"),
    )
    return keyed_df.join(offsets_df, ["_group", "_slice"])


def latest_year(df: DataFrame) -> Column:
    """Return the latest year as a literal, so that a filter on it is pushed down to the scan."""
    return F.lit(df.agg(F.max("year")).first()[0]).cast("int")


def filter_latest_year(df: DataFrame) -> DataFrame:
    """Filter to the table's latest year. Places with no row for that year are dropped."""
    return df.filter(F.col("year") == latest_year(df))


def rank_latest_year(scores: DataFrame) -> DataFrame:
    """Return the latest year's rows with ``rank`` and ``ranked_places``."""
    return rank_rows(
        filter_latest_year(scores), ranking_order("target_score"), total="ranked_places"
    )


def get_latest_per_place(df: DataFrame, n: int = 1) -> DataFrame:
    """Return the ``n`` most recent rows for each place. Older rows are dropped before the shuffle."""
    recency_rank = F.row_number().over(
        Window.partitionBy("geo").orderBy(F.desc("year"))
    )
    return df.withColumn("_age", recency_rank).filter(F.col("_age") <= n).drop("_age")


def compute_latest_change(scores: DataFrame) -> DataFrame:
    """Compute the change between each place's two most recent scores, even if their years are not consecutive."""
    has_previous = F.count("*") > 1
    latest_df = (
        get_latest_per_place(scores, 2)
        .groupBy("geo")
        .agg(
            F.max("year").alias("latest_year"),
            F.max_by("target_score", "year").alias("latest_score"),
            F.when(has_previous, F.min("year")).alias("previous_year"),
            F.when(has_previous, F.min_by("target_score", "year")).alias(
                "previous_score"
            ),
        )
        .withColumnsRenamed({"latest_year": "year", "latest_score": "target_score"})
    )
    return latest_df.withColumn(
        "score_change", F.col("target_score") - F.col("previous_score")
    )


def select_top_bottom(scores: DataFrame, n: int = 10) -> DataFrame:
    """Select each year's top and bottom ``n`` places, with their ``position`` in that list and overall ``rank``.

    No year is sorted in a single task. For small ``n``, Spark's window group limit lets each task shuffle only
    its first ``n`` rows per year. Above that optimization's threshold, the full ranking is computed and filtered.
    """
    if n > int(
        scores.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rank_rows(
            scores, ranking_order("target_score"), by=["year"], total="_places"
        )
        side_positions = unpivot_records(
            [
                {"side": "'top'", "position": "rank"},
                {"side": "'bottom'", "position": "_places + 1 - rank"},
            ]
        )
        selected_df = ranked_df.select(*scores.columns, side_positions, "rank").filter(
            F.col("position") <= n
        )
        return selected_df.withColumn("position", F.col("position").cast("int"))

    def select_first_n(side: str, order_by: Sequence[Column]) -> DataFrame:
        position = F.row_number().over(Window.partitionBy("year").orderBy(*order_by))
        return scores.withColumns({"side": F.lit(side), "position": position}).filter(
            F.col("position") <= n
        )

    top_df = select_first_n("top", ranking_order("target_score")).withColumn(
        "rank", F.col("position").cast("bigint")
    )
    bottom_df = (
        select_first_n("bottom", [F.asc_nulls_first("target_score"), F.desc("geo")])
        .join(scores.groupBy("year").count(), "year")
        .withColumn("rank", F.col("count") + 1 - F.col("position"))
    )
    return top_df.unionByName(bottom_df.drop("count"))


def compute_mean_scores(scores: DataFrame) -> DataFrame:
    """Compute each place's ``mean_score`` and its number of ``scored_years``."""
    return scores.groupBy("geo").agg(
        F.avg("target_score").alias("mean_score"),
        F.count("target_score").cast("int").alias("scored_years"),
    )


def compute_approximate_ranks(scores: DataFrame) -> DataFrame:
    """Compute each score's ``approx_rank`` in its year without sorting, to within 0.3% of ``ranked_places``.

    A quantile sketch gives each year's band boundaries. Each row finds its band by binary search and is assigned
    the rank of the band's midpoint.
    """
    num_bands = 2**_BAND_BITS
    percentiles = ", ".join(number(band / num_bands) for band in range(1, num_bands))
    scored_df = scores.filter(F.col("target_score").isNotNull())
    quantiles_df = scored_df.groupBy("year").agg(
        F.count("*").alias("ranked_places"),
        F.expr(
            f"approx_percentile(target_score, array({percentiles}), {_SKETCH_ACCURACY}) AS _edges"
        ),
    )
    banded_df = skew_safe_join(
        scored_df, materialize(quantiles_df), ["year"], how="inner"
    ).withColumn("_band", F.lit(0))
    for step in (2**bit for bit in reversed(range(_BAND_BITS))):
        is_at_or_above = f"_edges[_band + {step - 1}] <= target_score"
        banded_df = banded_df.withColumn(
            "_band", F.expr(f"if({is_at_or_above}, _band + {step}, _band)")
        )
    ascending_rank = (
        f"greatest(bigint(rint((_band + 0.5D) / {num_bands} * ranked_places)), 1)"
    )
    return banded_df.selectExpr(
        *scores.columns,
        "ranked_places",
        f"ranked_places + 1 - {ascending_rank} AS approx_rank",
    )
