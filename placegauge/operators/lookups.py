"""Lookup joins for large tables with skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegauge.functions.templates import quoted
from placegauge.session import get_shuffle_partitions
from placegauge.storage.tables import estimated_bytes

# Keys outside the top 200 each hold under 0.5% of the rows; adaptive query execution handles those.
MAX_HOT_KEYS = 200
MIN_HOT_ROWS = 100

# Salts are hash-partitioned, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 16


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns as hash inputs, casting any that contain unhashable maps or variants to strings."""
    return [
        F.expr(
            f"string({quoted(name)})"
            if "map<" in dtype or "variant" in dtype
            else quoted(name)
        )
        for name, dtype in df.dtypes
    ]


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it matches no column in ``dfs``, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _salt_count(df: DataFrame, key_hash: Column, weight: Column) -> Column:
    """Return the number of salts per key. Hot keys split a fixed total by row count; other keys get one."""
    key_counts = df.groupBy(key_hash.alias("key")).agg(F.sum(weight).alias("count"))
    hot_keys = dict(
        key_counts.filter(F.col("count") >= MIN_HOT_ROWS)
        .orderBy(F.desc("count"), "key")
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return F.lit(1)
    rows_per_salt = sum(hot_keys.values()) / (
        SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    map_entries = ", ".join(
        f"{key}L, {math.ceil(count / rows_per_salt)}" for key, count in hot_keys.items()
    )
    return F.when(
        key_hash.isin(list(hot_keys)), F.expr(f"map({map_entries})")[key_hash]
    ).otherwise(1)


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    counted: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Run a left or inner equi-join without sending all rows of a hot key to one task.

    ``lookup_df`` is broadcast if it is small enough. Otherwise hot keys, including null, are salted across the
    shuffle partitions, and only their rows in ``lookup_df`` are replicated.
    ``counted`` is an optional DataFrame with the same keys as ``df`` on which key frequencies are cheaper to
    compute. ``weight`` names its column holding the number of ``df`` rows that each of its rows represents.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or inner join, not {how}")
    if can_broadcast(lookup_df):
        return df.join(lookup_df, list(join_keys), how)

    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType) for key in join_keys)
    )
    num_salts = _salt_count(
        df if counted is None else counted,
        key_hash,
        F.col(weight) if weight else F.lit(1),
    )
    salt_col = make_unique_column_name("_salt", df, lookup_df)
    # Hashing the partition ID spreads duplicate rows. Like row content, and unlike row position, it is stable
    # across task retries, so a retried task sends each row to the same shuffle partition.
    salted_df = df.withColumn(
        salt_col,
        F.pmod(F.hash(F.spark_partition_id(), *hashable_columns(df)), num_salts),
    )
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def add_display_names(df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Add ``display_name``: the place's name, falling back to its code if the name is null or empty."""
    joined_df = df.join(names_df.select("geo", "geo_name"), "geo", "left")
    return joined_df.withColumn(
        "display_name", F.expr("coalesce(nullif(geo_name, ''), geo)")
    ).drop("geo_name")


def present_in(places: DataFrame, facts: DataFrame) -> DataFrame:
    """Filter ``places`` to the rows whose ``geo`` appears in ``facts``."""
    return places.join(facts.select("geo").distinct(), "geo", "left_semi")
