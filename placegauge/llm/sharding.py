"""Shard a corpus by proportional stratified interleaving, so each shard matches the overall source distribution.

Rows are shuffled within their source by a seeded hash. Row ``r`` of a source with ``n`` rows has the fractional
rank ``(r + phase) / n``. Sorting by fractional rank spreads every source evenly across the output, so any
contiguous range, such as a shard or a batch, has the same source distribution as the corpus.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegauge.llm.blobs import pack_row
from placegauge.operators.lookups import skew_safe_join
from placegauge.operators.ranking import rank_rows
from placegauge.session import get_shuffle_partitions
from placegauge.storage.scratch import materialize, materialized
from placegauge.storage.tables import write_parquet


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to the interval [0, 1), preserving order."""
    return F.shiftright(hash_col, 11) / 2.0**53 + 0.5


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.withColumn("serial", F.monotonically_increasing_id())


def _rehash_hot_keys(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt each ``draw`` listed in ``hot_keys`` (``draw, count``) by rehashing it with the row's rank in that key."""
    joined = skew_safe_join(rows, hot_keys, ["draw"], counted=hot_keys, weight="count")
    with materialized(_with_row_id(joined.filter("count IS NOT NULL"))) as duplicates:
        ranked = rank_rows(duplicates, [F.asc("serial")], by=["draw"])
    salted = ranked.withColumn("draw", F.xxhash64("draw", "rank"))
    return (
        joined.filter("count IS NULL")
        .select(*rows.columns)
        .union(salted.select(*rows.columns))
    )


def _places(keys: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Return ``stratum, draw, place`` for materialized ``stratum, draw, serial`` keys. Both sorts are distributed."""
    # A per-source phase offset keeps the rows of many tiny sources from clustering in the middle of the ordering.
    phase = _hash_to_unit_interval(F.xxhash64(F.lit(seed), "stratum"))
    ranked = rank_rows(
        keys, [F.asc("draw"), F.asc("serial")], by=["stratum"], total="rows"
    )
    fractional_ranks = ranked.select(
        "stratum",
        "draw",
        ((F.col("rank") - 1 + phase) / F.col("rows")).alias("fraction"),
    )
    return (
        rank_rows(fractional_ranks, [F.asc("fraction"), F.asc("stratum")], total="rows")
        .withColumn("shard", F.expr(f"int((rank - 1) * {num_shards} div rows)"))
        .withColumn(
            "slot",
            F.expr(f"rank - 1 - (shard * rows + {num_shards - 1}) div {num_shards}"),
        )
        .select("stratum", "draw", F.struct("shard", "slot").alias("place"))
    )


def interleave(
    docs: DataFrame, num_shards: int, seed: int = 0, stratify_by: str = "source"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, both zero-based. Shard sizes differ by at most one row.

    A null source is treated as its own stratum. Rows with null ids, rows with null, empty or long texts, and duplicate
    rows each get their own slot; rows with the same source, id and text are interchangeable. All input columns are
    preserved, except that existing ``shard`` and ``slot`` columns are replaced. Empty input returns no rows.

    Only the keys are sorted globally. The texts are shuffled once, range-partitioned by the hash, which closely tracks
    the fractional rank: each task's rows belong to few shards and are output in slot order. Duplicate rows are salted
    first, so each has its own hash and they also spread across all tasks and shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_hash = F.xxhash64(F.lit(seed), stratify_by, "doc_id", "text")
    rows = docs.select(
        pack_row().dropFields("shard", "slot"), F.col(stratify_by), row_hash
    ).toDF("row", "stratum", "draw")
    with ExitStack() as stack:
        keys = stack.enter_context(materialized(_with_row_id(rows.drop("row"))))
        hot_keys = materialize(keys.groupBy("draw").count().filter("count > 1"))
        if not hot_keys.isEmpty():
            rows = _rehash_hot_keys(rows, hot_keys)
            keys = stack.enter_context(materialized(_with_row_id(rows.drop("row"))))
        assignments = _places(keys, num_shards, seed)

    # Pair the n-th row of each key with that key's n-th assignment. A join would fan out on duplicate keys.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    key_cols = ["cell", "draw", "stratum"]
    return (
        rows.unionByName(assignments, allowMissingColumns=True)
        .withColumns(
            {
                "cell": (_hash_to_unit_interval(F.col("draw")) * num_partitions).cast(
                    "int"
                ),
                "is_row": F.isnull("place"),
            }
        )
        .repartitionById(num_partitions, "cell")
        .withColumn(
            "copy",
            F.row_number().over(
                Window.partitionBy(*key_cols, "is_row").orderBy("place")
            ),
        )
        .withColumn(
            "place",
            F.first("place", ignorenulls=True).over(
                Window.partitionBy(*key_cols, "copy")
            ),
        )
        .filter("is_row")
        .select("row.*", "place.*")
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(
    docs: DataFrame,
    output_path: str,
    num_shards: int,
    seed: int = 0,
    stratify_by: str = "source",
) -> DataFrame:
    """Write the output of ``interleave`` as Parquet to ``<output_path>/shard=<n>`` and read it back.

    Each file is sorted by slot. Slot ranges of adjacent files in a shard overlap slightly; ``slot`` gives the exact order.
    """
    sharded = interleave(docs, num_shards, seed, stratify_by)
    write_parquet(sharded, output_path, ["shard"])
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_path)
