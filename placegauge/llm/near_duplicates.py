"""Cluster near-duplicate documents, using Order MinHash to generate candidates and banded alignment to verify them.

Two texts are linked if they are a candidate pair and align well enough, and a cluster (the ``class`` column) is a
connected component of those links. Pairs are never materialized, and partitioning the work never loses a link:

1. Exact duplicates are collapsed into one node.
2. Sketch buckets with the same minimum node form a group, which one task processes as a single tile.
3. A group that is too large for one tile is randomly split into tiles twice. This connects any number of
   near duplicates with linear work.
4. If such a group still has several clusters, its members are rebucketed by their rarest k-mers. Near duplicates
   must share one of these, whereas texts that only have a passage in common don't. Groups that are still
   oversized are compared block by block, skipping pairs of blocks that both belong to the largest cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegauge.functions.arrow import matrix_to_list_array
from placegauge.llm.blobs import (
    PersistFn,
    blob_id,
    join_one_row_per_key,
    scratch_tables,
    split_by_bloom_filter,
    pack_row,
)
from placegauge.llm.components import connected_components, compose_components
from placegauge.llm.order_minhash import (
    Kmers,
    SimilarityConfig,
    link_near_duplicates,
    compute_sketches,
    drop_frequent_kmers,
)
from placegauge.llm.texts import apply_text_kernel, sanitized_text
from placegauge.operators.lookups import MIN_HOT_ROWS, skew_safe_join
from placegauge.operators.ranking import rank_rows
from placegauge.session import get_shuffle_partitions
from placegauge.storage.scratch import materialize

# Approximate block size in texts or k-mers, whichever limit is reached first. A tile holds two blocks.
BLOCK_TEXTS = 128
BLOCK_KMERS = 1 << 19

# Number of most frequent k-mers and sketches to send to every task. These values don't affect the result.
HOT_KMERS = 10_000
HOT_SKETCHES = 1000


def _compute_sketches(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def kernel(texts: pa.Array) -> pa.StructArray:
        kmers = Kmers.of(texts, likeness.words)
        return pa.StructArray.from_arrays(
            [kmers.lengths, matrix_to_list_array(compute_sketches(kmers, likeness))],
            ["kmers", "sketches"],
        )

    sketch_col = apply_text_kernel(docs, kernel, "kmers long, sketches array<long>")
    sketched = docs.select("doc_id", blob_id(), sketch_col.alias("sampled"))
    return sketched.select(
        "doc_id", "blob", "sampled.*", F.monotonically_increasing_id().alias("serial")
    )


def _find_unresolved_buckets(entries: DataFrame, is_unresolved: Column) -> DataFrame:
    """Aggregate ``bucket, node`` rows to ``bucket, group, size``, keeping buckets where ``is_unresolved`` is true."""
    aggs = (
        F.min("node").alias("group"),
        F.count("*").alias("size"),
        is_unresolved.alias("is_open"),
    )
    return entries.groupBy("bucket").agg(*aggs).filter("is_open").drop("is_open")


def _get_bucket_members(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return ``group, node`` for every entry in the materialized ``buckets``."""
    members = skew_safe_join(
        entries.select("bucket", "node"),
        buckets,
        ["bucket"],
        "inner",
        counted=buckets,
        weight="size",
    )
    return members.select("group", "node")


def _group_by_sketch(nodes: DataFrame, keep: PersistFn) -> DataFrame:
    """Return ``group, node`` for the texts that share a sketch.

    In a large cluster, nearly all of a text's sketches map to the same group. Hot sketches are therefore mapped to
    groups and deduplicated within the row, and only the remaining sketches are shuffled.
    """
    entries = nodes.select(F.explode("sketches").alias("bucket"), "node")
    buckets = keep(_find_unresolved_buckets(entries, F.count("*") > 1))
    large_buckets = buckets.filter(F.col("size") >= MIN_HOT_ROWS).orderBy(
        F.desc("size"), "bucket"
    )
    if not (
        hot_buckets := dict(large_buckets.select("bucket", "group").take(HOT_SKETCHES))
    ):
        return _get_bucket_members(entries, buckets).distinct()
    is_hot = f"bucket IN ({', '.join(f'{bucket}L' for bucket in hot_buckets)})"
    group_map = f"map({', '.join(f'{bucket}L, {group}L' for bucket, group in hot_buckets.items())})"
    hot_groups = f"array_distinct(transform(filter(sketches, bucket -> {is_hot}), bucket -> {group_map}[bucket]))"
    cold_members = _get_bucket_members(
        entries.filter(f"NOT {is_hot}"), buckets.filter(f"NOT {is_hot}")
    )
    return (
        nodes.selectExpr(f"explode({hot_groups}) AS group", "node")
        .union(cold_members)
        .distinct()
    )


def _has_several_classes() -> Column:
    return F.min("class") != F.max("class")


def _assign_block(num_blocks: Column, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "group", "node"), num_blocks)


def _assign_random_tiles(members: DataFrame, keep: PersistFn) -> DataFrame:
    """Return ``group, node, tile, is_crowded``, with one tile if the group fits, else two random tiles per member."""
    block_counts = keep(
        members.groupBy("group")
        .agg(F.ceil(F.sum("load")).alias("blocks"))
        .filter("blocks > 2")
    )
    tiles = F.array_distinct(
        F.array(
            *(
                F.coalesce(_assign_block(F.col("blocks"), salt), F.lit(0))
                for salt in (0, 1)
            )
        )
    )
    joined = skew_safe_join(members, block_counts, ["group"])
    return joined.select(
        "group",
        "node",
        F.explode(tiles).alias("tile"),
        F.isnotnull("blocks").alias("is_crowded"),
    )


def _assign_exhaustive_tiles(members: DataFrame, keep: PersistFn) -> DataFrame:
    """Return ``group, node, class, tile`` such that any two group members from different clusters share a tile."""
    group_stats = keep(
        members.groupBy("group", "class")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max_by("class", "load").alias("largest"),
            F.greatest(F.ceil(F.sum("load") - F.max("load")), F.lit(1)).alias(
                "minor_blocks"
            ),
            F.ceil(F.max("load")).alias("major_blocks"),
        )
    )
    is_major = F.col("class") == F.col("largest")
    minor_blocks = F.col("minor_blocks")
    major_blocks = F.col("major_blocks")
    return (
        skew_safe_join(members, group_stats, ["group"], "inner")
        .withColumn(
            "own",
            F.when(is_major, minor_blocks + _assign_block(major_blocks)).otherwise(
                _assign_block(minor_blocks)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_major, minor_blocks).otherwise(
                        minor_blocks + major_blocks
                    )
                    - 1,
                )
            ),
        )
        .filter("own != other")
        .selectExpr(
            "group",
            "node",
            "class",
            "shiftleft(least(own, other), 32) + greatest(own, other) AS tile",
        )
    )


def _assign_tiles_to_tasks(places: DataFrame, keep: PersistFn) -> DataFrame:
    """Add a ``task`` column. Tiles are assigned round-robin, largest first, because hashing would cause skew."""
    places = keep(places)
    ranked_tiles = rank_rows(
        keep(places.groupBy("group", "tile").count()),
        [F.desc("count"), F.asc("group"), F.asc("tile")],
    )
    task = (
        (F.col("rank") % get_shuffle_partitions(places.sparkSession))
        .cast("int")
        .alias("task")
    )
    return places.join(ranked_tiles.select("group", "tile", task), ["group", "tile"])


def _merge_in_tiles(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``node, component`` for the clusters that are connected by near duplicates within a tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        texts = tile["text"].combine_chunks()
        sketches = (
            tile["sketches"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(tile.num_rows, -1)
        )
        edges = np.array(
            [
                *link_near_duplicates(
                    texts, sketches, tile["class"].to_numpy(), likeness
                )
            ],
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "other": edges[:, 1]})

    keys = ["task", "group", "tile"]
    num_tasks = get_shuffle_partitions(tiles.sparkSession)
    by_tile = (
        tiles.select(*keys, "class", "sketches", "text")
        .repartitionById(num_tasks, "task")
        .groupBy(*keys)
    )
    return connected_components(
        by_tile.applyInArrow(find_edges, "node long, other long")
    )


def _find_unresolved_members(
    oversized: DataFrame, components: DataFrame, keep: PersistFn
) -> DataFrame:
    """Return ``node, class`` for the members of oversized groups that still have several clusters."""
    members = oversized.join(components, "node", "left")
    members = keep(
        members.select("group", "node", F.coalesce("component", "node").alias("class"))
    )
    mixed_groups = (
        members.groupBy("group")
        .agg(_has_several_classes().alias("is_mixed"))
        .filter("is_mixed")
    )
    return (
        skew_safe_join(members, keep(mixed_groups), ["group"], "inner")
        .select("node", "class")
        .distinct()
    )


def _prefix_filter_buckets(
    texts: DataFrame, likeness: SimilarityConfig, keep: PersistFn
) -> DataFrame:
    """Return ``bucket, node, class`` such that near-duplicate texts are guaranteed to share a bucket.

    Uses prefix filtering (Chaudhuri et al., 2006). A text shares at least the fraction ``least_overlap`` of its
    k-mers with a candidate, so it can drop its most frequent k-mers, up to one fewer than that required overlap.
    Hot k-mers are dropped map-side, and only the rest are shuffled for ranking.
    """

    def explode_remaining_kmers(hot_kmers: pa.Array) -> DataFrame:
        def kernel(chunk: pa.Array) -> pa.StructArray:
            return drop_frequent_kmers(
                Kmers.of(chunk, likeness.words), hot_kmers, likeness
            )

        remaining = texts.select(
            "node",
            "class",
            apply_text_kernel(texts, kernel, "kmers array<long>, spare long").alias(
                "rest"
            ),
        )
        return (
            remaining.select("node", "class", "rest.*")
            .withColumn("kmer", F.explode("kmers"))
            .drop("kmers")
        )

    frequency_order = F.desc("count"), F.asc("kmer")
    shared_kmers = keep(
        explode_remaining_kmers(pa.array([], pa.int64()))
        .groupBy("kmer")
        .count()
        .filter("count > 1")
    )
    entries = explode_remaining_kmers(
        shared_kmers.orderBy(*frequency_order)
        .limit(HOT_KMERS)
        .toArrow()["kmer"]
        .combine_chunks()
    )
    with_counts = skew_safe_join(
        entries, shared_kmers, ["kmer"], "inner", counted=shared_kmers, weight="count"
    )
    ranked = with_counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("node").orderBy(*frequency_order)),
    )
    return keep(
        ranked.filter("rank > spare").selectExpr("kmer AS bucket", "node", "class")
    )


def _find_duplicate_components(
    docs: DataFrame,
    nodes: DataFrame,
    likeness: SimilarityConfig,
    block_texts: int,
    keep: PersistFn,
) -> DataFrame:
    """Return ``node, component`` for the distinct texts that have a near duplicate."""
    load = F.greatest(F.lit(1 / block_texts), F.col("kmers") / BLOCK_KMERS).alias(
        "load"
    )
    members = keep(_group_by_sketch(nodes, keep))
    candidates = keep(
        nodes.join(members, "node", "left_semi").select(
            "node", "blob", "sketches", load
        )
    )
    assignments = _assign_random_tiles(
        keep(members.join(candidates.select("node", "load"), "node")), keep
    )
    doc_texts = docs.select(blob_id(), sanitized_text().alias("text"))
    tiles = keep(
        join_one_row_per_key(
            doc_texts,
            keep(_assign_tiles_to_tasks(assignments, keep).join(candidates, "node")),
            "blob",
        )
    )
    components = _merge_in_tiles(tiles.withColumn("class", F.col("node")), likeness)
    if (oversized := tiles.filter("is_crowded")).isEmpty():
        return components

    unresolved = keep(_find_unresolved_members(oversized, components, keep))
    texts = keep(
        join_one_row_per_key(
            oversized.select("node", "load", "sketches", "text"), unresolved, "node"
        )
    )
    entries = _prefix_filter_buckets(texts, likeness, keep)
    members = _get_bucket_members(
        entries, keep(_find_unresolved_buckets(entries, _has_several_classes()))
    ).distinct()
    assignments = _assign_exhaustive_tiles(
        keep(members.join(texts.select("node", "class", "load"), "node")), keep
    )
    return compose_components(
        components,
        _merge_in_tiles(
            _assign_tiles_to_tasks(assignments, keep).join(texts.drop("class"), "node"),
            likeness,
        ),
    )


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, the text's ``blob`` id, ``class_id``, ``class_size`` and a ``kept`` flag for every row.

    Exactly one row per cluster is kept: the one with the smallest id, which becomes the ``class_id``. Null ids sort
    last, and ties are broken by the smaller blob. Repeated rows are treated like any other duplicates. Null, empty
    and wordless texts form one cluster; a text shorter than a k-mer only matches texts with the same words. Long
    texts are aligned in full. Other columns are ignored, and empty input gives an empty result. ``block_texts``
    limits memory per task and doesn't affect the result.
    """
    sketched = materialize(_compute_sketches(docs, likeness))
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnumbered"), "doc_id", "blob", "serial"
    )
    with scratch_tables() as keep:
        aggs = [F.first(name).alias(name) for name in ("kmers", "sketches")]
        nodes = sketched.groupBy("blob").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies"), *aggs
        )
        nodes = keep(nodes.withColumn("node", F.col("first.serial")))
        duplicates = keep(
            nodes.join(
                _find_duplicate_components(docs, nodes, likeness, block_texts, keep),
                "node",
                "left",
            )
            .filter("component IS NOT NULL OR copies > 1")
            .select(
                "blob",
                "first",
                "copies",
                F.coalesce("component", "node").alias("class"),
            )
        )
        clusters = keep(
            duplicates.groupBy("class").agg(
                F.min("first").alias("first"), F.sum("copies").alias("size")
            )
        )
        cluster_by_blob = materialize(
            skew_safe_join(
                duplicates.select("class", "blob"), clusters, ["class"]
            ).drop("class")
        )
    return skew_safe_join(
        sketched.select("blob", "doc_id", "serial"), cluster_by_blob, ["blob"]
    ).select(
        "doc_id",
        "blob",
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        (F.coalesce("first.serial", "serial") == F.col("serial")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps for each cluster, with all its columns unchanged.

    Among rows with the same id and text, an arbitrary one is kept. Most rows without a duplicate skip the shuffle.
    """

    def join_key(blob: Column) -> Column:
        return F.concat(blob, F.concat_ws("", "doc_id").cast("binary")).alias("key")

    duplicates = materialize(
        clusters.filter("class_size > 1").select(join_key(F.col("blob")), "kept")
    )
    possible_duplicates, singletons = split_by_bloom_filter(
        docs.select(join_key(blob_id()), pack_row()), duplicates, "key"
    )
    kept_flags = duplicates.groupBy("key").agg(F.max("kept").alias("kept"))
    deduplicated = (
        possible_duplicates.dropDuplicates(["key"])
        .join(kept_flags, "key", "left")
        .filter("kept IS NOT FALSE")
    )
    return singletons.select("row.*").union(deduplicated.select("row.*"))
