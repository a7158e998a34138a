"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index and ``dimension_scan``.

Vectors are ``vec_id, embedding`` rows. A row is ignored, both for indexing and as a query, if its id or vector is
null, or if the vector is zero or has a null or non-finite component. Inner products require equal dimensions, so
each dimensionality is searched separately. Rows with duplicate ids are all indexed, and none is returned for a
query with that id. Other columns are ignored, and the result is empty if there are no vectors or no queries.

The vectors are shuffled once, into one folder per index segment. A search shuffles only the queries: the task that
receives a segment's queries reads that segment from its folder, and segments that no query probes are never read.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placegauge.llm.dimension_scan import (
    SphereTransform,
    VectorBlock,
    merge_top_k,
    scan_blocks,
    squared_distances,
    squared_norms,
)
from placegauge.llm.task_files import (
    MANIFEST,
    create_output_folder,
    qualify_path,
    read_parquet,
    temporary_path,
)
from placegauge.llm.texts import map_batches, lengths_to_offsets
from placegauge.operators.panel import union_by_name
from placegauge.session import get_shuffle_partitions
from placegauge.storage import files
from placegauge.storage.scratch import materialize, materialized
from placegauge.storage.tables import write_parquet

log = logging.getLogger(__name__)

# Regardless of its size, an inverted list is scanned one block at a time, for up to QUERY_ROWS queries at once.
BLOCK_ROWS = 2048
QUERY_ROWS = 512

# A task holds one segment of consecutive blocks, and each query is sent once per segment. Segments grow up to
# these limits once there are enough of them to parallelize the work.
SEGMENT_BLOCKS = 32
SEGMENT_VALUES = 1 << 22
MIN_SEGMENTS = 24

# Each search wave multiplies the total lists probed by this factor, and prunes with the earlier waves' thresholds.
WAVE_GROWTH = 8

_BATCH_VALUES = 1 << 21
_BLOCKS_SCHEMA = "list long, block long, ids array<long>, originals {vector}, columns array<binary>, max_norm double, segment int"
_HITS_SCHEMA = "query long, query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IvfIndex:
    """An IVF index, stored as one ``list, block, ids, originals, columns, max_norm, segment`` row per block.

    Blocks are numbered consecutively across lists and stored in ``<folder>/blocks/segment=<n>``. The manifest holds
    the remaining metadata.
    """

    space: SphereTransform
    centroids: np.ndarray
    blocks_per_list: np.ndarray
    blocks_per_segment: int
    blocks: DataFrame
    folder: str

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> IvfIndex:
        """Load an index written by ``build_index``. Raise ``FileNotFoundError`` if it is missing or incomplete."""
        if not files.exists(spark, f"{folder}/{MANIFEST}"):
            raise FileNotFoundError(f"{folder} holds no complete index")
        manifest = files.read_json(spark, f"{folder}/{MANIFEST}")
        folder = qualify_path(spark, folder)
        return cls(
            SphereTransform(np.array(manifest["rotation"]), manifest["max_norm"]),
            np.array(manifest["centroids"], np.float32),
            np.array(manifest["blocks_per_list"], np.int64),
            manifest["blocks_per_segment"],
            spark.read.schema(manifest["layout"]).parquet(f"{folder}/blocks"),
            folder,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    norm = F.sqrt(
        F.aggregate(
            "embedding",
            F.lit(0.0),
            lambda acc, x: acc + x.cast("double") * x.cast("double"),
        )
    )
    with_norm = vectors.select(
        F.col("vec_id").cast("long"), "embedding", norm.alias("norm")
    )
    return with_norm.filter(
        F.col("vec_id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )


def _filter_by_dimension(vectors: DataFrame, dimensions: int) -> DataFrame:
    return (
        _filter_valid_vectors(vectors)
        .filter(F.size("embedding") == dimensions)
        .drop("norm")
    )


def _to_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, dimensions)


def _sample_vectors(
    vectors: DataFrame, num_rows: int, sample_size: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most ``sample_size`` of the ``num_rows`` rows by hash, and return their ids and vectors."""
    row_hash = F.xxhash64("vec_id", "embedding")
    sample = (
        vectors.filter(row_hash / 2.0**64 + 0.5 <= 2 * sample_size / max(num_rows, 1))
        .orderBy(row_hash)
        .limit(sample_size)
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), _to_matrix(
        sample["embedding"].combine_chunks(), dimensions
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, 1 + len(points) * len(centroids) // _BATCH_VALUES)
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_centroids(
    points: np.ndarray, num_centroids: int, iterations: int = 10
) -> np.ndarray:
    """Run k-means (Lloyd's algorithm), initialized with the first points of a random sample."""
    centroids = (
        points[:num_centroids].copy()
        if len(points)
        else np.zeros((1, points.shape[1]), np.float32)
    )
    for _ in range(iterations):
        nearest = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _probe_order(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return all list ids for each query, sorted by descending mean inner product with the list's vectors."""
    return np.argsort(-points.astype(np.float64) @ centroids.T, axis=1, kind="stable")


def _lookup_by_list(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})[list]")


def _partition_by_segment(
    df: DataFrame, blocks_per_list: np.ndarray, blocks_per_segment: int
) -> DataFrame:
    """Assign segments to partitions round-robin, since the work scales with segment count rather than row bytes."""
    num_segments = max(math.ceil(blocks_per_list.sum() / blocks_per_segment), 1)
    return df.repartitionById(
        min(num_segments, get_shuffle_partitions(df.sparkSession)), "segment"
    )


def build_index(
    vectors: DataFrame,
    sample_bytes: int = 32 << 20,
    seed: int = 0,
    folder: str | None = None,
) -> IvfIndex:
    """Build an IVF index over vectors of equal dimension, assigning each to the list of its nearest centroid.

    There are about √n lists, split into blocks of at most twice the mean list size. Centroids are fitted on 64
    vectors per list, capped by ``sample_bytes`` at four bytes per component. Each list needs at least 16 sample
    vectors, so ``sample_bytes`` limits both the data collected to the driver and the number of lists.

    An index written to a new ``folder`` can be loaded by later applications. Without a folder, it lasts until the
    current application ends.
    """
    spark = vectors.sparkSession
    dimension_stats = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding"))
        .agg(F.count("*"), F.max("norm"))
        .take(2)
    )
    if len(dimension_stats) > 1:
        raise ValueError("an index holds vectors of one length")
    folder = create_output_folder(spark, folder or temporary_path(spark))
    dimensions, num_rows, max_norm = (
        dimension_stats[0] if dimension_stats else (1, 0, 1.0)
    )
    vectors = _filter_by_dimension(vectors, dimensions)
    space = SphereTransform.random(dimensions, max_norm, seed)
    if (sample_rows := max(sample_bytes // (4 * dimensions), 1)) < 16 * math.isqrt(
        num_rows
    ):
        log.warning(
            "a sample of %d bytes allows only %d lists",
            sample_bytes,
            max(sample_rows // 16, 1),
        )
    sample = space.place_stored(
        _sample_vectors(
            vectors, num_rows, min(sample_rows, 64 * math.isqrt(num_rows)), dimensions
        )[1]
    )
    centroids = _fit_centroids(
        sample, max(min(math.isqrt(num_rows), len(sample) // 16), 1)
    )

    @F.arrow_udf("long")
    def nearest_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(
                space.place_stored(_to_matrix(embeddings, dimensions)), centroids
            )
        )

    def pack_block(members: pa.Table) -> pa.Table:
        originals = _to_matrix(members["embedding"].combine_chunks(), dimensions)
        block_max_norm = math.sqrt(squared_norms(originals.astype(np.float64)).max())
        columns = [
            part.tobytes()
            for part in np.hsplit(
                space.place_stored(originals, block_max_norm), space.cuts
            )
        ]
        array_fields = {
            "ids": members["vec_id"].to_numpy(),
            "originals": originals.ravel(),
            "columns": columns,
        }
        scalar_fields = {
            name: members[name][:1] for name in ("list", "block", "segment")
        } | {"max_norm": [block_max_norm]}
        return pa.table(
            scalar_fields | {name: [values] for name, values in array_fields.items()}
        )

    with_list = vectors.withColumns(
        {"list": nearest_list("embedding"), "serial": F.monotonically_increasing_id()}
    )
    with materialized(with_list) as assigned:
        block_rows = min(BLOCK_ROWS, 2 * num_rows / len(centroids))
        blocks_per_list = np.zeros(len(centroids), np.int64)
        for list_id, size in assigned.groupBy("list").count().collect():
            blocks_per_list[list_id] = math.ceil(size / block_rows)
        max_blocks = SEGMENT_VALUES // (BLOCK_ROWS * dimensions)
        blocks_per_segment = max(
            min(SEGMENT_BLOCKS, max_blocks, int(blocks_per_list.sum()) // MIN_SEGMENTS),
            1,
        )
        block_id = _lookup_by_list(lengths_to_offsets(blocks_per_list)) + F.pmod(
            F.xxhash64("serial"), _lookup_by_list(blocks_per_list)
        )
        with_segment = assigned.withColumn("block", block_id).withColumn(
            "segment", F.expr(f"int(block div {blocks_per_segment})")
        )
        schema = _BLOCKS_SCHEMA.format(vector=dict(vectors.dtypes)["embedding"])
        by_block = _partition_by_segment(
            with_segment.drop("serial"), blocks_per_list, blocks_per_segment
        ).groupBy("segment", "list", "block")
        write_parquet(
            by_block.applyInArrow(pack_block, schema), f"{folder}/blocks", ["segment"]
        )
    manifest = {
        "layout": schema,
        "blocks_per_segment": blocks_per_segment,
        "blocks_per_list": blocks_per_list.tolist(),
        "max_norm": space.max_norm,
        "rotation": space.rotation.tolist(),
        "centroids": centroids.tolist(),
    }
    files.write_json(spark, f"{folder}/{MANIFEST}", manifest)
    return IvfIndex.load(spark, folder)


def _unpack_block(batch: pa.RecordBatch, row: int) -> VectorBlock:
    ids = batch["ids"][row].values.to_numpy()
    columns = [
        np.frombuffer(part.as_buffer(), np.float32).reshape(len(ids), -1)
        for part in batch["columns"][row]
    ]
    originals = batch["originals"][row].values.to_numpy().reshape(len(ids), -1)
    return VectorBlock(ids, originals, columns, batch["max_norm"][row].as_py())


def _read_segment(folder: str, segment: int) -> dict[int, VectorBlock]:
    """Read a segment's blocks, keyed by block id."""
    return {
        block_id: _unpack_block(batch, row)
        for batch in read_parquet(f"{folder}/blocks/segment={segment}").to_batches()
        for row, block_id in enumerate(batch["block"].to_pylist())
    }


def _build_probe_requests(
    index: IvfIndex, queries: DataFrame, probe_range: slice
) -> DataFrame:
    """Return ``segment, queries, masks``: query batches per segment, with a bitmask of the blocks each query probes."""
    space = index.space
    centroids = index.centroids
    blocks_per_segment = index.blocks_per_segment
    blocks_per_list = index.blocks_per_list

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_to_list = np.repeat(np.arange(len(centroids)), blocks_per_list)
        for batch in (
            full_batch[start : start + QUERY_ROWS]
            for full_batch in batches
            for start in range(0, len(full_batch), QUERY_ROWS)
        ):
            points, _ = space.place_queries(
                _to_matrix(batch["embedding"], space.dimensions)
            )
            is_probed, rows = (
                np.zeros((len(centroids), len(batch)), bool),
                batch.to_struct_array(),
            )
            np.put_along_axis(
                is_probed,
                _probe_order(points, centroids)[:, probe_range].T,
                True,
                axis=0,
            )
            for segment in np.unique(
                np.flatnonzero(is_probed.any(axis=1)[block_to_list])
                // blocks_per_segment
            ).tolist():
                list_ids = block_to_list[
                    segment * blocks_per_segment : (segment + 1) * blocks_per_segment
                ]
                masks = (1 << np.arange(len(list_ids))) @ is_probed[list_ids]
                query_idx = np.flatnonzero(masks)
                columns = (
                    pa.ListArray.from_arrays(
                        [0, len(query_idx)], values.take(query_idx)
                    )
                    for values in (rows, masks)
                )
                yield pa.record_batch(
                    [np.int32([segment]), *columns], ["segment", "queries", "masks"]
                )

    schema = f"segment int, queries array<{queries.schema.simpleString()}>, masks array<long>"
    return queries.mapInArrow(route_queries, schema)


def _scan_lists(
    index: IvfIndex, queries: DataFrame, probe_range: slice, k: int, significance: float
) -> DataFrame:
    """Scan each query's lists in ``probe_range`` for up to ``k`` hits per segment that score at least its ``floor``."""
    space = index.space
    critical_shares = index.space.critical_shares(significance)
    blocks_per_segment = index.blocks_per_segment
    folder = index.folder

    def search_segment(
        query_batch: pa.StructArray, masks: np.ndarray, blocks: dict[int, VectorBlock]
    ) -> pa.RecordBatch:
        ids = query_batch.field("vec_id").to_numpy()
        originals = _to_matrix(query_batch.field("embedding"), space.dimensions)
        points, norms = space.place_queries(originals)
        query_block = VectorBlock(ids, originals, np.hsplit(points, space.cuts))
        thresholds = query_batch.field("floor").to_numpy()
        block_probes = (
            (block, np.flatnonzero(masks >> (block_id % blocks_per_segment) & 1))
            for block_id, block in blocks.items()
        )
        query_idx, hit_ids, scores = scan_blocks(
            query_block, block_probes, thresholds, norms, critical_shares, k
        )
        query_keys = query_batch.field("query").take(query_idx)
        return pa.record_batch(
            {
                "query": query_keys,
                "query_id": ids[query_idx],
                "vec_id": hit_ids,
                "score": scores,
            }
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_segment, blocks = None, {}
        for batch in batches:
            for row, segment in enumerate(batch["segment"].to_pylist()):
                if segment != current_segment:
                    current_segment = segment
                    blocks = _read_segment(folder, segment)
                yield search_segment(
                    batch["queries"][row].values,
                    batch["masks"][row].values.to_numpy(),
                    blocks,
                )

    # Each task keeps one segment in memory at a time and streams that segment's query batches.
    requests = _partition_by_segment(
        _build_probe_requests(index, queries, probe_range),
        index.blocks_per_list,
        blocks_per_segment,
    )
    return map_batches(
        requests.sortWithinPartitions("segment"), scan_partition, _HITS_SCHEMA
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def estimate_probes_for_recall(
    index: IvfIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_queries: int = 500,
) -> int:
    """Estimate how many of its nearest lists a query must probe to reach the target ``recall``.

    The ground truth is computed by brute force, for at most ``sample_queries`` queries against all indexed vectors.
    """
    queries = _filter_by_dimension(queries, index.space.dimensions)
    ids, vectors = _sample_vectors(
        queries, queries.count(), sample_queries, index.space.dimensions
    )

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = [
            np.zeros(0, dtype) for dtype in (np.int64, np.int64, np.float64, np.int64)
        ]
        for batch in batches:
            for row, list_id in enumerate(batch["list"].to_pylist()):
                block = _unpack_block(batch, row)
                scores = np.where(
                    ids[:, None] != block.ids,
                    vectors.astype(np.float64) @ block.originals.T,
                    -np.inf,
                )
                thresholds = np.sort(scores, axis=1)[:, [-min(k, len(block.ids))]]
                query_idx, hit_idx = np.nonzero(
                    (scores >= thresholds) & (scores > -np.inf)
                )
                hits = (
                    query_idx,
                    block.ids[hit_idx],
                    scores[query_idx, hit_idx],
                    np.full(len(query_idx), list_id),
                )
                top_k = merge_top_k(top_k, hits, k)
        yield pa.record_batch(top_k, ["query", "vec_id", "score", "list"])

    ground_truth = _top_k_hits(
        map_batches(
            index.blocks,
            brute_force,
            "query long, vec_id long, score double, list long",
        ),
        k,
    )
    ground_truth = ground_truth.select("query", "list").toArrow()
    if not ground_truth.num_rows:
        return len(index.centroids)
    list_ranks = np.argsort(
        _probe_order(index.space.place_queries(vectors)[0], index.centroids), axis=1
    )
    required_probes = (
        1
        + list_ranks[ground_truth["query"].to_numpy(), ground_truth["list"].to_numpy()]
    )
    num_probes = int(np.quantile(required_probes, recall, method="higher"))
    log.info(
        "%d of %d lists give a recall of %.3f",
        num_probes,
        len(index.centroids),
        np.mean(required_probes <= num_probes),
    )
    return num_probes


def search(
    index: IvfIndex,
    queries: DataFrame,
    k: int,
    num_probes: int,
    significance: float = 1e-3,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` vectors in each query's ``num_probes`` nearest lists.

    ``score`` is the exact inner product, and ties are broken by the smaller id. ``significance`` bounds the
    probability that a pruning test discards a true neighbour. A query with too few hits probes additional lists, so
    it gets fewer than ``k`` rows only if there are no more candidates. Every query row that matches the index's
    dimension is searched, including duplicates.
    """
    queries = _filter_by_dimension(queries, index.space.dimensions).withColumn(
        "query", F.monotonically_increasing_id()
    )
    queries, num_lists = materialize(queries), len(index.centroids)
    probe_schedule = [max(num_probes, 1)]
    while probe_schedule[0] > WAVE_GROWTH // 2:
        probe_schedule.insert(0, math.ceil(probe_schedule[0] / WAVE_GROWTH))

    def with_thresholds(top_k: DataFrame) -> DataFrame:
        thresholds = top_k.filter(F.col("rank") == k).select(
            "query", F.col("score").alias("floor")
        )
        return queries.join(thresholds, "query", "left").fillna({"floor": -math.inf})

    def update_top_k(
        top_k: DataFrame, active_queries: DataFrame, probe_range: slice
    ) -> DataFrame:
        hits = _scan_lists(index, active_queries, probe_range, k, significance)
        return materialize(_top_k_hits(hits.unionByName(top_k.drop("rank")), k))

    top_k, num_probed = (
        queries.sparkSession.createDataFrame([], f"{_HITS_SCHEMA}, rank int").limit(0),
        0,
    )
    for probe_limit in probe_schedule:
        top_k, num_probed = (
            update_top_k(top_k, with_thresholds(top_k), slice(num_probed, probe_limit)),
            probe_limit,
        )
    while (
        num_probed < num_lists
        and not (
            incomplete := with_thresholds(top_k).filter(F.col("floor") == -math.inf)
        ).isEmpty()
    ):
        top_k, num_probed = (
            update_top_k(
                top_k, incomplete, slice(num_probed, num_probed * WAVE_GROWTH)
            ),
            num_probed * WAVE_GROWTH,
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Build an index for each query dimensionality, and ``search`` it with enough probes to reach ``recall``."""
    # Safe to collect: the number of distinct dimensionalities is bounded by the length of the longest vector.
    query_dimensions = [
        dimensions
        for (dimensions,) in _filter_valid_vectors(queries)
        .select(F.size("embedding"))
        .distinct()
        .collect()
    ]
    results = []
    for dimensions in sorted(query_dimensions) or [1]:
        vector_subset, query_subset = (
            df.filter(F.size("embedding") == dimensions) for df in (vectors, queries)
        )
        index = build_index(vector_subset)
        results.append(
            search(
                index,
                query_subset,
                k,
                estimate_probes_for_recall(index, query_subset, k, recall),
            )
        )
    return union_by_name(results)
