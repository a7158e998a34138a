"""Exact substring deduplication (Lee et al., 2022) using prefix-partitioned suffix trees.

The full suffix tree of the corpus is never built. Variable-length prefixes partition it into subtrees that fit in a
task's memory (Mansour et al., 2011), and nodes at least one window deep correspond to repeats.

1. Deduplicate identical texts. A text with multiple copies is treated as a single full-length repeat.
2. Prune suffixes whose window has a unique anchor (minimizer), since they cannot be part of a repeat.
3. Extend each hot prefix until few enough suffixes share it, then hash-partition the prefixes into groups.
4. Build each group's subtrees in one task and emit the start and end of every maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegauge.llm.blobs import (
    PersistFn,
    blob_id,
    build_bloom_filter,
    join_one_row_per_key,
    scratch_tables,
    sparse_lookup,
    pack_row,
    unpack_row_with_results,
)
from placegauge.llm.suffix_trees import (
    EDGE,
    Subtrees,
    WordHashes,
    compute_anchor_runs,
    label,
    prefix_depths,
    find_repeat_boundaries,
    suffixes,
)
from placegauge.llm.texts import (
    binary_array,
    byte_view,
    split_batches,
    map_batches,
    lengths_to_offsets,
    apply_text_kernel,
    sanitized_text,
)
from placegauge.operators.lookups import skew_safe_join
from placegauge.session import get_shuffle_partitions
from placegauge.storage.scratch import materialize

WINDOW = 35

# Mean number of suffixes per group (about 50 MB to build). A single prefix holds at most an eighth of that.
GROUP_SUFFIXES = 1 << 18
MIN_GROUP_SUFFIXES = 1 << 12
PREFIXES_PER_GROUP = 8
_SAMPLES_PER_PREFIX = 64

_RUNS_TYPE = "array<struct<anchor: long, start: int, count: int>>"
_BOUNDARIES_SCHEMA = "text_no long, word int, is_end boolean"

# A suffix row is about ten times the size of a word, so texts are expanded into suffixes in small chunks.
_CHUNK_BYTES = 1 << 19


def _deduplicate_texts(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct text, with columns ``blob, copies, n_words, runs, text_no``."""

    def summarize_texts(texts: pa.Array) -> pa.StructArray:
        words = WordHashes.of(texts)
        return pa.StructArray.from_arrays(
            [np.diff(words.offsets), compute_anchor_runs(words, window)],
            ["n_words", "runs"],
        )

    summaries = docs.select(
        blob_id(),
        apply_text_kernel(
            docs, summarize_texts, f"n_words long, runs {_RUNS_TYPE}"
        ).alias("outline"),
    )
    texts = summaries.groupBy("blob").agg(
        F.count("*").alias("copies"), F.first("outline").alias("outline")
    )
    return texts.select(
        "blob", "copies", "outline.*", F.monotonically_increasing_id().alias("text_no")
    )


def _find_candidate_suffixes(
    docs: DataFrame, texts: DataFrame, window: int, keep: PersistFn
) -> DataFrame:
    """Return ``text_no, start, before`` and the prefix fingerprints of suffixes whose anchor occurs more than once."""
    runs = texts.select("text_no", F.inline("runs"))
    shared_anchors = keep(
        runs.groupBy("anchor").agg(F.count("*").alias("runs")).filter("runs > 1")
    )
    candidate_runs = skew_safe_join(
        runs,
        shared_anchors.select("anchor"),
        ["anchor"],
        "inner",
        counted=shared_anchors,
        weight="runs",
    )
    runs_per_text = candidate_runs.groupBy("text_no").agg(
        F.collect_list(F.struct("start", "count")).alias("runs")
    )
    candidates = keep(runs_per_text.join(texts.select("text_no", "blob"), "text_no"))

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            text_idx, columns = suffixes(
                WordHashes.of(batch["text"]), batch["runs"], window
            )
            yield pa.record_batch(
                {"text_no": batch["text_no"].take(text_idx), **columns}
            )

    fingerprint_schema = ", ".join(
        f"{label(depth)} long" for depth in (*prefix_depths(window), window + 1)
    )
    candidate_texts = join_one_row_per_key(
        docs.select(blob_id(), sanitized_text().alias("text")), candidates, "blob"
    )
    return map_batches(
        candidate_texts,
        extract_suffixes,
        f"text_no long, start int, before long, {fingerprint_schema}",
    )


def partition_by_prefix(
    leaves: DataFrame, window: int, limit: int, keep: PersistFn
) -> DataFrame:
    """Add a ``prefix`` column: the fingerprint of each suffix's shortest non-hot prefix, or null if all are hot.

    The choice of prefixes does not affect which repeats are found. Hot prefixes are therefore estimated from a sample,
    with a margin that leaves the others at most ``limit`` suffixes, and looked up through a Bloom filter.
    """
    prefix_cols = list(map(label, prefix_depths(window)))
    stride = max(limit // _SAMPLES_PER_PREFIX, 1)
    sample = leaves.filter(F.xxhash64("text_no", "start") % stride == 0)
    counts = (
        sample.select(F.explode(F.array(*prefix_cols)).alias("prefix"))
        .groupBy("prefix")
        .count()
    )
    flag_hot_prefixes = build_bloom_filter(
        keep(counts.filter(2 * stride * F.col("count") > limit)), "prefix"
    )
    with_prefix = leaves.withColumn("prefix", F.lit(None).cast("long"))
    for name in prefix_cols:
        with_prefix = flag_hot_prefixes(with_prefix, name).withColumn(
            "prefix", F.expr(f"coalesce(prefix, if(_maybe, NULL, {name}))")
        )
    return with_prefix.drop("_maybe")


def _borders_in_subtrees(placed: DataFrame, window: int, groups: int) -> DataFrame:
    depths = (*prefix_depths(window), window + 1)

    def find_group_boundaries(group: pa.Table) -> pa.Table:
        trees = Subtrees.of({depth: group[label(depth)].to_numpy() for depth in depths})
        start_rows, end_rows = find_repeat_boundaries(
            trees, group["before"].to_numpy(), window
        )
        boundaries = group.select(["text_no", "start"]).take(
            np.concatenate([start_rows, end_rows])
        )
        is_end = np.arange(boundaries.num_rows) >= len(start_rows)
        word_idx = (boundaries["start"].to_numpy() + window * is_end).astype(np.int32)
        return pa.table(
            {"text_no": boundaries["text_no"], "word": word_idx, "is_end": is_end}
        )

    with_group = placed.withColumn(
        "group", F.pmod("prefix", F.lit(groups)).cast("int")
    ).drop("prefix")
    num_partitions = get_shuffle_partitions(placed.sparkSession)
    return (
        with_group.repartitionById(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(find_group_boundaries, _BOUNDARIES_SCHEMA)
    )


def _find_hot_node_boundaries(
    leaves: DataFrame, window: int, keep: PersistFn
) -> DataFrame:
    """Find repeat boundaries for materialized leaves whose full window is a hot prefix.

    Equivalent to ``find_repeat_boundaries``, but counts the branches instead of sorting them.
    """
    candidates = leaves.selectExpr(
        "text_no",
        f"{label(window)} AS node",
        f"stack(2, false, start, before, true, start + {window}, {label(window + 1)}) AS (is_end, word, branch)",
    )
    join_keys = ["node", "is_end", "branch"]
    branch_counts = keep(candidates.groupBy(*join_keys).count())
    shared_branches = keep(
        branch_counts.filter((F.col("count") > 1) & (F.col("branch") != EDGE))
    )
    repeated_nodes = keep(
        branch_counts.filter("is_end")
        .groupBy("node")
        .agg(F.sum("count").alias("leaves"))
        .filter("leaves > 1")
    )
    unmatched = skew_safe_join(
        candidates, shared_branches, join_keys, counted=branch_counts, weight="count"
    ).filter("count IS NULL")
    return skew_safe_join(
        unmatched,
        repeated_nodes,
        ["node"],
        "inner",
        counted=repeated_nodes,
        weight="leaves",
    ).select("text_no", "word", "is_end")


def find_repeats(
    docs: DataFrame, window: int = WINDOW, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Return ``blob, copies, repeats`` for each distinct text with a duplicated span of at least ``window`` words.

    ``repeats`` holds sorted ``start, end`` word offsets (zero-based, end exclusive). Each span is one maximal repeat,
    or several that overlap by at least a window; adjacent spans may overlap by less. ``group_suffixes`` bounds task
    memory and does not affect the result. Words are compared by 64-bit fingerprints, so two different windows
    collide only if their fingerprints match at all ``prefix_depths``.
    """
    if window < 1 or group_suffixes < PREFIXES_PER_GROUP:
        raise ValueError(
            f"a window needs a word, and a group room for {PREFIXES_PER_GROUP} suffixes"
        )
    with scratch_tables() as persist:
        texts = persist(_deduplicate_texts(docs, window))
        leaves = persist(_find_candidate_suffixes(docs, texts, window, persist))
        num_suffixes = leaves.count()
        group_size = min(
            max(
                num_suffixes // get_shuffle_partitions(docs.sparkSession),
                MIN_GROUP_SUFFIXES,
            ),
            group_suffixes,
        )
        with_prefix = partition_by_prefix(
            leaves, window, group_size // PREFIXES_PER_GROUP, persist
        )
        boundaries = _borders_in_subtrees(
            with_prefix.filter("prefix IS NOT NULL"),
            window,
            max(round(num_suffixes / group_size), 1),
        )
        if not (hot_leaves := persist(with_prefix.filter("prefix IS NULL"))).isEmpty():
            boundaries = boundaries.union(
                _find_hot_node_boundaries(hot_leaves, window, persist)
            )

        # Repeats within a text never nest, so the n-th start pairs with the n-th end.
        starts, ends = (
            f"sort_array(collect_list(word) FILTER (WHERE {condition}))"
            for condition in ("NOT is_end", "is_end")
        )
        spans_expr = f"zip_with({starts}, {ends}, (a, b) -> named_struct('start', a, 'end', b)) AS repeats"
        repeats_per_text = boundaries.groupBy("text_no").agg(F.expr(spans_expr))
        full_span_expr = "array(named_struct('start', 0, 'end', int(n_words)))"
        repeats_expr = f"if(copies > 1 AND n_words >= {window}, {full_span_expr}, repeats) AS repeats"
        joined = texts.drop("runs").join(repeats_per_text, "text_no", "left")
        return materialize(
            joined.selectExpr("blob", "copies", repeats_expr).filter(
                "repeats IS NOT NULL"
            )
        )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove each repeated span and its trailing whitespace, returning ``text, n_words, n_removed``."""
    data, offsets = byte_view(texts)
    is_space = (data == 32) | (data - 9 < 5)
    can_start_word = np.append(True, is_space)
    can_start_word[offsets] = True
    word_starts = np.flatnonzero(can_start_word[:-1] & ~is_space)
    first_word_idx = np.searchsorted(word_starts, offsets)

    text_idx = repeats.value_parent_indices().to_numpy()
    starts, ends = (
        first_word_idx[text_idx] + field.to_numpy()
        for field in repeats.flatten().flatten()
    )
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    byte_ranges = np.stack(
        [
            word_starts[starts],
            np.minimum(np.append(word_starts, len(data))[ends], offsets[text_idx + 1]),
        ],
        1,
    )
    segment_lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(data))
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts)).astype(np.int64)

    cleaned = binary_array(
        retained_bytes,
        offsets
        - lengths_to_offsets(sum_per_text(byte_ranges[:, 1] - byte_ranges[:, 0])),
    ).view(pa.string())
    counts = np.diff(first_word_idx), sum_per_text(ends - starts)
    return pa.StructArray.from_arrays(
        [cleaned, *counts], ["text", "n_words", "n_removed"]
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove repeated spans from ``text`` and add ``repeats``, ``n_words`` (before removal) and ``n_removed``.

    A word is removed if any window covering it also occurs elsewhere in the input, including in the same text. All
    occurrences are removed, even the first. The remaining text keeps its spelling and whitespace, and null becomes
    an empty string. Texts shorter than a window are unchanged, and long texts are not truncated. Ids are ignored, so
    duplicate rows count as copies. All rows and columns are preserved, except that output columns overwrite input
    columns of the same name. Empty input produces empty output.
    """
    repeats_df = find_repeats(docs, window, group_suffixes)
    with_repeats = sparse_lookup(
        docs.select(blob_id(), pack_row()),
        repeats_df,
        counted=repeats_df,
        weight="copies",
    )
    with_repeats = with_repeats.select(
        "row", "row.text", F.coalesce("repeats", F.array()).alias("repeats")
    )
    result_col = F.arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )(sanitized_text(), "repeats")
    cleaned = with_repeats.select("row", "repeats", result_col.alias("cut")).select(
        "row", "repeats", "cut.*"
    )
    return unpack_row_with_results(cleaned, "text", "n_words", "n_removed", "repeats")
