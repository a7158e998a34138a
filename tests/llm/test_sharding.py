"""Test that shards are balanced, contiguous, stratified by source, and preserve every row."""

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from placegauge.llm import queries
from placegauge.llm.sharding import interleave, write_shards
from tests.helpers import (
    force_large_table_plans,
    collect_sorted_rows,
    read_sample_table,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_nulls_last


def assert_balanced_and_contiguous(sharded_df, num_shards):
    positions = collect_sorted_rows(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert np.ptp([shard_sizes[shard] for shard in range(num_shards)]) <= 1


def make_skewed_docs(spark):
    source_expr = "CASE WHEN id < 1200 THEN 'hot' WHEN id < 1700 THEN 'warm' WHEN id < 1750 THEN 'rare' END"
    return spark.range(2003).selectExpr(
        "id AS doc_id", "string(id) AS text", f"{source_expr} AS source"
    )


def test_interleave_preserves_source_proportions_in_every_prefix(spark):
    with force_large_table_plans(spark):
        sharded_df = interleave(make_skewed_docs(spark), 7)
        assert_balanced_and_contiguous(sharded_df, 7)
        sources = np.array(
            [
                source or ""
                for _, _, source in collect_sorted_rows(
                    sharded_df, "shard", "slot", "source"
                )
            ]
        )
    for source, row_count in Counter(sources).items():
        assert (
            np.abs(
                np.cumsum(sources == source) - np.arange(1, 2004) * row_count / 2003
            ).max()
            < 2
        )


def test_interleave_matches_fractional_rank_sort_and_separates_duplicates(spark):
    docs_df = make_skewed_docs(spark).union(
        make_skewed_docs(spark).filter("doc_id % 100 = 0")
    )
    hash_expr = "xxhash64(3, source, doc_id, text)"
    duplicate_window = "OVER (PARTITION BY doc_id ORDER BY text)"
    salted_hash_expr = f"if(count(*) {duplicate_window} > 1, xxhash64({hash_expr}, bigint(row_number() {duplicate_window})), {hash_expr})"
    hashed_rows = collect_sorted_rows(
        docs_df.selectExpr(salted_hash_expr, "source", "xxhash64(3, source)", "doc_id")
    )
    source_sizes = Counter(row[1] for row in hashed_rows)
    ranks = Counter()
    fractional_ranks = []
    for _, source, source_hash, doc_id in hashed_rows:
        fractional_ranks.append(
            ((ranks[source] + source_hash / 2**64 + 0.5) / source_sizes[source], doc_id)
        )
        ranks[source] += 1
    expected = [
        (rank * 7 // len(hashed_rows), doc_id)
        for rank, (_, doc_id) in enumerate(sorted(fractional_ranks))
    ]
    assert [
        row[::2]
        for row in collect_sorted_rows(
            interleave(docs_df, 7, seed=3), "shard", "slot", "doc_id"
        )
    ] == expected
    assert len(set(expected)) > 2003 + 10


def test_order_depends_on_seed_but_not_partitioning(spark):
    def collect_ordered_ids(docs_df, seed):
        return [
            row[2]
            for row in collect_sorted_rows(
                interleave(docs_df, 4, seed), "shard", "slot", "doc_id"
            )
        ]

    baseline = collect_ordered_ids(make_skewed_docs(spark), 1)
    assert (
        baseline
        == collect_ordered_ids(make_skewed_docs(spark).repartition(5), 1)
        != collect_ordered_ids(make_skewed_docs(spark), 2)
    )
    hot_source_ids = [doc_id for doc_id in baseline if doc_id < 1200]
    assert abs(np.corrcoef(hot_source_ids, range(1200))[0, 1]) < 0.1


def test_single_row_sources_are_distributed_across_all_shards(spark):
    docs_df = make_skewed_docs(spark).withColumn(
        "source", F.expr("if(doc_id < 1200, 'hot', text)")
    )
    counts_by_shard = Counter(
        collect_sorted_rows(interleave(docs_df, 4).filter("source != 'hot'"), "shard")
    )
    assert len(counts_by_shard) == 4 and min(counts_by_shard.values()) > 160


def test_heavily_duplicated_rows_do_not_skew_tasks_or_shards(spark):
    docs_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'same' AS text", "'web' AS source"
    )
    with force_large_table_plans(spark):
        sharded_df = interleave(docs_df, 4).withColumn("task", F.spark_partition_id())
        rows = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "task")
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(4) for slot in range(750)
    ]
    assert Counter(row[2] for row in rows) == Counter(
        doc_id if doc_id % 3 else None for doc_id in range(3000)
    )
    assert (
        max(Counter(shard for shard, _, doc_id, _ in rows if doc_id is None).values())
        < 300
    )
    assert max(Counter(task for *_, task in rows).values()) < 1.2 * 3000 / 8
    assert collect_sorted_rows(
        interleave(docs_df.repartition(5), 4), "shard", "slot", "doc_id"
    ) == [row[:3] for row in rows]


def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumns(
        {"source": F.expr("if(doc_id < 5, 'a', NULL)"), "slot": F.lit("old")}
    )
    stored_df = write_shards(docs_df, str(tmp_path / "shards"), 16)
    assert_balanced_and_contiguous(stored_df, 16)
    assert collect_sorted_rows(stored_df, "doc_id", "text") == sort_nulls_last(
        EDGE_CASE_ROWS
    )
    assert (
        set(stored_df.columns) == {*docs_df.columns, "shard"}
        and stored_df.first()["row"] == "extra"
    )
    assert write_shards(docs_df.limit(0), str(tmp_path / "none"), 16).collect() == []


def test_shard_query_reports_size_and_checksum_of_each_document(
    spark, data_dir, tmp_path
):
    result_df = queries.shard_documents(spark, data_dir, str(tmp_path / "shards"))
    texts = [
        (doc["doc_id"], doc["text"].encode())
        for doc in read_sample_table(data_dir, "documents").to_pylist()
    ]
    expected = sort_nulls_last(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    )
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert_balanced_and_contiguous(result_df, 16)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 16
