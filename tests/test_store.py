"""Tests that stored tables survive failed writes and intermediate results use the checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from placegauge.sources.inputs import read_or_empty, read_table
from placegauge.storage import files
from placegauge.storage.scratch import (
    checkpoint,
    materialize,
    materialized,
    ensure_checkpoint_dir,
)
from placegauge.storage.store import MAX_PENDING_CHANGES, Store
from placegauge.storage.tables import MissingTable, collect_small_table, create_small_df
from tests.helpers import collect_sorted_rows


def pairs(spark, *rows):
    return create_small_df(spark, rows, "key int, value string")


def test_table_can_be_overwritten_from_itself(spark, store):
    original_df = store.write("pairs", pairs(spark, (1, "a")))
    store.write("pairs", store.read("pairs").selectExpr("key + 1 AS key", "value"))
    assert collect_sorted_rows(store.read("pairs")) == [(2, "a")]
    assert collect_sorted_rows(original_df) == [(1, "a")]
    assert len(store.superseded("pairs")) == 1


def test_failed_write_preserves_previous_version_and_can_be_retried(spark, store):
    store.write("pairs", pairs(spark, (1, "a")))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "if(id = 7, raise_error('stop'), 'b') AS value"
    )
    with pytest.raises(PySparkException):
        store.write("pairs", failing_df)
    with pytest.raises(PySparkException):
        store.upsert("pairs", failing_df, ["key"])
    assert collect_sorted_rows(store.read("pairs")) == [(1, "a")]
    store.write("pairs", pairs(spark, (2, "b")))
    assert collect_sorted_rows(store.read("pairs")) == [(2, "b")]


def test_upserts_match_dict_updates_before_and_after_compaction(spark, store):
    expected = {}
    for step in range(MAX_PENDING_CHANGES + 3):
        changes = {step % 3: None if step == 4 else f"step {step}", 10 + step: "new"}
        store.upsert("pairs", pairs(spark, *changes.items()), ["key"])
        expected |= changes
        assert collect_sorted_rows(store.read("pairs")) == sorted(expected.items())
    assert len(store.superseded("pairs")) == MAX_PENDING_CHANGES + 2


def test_append_is_idempotent_per_batch_id(spark, store):
    for batch_id in (0, 1, 1):
        store.append("pairs", pairs(spark, (batch_id, "x"), (batch_id, "x")), batch_id)
    assert collect_sorted_rows(store.read("pairs"), "key") == [(0,), (0,), (1,), (1,)]


def test_empty_partitioned_table_preserves_schema(spark, store):
    store.write("pairs", pairs(spark), partition_by=["value"])
    assert store.read("pairs").dtypes == [("key", "int"), ("value", "string")]
    assert store.read("pairs").isEmpty()


def test_root_path_supports_spaces_and_dashes(spark, tmp_path):
    store = Store(spark, str(tmp_path / "my results-2"))
    store.upsert("pairs", pairs(spark, (1, "a")), ["key"])
    store.upsert("pairs", pairs(spark, (1, "b")), ["key"])
    assert collect_sorted_rows(store.read("pairs")) == [(1, "b")]


def test_missing_table_raises_unless_optional(spark, store, tmp_path):
    with pytest.raises(MissingTable, match="scores"):
        store.read("scores")
    with pytest.raises(MissingTable, match="geo_names"):
        read_table(spark, str(tmp_path), "geo_names")
    assert read_or_empty(spark, str(tmp_path), "geo_names").columns == [
        "geo",
        "geo_name",
    ]


def test_collect_small_table_enforces_row_limit(spark):
    assert collect_small_table(spark.range(5), 5, "five").num_rows == 5
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_small_table(spark.range(6), 5, "six")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = ensure_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in Store(spark).root
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_materialized_context_deletes_only_its_own_files_on_exit(spark):
    retained_df = materialize(spark.range(2))
    with materialized(spark.range(3)) as temp_df:
        assert temp_df.count() == 3
    assert not any(files.exists(spark, path) for path in temp_df.inputFiles())
    assert retained_df.count() == 2


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
