"""Test Spark task guarantees: bounded batch sizes, shuffle-free text scans, and retry-safe file writes."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from placegauge.llm import queries
from placegauge.llm.task_files import (
    create_output_folder,
    create_file,
    partition_file_name,
)
from placegauge.llm.texts import BATCH_BYTES, map_batches, slices_by_size


def test_slices_by_size_covers_all_items_and_splits_after_oversized_item():
    assert list(slices_by_size(np.array([4, 4, 4, 30, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(slices_by_size(np.array([], int), 10)) == []


def test_map_batches_limits_batch_size_for_long_texts_in_new_session(spark):
    texts_df = (
        spark.newSession()
        .range(30, numPartitions=1)
        .selectExpr("repeat(string(id % 10), 1000000) AS text")
    )
    sizes_df = map_batches(
        texts_df,
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(size for (size,) in sizes_df.collect()) < BATCH_BYTES + 1_001_000


@pytest.mark.parametrize(
    "query", [queries.judge_documents, queries.round_trip_documents]
)
def test_scan_plan_prunes_columns_and_has_one_python_eval_and_no_shuffle(
    spark, data_dir, capsys, query
):
    query(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert (
        "struct<doc_id:bigint,text:string>" in plan
        and plan.count("EvalPython") == 1
        and "Exchange" not in plan
    )


def test_failed_attempt_leaves_no_file_and_retry_overwrites_output(spark, tmp_path):
    output_dir = create_output_folder(spark, str(tmp_path / "files"))

    def run_attempt(content):
        def write_partition(batches):
            with create_file(output_dir, partition_file_name(".bin")) as stream:
                stream.write(content)
                if content == b"half":
                    raise RuntimeError("stopped for the test")
            yield from batches

        spark.range(1, numPartitions=1).mapInArrow(write_partition, "id long").collect()

    with pytest.raises(PythonException):
        run_attempt(b"half")
    assert not list(tmp_path.glob("files/part-*"))
    for content in (b"first", b"again"):
        run_attempt(content)
        assert [path.read_bytes() for path in tmp_path.glob("files/part-*")] == [
            content
        ]
