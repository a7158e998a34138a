"""Intermediate results stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from placegauge.storage import files
from placegauge.storage.buckets import read_bucketed, write_bucketed
from placegauge.storage.tables import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="placegauge-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage. Cheaper than ``materialize`` if the result is read in full."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _write_scratch(
    table: DataFrame, num_buckets: int | None = None
) -> tuple[DataFrame, Callable[[], object]]:
    spark = table.sparkSession
    temp_dir, cleanup = files.make_temp_dir(spark, ensure_checkpoint_dir(spark))
    if num_buckets:
        write_bucketed(table, f"{temp_dir}/rows", num_buckets)
    else:
        write_parquet(table, f"{temp_dir}/rows")
    return read_bucketed(spark, f"{temp_dir}/rows", table.schema, num_buckets), cleanup


def materialize(table: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet files that are kept until the application exits.

    Prefer this to ``checkpoint`` when later steps prune columns or join the result, as the planner knows its size.
    """
    return _write_scratch(table, num_buckets)[0]


@contextmanager
def materialized(table: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit so that repeated steps don't accumulate scratch data."""
    materialized_df, cleanup = _write_scratch(table)
    try:
        yield materialized_df
    finally:
        cleanup()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory under the checkpoint directory and delete it on exit."""
    temp_dir, cleanup = files.make_temp_dir(spark, ensure_checkpoint_dir(spark))
    try:
        yield temp_dir
    finally:
        cleanup()
