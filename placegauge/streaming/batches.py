"""Checkpointed micro-batch processing that can resume after an interruption."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placegauge.storage.store import Store
from placegauge.storage.tables import create_small_df

# Without a watermark, state grows with the number of keys and would exceed the executor heap, so use RocksDB.
# Changelog checkpointing uploads only each batch's changes, and disabling row tracking avoids extra key lookups.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply ``STATE_STORE_DEFAULTS`` to streams started in this block, without overriding session settings."""
    missing_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def process_available_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Pass the new or updated rows of each available micro-batch to ``handler``, blocking until all are processed.

    After an interruption, the last batch is replayed with the same ID and rows, so ``handler`` must be idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/{name}_checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(handler)
    )
    with _stream_start_lock, _use_state_store_defaults(store.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_sink_table(store: Store, name: str, schema: str | StructType) -> DataFrame:
    """Read a stream's sink table, or return an empty DataFrame if no batch has been written yet."""
    return (
        store.read(name)
        if store.has(name)
        else create_small_df(store.spark, [], schema)
    )


def upsert_aggregates(
    aggregates_df: DataFrame, store: Store, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into a table. Each micro-batch writes totals only for the keys it updates."""
    process_available_batches(
        aggregates_df,
        store,
        name,
        lambda batch_df, _: store.upsert(name, batch_df, keys),
    )
    return read_sink_table(store, name, aggregates_df.schema)
