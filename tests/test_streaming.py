"""Streams end at the batch result, whatever the order, the batches and the stops in between."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from placegauge.plans.collection_sql import LATEST_VALUES
from placegauge.plans.index_sql import INDEX_SCORES
from placegauge.settings import Settings
from placegauge.storage.store import Store
from placegauge.storage.tables import MissingTable
from placegauge.streaming import feeds, feeds_sql
from tests.helpers import assert_matches_sql, write_input_dir, read_sample_table

STREAMS = {
    feeds.stream_indicator_pages: ("api_pages", "upsert", LATEST_VALUES),
    feeds.stream_health_means: ("health_indicators", "upsert", feeds_sql.HEALTH_MEANS),
    feeds.stream_weekly_load_checks: (
        "dev_indicators",
        "upsert",
        feeds_sql.WEEKLY_LOAD_CHECKS,
    ),
    feeds.stream_index_refresh: ("dev_indicators", "upsert", INDEX_SCORES),
    feeds.stream_request_verdicts: (
        "compare_requests",
        "append",
        feeds_sql.REQUEST_VERDICTS,
    ),
}


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_shuffled_arrivals_and_a_stop_after_a_write(
    spark, data_dir, store, tmp_path, monkeypatch, stream
):
    name, writing, statement = STREAMS[stream]
    rows = read_sample_table(data_dir, name)
    if name == "compare_requests":
        rows = pa.concat_tables([rows, rows])
    arrivals = np.array_split(np.random.default_rng(9).permutation(rows.num_rows), 3)
    arriving_dir = write_input_dir(tmp_path / "in", data_dir, **{name: None})
    folder = Path(arriving_dir, f"{name}.parquet")

    def run():
        return stream(spark, arriving_dir, store.root, Settings(files_per_batch=1))

    with pytest.raises(MissingTable, match=name):
        run()
    folder.mkdir()
    before_any = run()
    assert before_any.isEmpty()
    pq.write_table(rows.take(arrivals[0]), folder / "first.parquet")
    assert_matches_sql(run(), arriving_dir, statement)

    pq.write_table(rows.take(arrivals[1]), folder / "second.parquet")
    pq.write_table(rows.take(arrivals[2]), folder / "third.parquet")
    write = getattr(Store, writing)

    def write_and_stop(*arguments, **options):
        write(*arguments, **options)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, writing, write_and_stop)
        run()
    final = run()
    assert_matches_sql(final, data_dir, statement)
    assert final.dtypes == before_any.dtypes
    assert not spark.streams.active


def test_the_index_stream_keeps_one_row_per_key_and_never_rereads_a_file(
    spark, data_dir, store, tmp_path
):
    rows = read_sample_table(data_dir, "dev_indicators")
    arriving_dir = write_input_dir(tmp_path / "in", data_dir, dev_indicators=None)
    folder = Path(arriving_dir, "dev_indicators.parquet")
    folder.mkdir()
    landed = []
    for name in ("first.parquet", "again.parquet"):
        pq.write_table(rows, folder / name)
        scores = feeds.stream_index_refresh(spark, arriving_dir, store.root)
        landed.append(store.read(feeds.LANDED_PRIMARY_TABLE).count())
        # Deliberately corrupted, so that reading it again would fail.
        (folder / name).write_bytes(b"gone")
    assert landed[0] == landed[1] < rows.num_rows
    assert_matches_sql(scores, data_dir, INDEX_SCORES)
