"""Direct file I/O from Spark tasks, for index shards and formats that have no Spark data source.

Folders must be accessible to all executors and supported by Arrow: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from placegauge.storage import files
from placegauge.storage.scratch import ensure_checkpoint_dir

# Written last, so a folder without it is incomplete.
MANIFEST = "_manifest.json"

_STARTED_MARKER = "_started.json"
_BUFFER_BYTES = 1 << 20


def temporary_path(spark: SparkSession) -> str:
    """Return an unused path in the shared checkpoint directory. Its contents last until the application ends."""
    return f"{files.make_temp_dir(spark, ensure_checkpoint_dir(spark))[0]}/output"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a new folder and return its fully qualified URI for use in tasks. Fail if it already exists."""
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already; name a new folder")
    files.write_json(
        spark,
        f"{folder}/{_STARTED_MARKER}",
        {"application": spark.sparkContext.applicationId},
    )
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Qualify an existing folder's path with the session's default scheme and host."""
    return files.glob_paths(spark, folder)[0]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def partition_file_name(suffix: str) -> str:
    """Return the current task's output file name. Names sort in partition order and are stable across retries."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is renamed to ``name`` on success.

    A failed task leaves at most a hidden temporary file, and a retried task overwrites its earlier output.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.attempt-{TaskContext.get().taskAttemptId()}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> io.BufferedReader:
    """Open a file for buffered binary reading."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def read_parquet(folder: str) -> pa.Table:
    """Read a folder of Parquet files into memory. The writer is responsible for bounding their size."""
    filesystem, path = _resolve_filesystem(folder)
    return pq.read_table(
        path, filesystem=filesystem, partitioning=None, use_threads=False
    )
