"""Place-year tables bucketed by place, so that windows and joins on place avoid a shuffle.

Spark tracks bucketing only in its catalog, so a directory is temporarily registered as an external table while it is
written or opened. The data files are plain Parquet. Bucketing is disabled for sessions that use a metastore, since a
metastore is shared and may be read-only.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placegauge.functions.templates import quoted, string
from placegauge.schemas import KEYS
from placegauge.storage import files
from placegauge.storage.tables import estimated_bytes, make_parquet_writer

# On-disk bytes of source or panel data per bucket. At the maximum, sorting a bucket's features takes about 200 MB.
MIN_BUCKET_BYTES = 1 << 20
MAX_BUCKET_BYTES = 16 << 20


def _uses_in_memory_catalog(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory"


def estimate_bucket_count(source_dfs: Collection[DataFrame]) -> int | None:
    """Estimate how many buckets data derived from these stored tables needs to use all cores and avoid spills."""
    spark = next(iter(source_dfs)).sparkSession
    total_bytes = sum(map(estimated_bytes, source_dfs))
    if not _uses_in_memory_catalog(spark):
        return None
    parallelism = max(
        min(
            math.ceil(total_bytes / MIN_BUCKET_BYTES),
            spark.sparkContext.defaultParallelism,
        ),
        2,
    )
    num_buckets = parallelism * max(
        math.ceil(total_bytes / (parallelism * MAX_BUCKET_BYTES)), 1
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    table_name = f"spark_catalog.default.placegauge_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write bucketed Parquet to a new directory. This doesn't shuffle, so each partition should hold whole buckets."""
    writer = (
        make_parquet_writer(df)
        .options(compression="zstd")
        .bucketBy(num_buckets, "geo")
        .sortBy(*KEYS)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, path=files.qualify_path(df.sparkSession, path))


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int | None
) -> DataFrame:
    """Read a Parquet directory, preserving the bucketing it was written with, if any."""
    if not (num_buckets and _uses_in_memory_catalog(spark)):
        return spark.read.schema(schema).parquet(path)
    with _temp_table_name(spark) as table_name:
        layout_ddl = f"CLUSTERED BY (geo) INTO {num_buckets} BUCKETS LOCATION {string(files.qualify_path(spark, path))}"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {layout_ddl}"
        )
        return spark.table(table_name)


def join_by_place(
    left: DataFrame, right: DataFrame, how: str = "inner", keys: Sequence[str] = KEYS
) -> DataFrame:
    """Perform an inner, left or anti join on ``keys`` between tables with at most one row per place and year.

    An equi-join on any key besides the place would reshuffle the buckets, so the other keys use range predicates.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    predicates = (
        "{0} BETWEEN {1} AND {1}".format(quoted(key), quoted(aliases[key]))
        for key in keys
        if key != "geo"
    )
    joined_df = left.join(
        right.withColumnsRenamed(aliases),
        F.expr(" AND ".join(["geo = _other_geo", *predicates])),
        how,
    )
    return joined_df.drop(*aliases.values())
