"""Content addressing and join helpers, so that duplicate texts are processed only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegauge.llm.texts import sanitized_text
from placegauge.operators.lookups import can_broadcast, skew_safe_join
from placegauge.storage.scratch import materialized

# Materializes a DataFrame for as long as an operator needs it.
PersistFn = Callable[[DataFrame], DataFrame]

# Bloom filter size in 64-bit words. Four keys per word gives a false positive rate of about 1 in 200.
MIN_FILTER_WORDS = 1 << 14
MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 4


@contextmanager
def scratch_tables() -> Iterator[PersistFn]:
    """Yield a function that materializes a DataFrame in the shared scratch directory until the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))


def blob_id() -> Column:
    """Return the SHA-256 digest of the full text as 32 bytes."""
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("blob")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so that their names cannot collide with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row_with_results(
    df: DataFrame, *result_cols: str, without: str | None = None
) -> DataFrame:
    """Unpack the ``pack_row`` struct and append ``result_cols``, which replace any columns of the same name."""
    excluded_cols = {name.lower() for name in (*result_cols, without) if name}
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in excluded_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def build_bloom_filter(
    keys_df: DataFrame, key: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a probe function that adds ``_maybe``: whether a column's value may be in the materialized ``keys_df``.

    The blocked Bloom filter (Putze et al., 2007) is broadcast, so the probed rows are not shuffled. Its size is
    capped at ``MAX_FILTER_WORDS``; beyond that, more keys only raise the false positive rate.
    """
    num_words = min(
        max(keys_df.count() // _KEYS_PER_WORD, MIN_FILTER_WORDS), MAX_FILTER_WORDS
    )
    word = F.pmod("_hash", F.lit(num_words))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(_hash >>> {shift} & 63))" for shift in (40, 46, 52, 58)
        )
    )
    words = (
        keys_df.select(F.xxhash64(key).alias("_hash"))
        .groupBy(word)
        .agg(F.bit_or(mask))
        .toDF("_word", "_bits")
    )

    def probe(df: DataFrame, column: str) -> DataFrame:
        probed = df.withColumn("_hash", F.xxhash64(column)).join(
            F.broadcast(words), word == F.col("_word"), "left"
        )
        might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed.withColumn("_maybe", might_contain).drop(
            "_hash", "_word", "_bits"
        )

    return probe


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the materialized ``keys_df`` and rows whose key definitely is not."""
    probed = build_bloom_filter(keys_df, key)(df, key)
    return probed.filter("_maybe").drop("_maybe"), probed.filter("NOT _maybe").drop(
        "_maybe"
    )


def join_one_row_per_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Join each row of the materialized ``keys_df`` to one arbitrary row of the wide ``df`` with the same key.

    Rows are deduplicated before the shuffle, so a hot key sends one row per task. Unmatched rows are not shuffled
    if ``keys_df`` is within the session's broadcast threshold; otherwise only Bloom filter false positives are.
    """
    if can_broadcast(keys_df):
        df = df.join(keys_df.select(key), key, "left_semi")
    else:
        df, _ = split_by_bloom_filter(df, keys_df, key)
    return df.dropDuplicates([key]).join(keys_df, key)


def sparse_lookup(
    df: DataFrame, facts: DataFrame, counted: DataFrame, weight: str | None = None
) -> DataFrame:
    """Left join materialized ``facts`` that cover only a few blobs, avoiding a shuffle of the unmatched wide rows."""
    if can_broadcast(facts):
        return df.join(facts, "blob", "left")
    candidates, unmatched = split_by_bloom_filter(df, facts, "blob")
    joined = skew_safe_join(candidates, facts, ["blob"], counted=counted, weight=weight)
    return joined.unionByName(unmatched, allowMissingColumns=True)
