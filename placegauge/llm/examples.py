"""Draw size-bounded samples of labelled texts for training the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegauge.llm.texts import sanitized_text
from placegauge.storage.scratch import materialized
from placegauge.storage.tables import create_small_df


def aggregate_labels(labels_df: DataFrame, flagged: Column) -> DataFrame:
    """Return one ``doc_id, flagged`` row per labelled id, flagged if any of its labels is. Nulls are ignored."""
    non_null_df = labels_df.select("doc_id", flagged.alias("flagged")).dropna()
    return non_null_df.groupBy("doc_id").agg(F.max("flagged").alias("flagged"))


def _sample_fingerprints(
    candidates_df: DataFrame, num_candidates: int, max_texts: int, max_bytes: int
) -> list[int]:
    """Return the smallest fingerprints whose texts fit within ``max_texts`` and ``max_bytes``."""
    # Fingerprints are uniformly distributed, so prefilter to a few times the required fraction to avoid a full sort.
    fraction = 4 * (max_texts + 10) / num_candidates
    prefiltered_df = candidates_df.filter(
        F.col("fingerprint") / 2.0**64 + 0.5 <= fraction
    )
    fingerprints = []
    for fingerprint, size in (
        prefiltered_df.select("fingerprint", "size")
        .orderBy("fingerprint")
        .take(max_texts)
    ):
        if size <= max_bytes:
            fingerprints.append(fingerprint)
            max_bytes -= size
    return fingerprints


def sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample ``text, flagged, weight`` rows, with at most ``max_texts`` whole texts and ``max_bytes`` bytes per class.

    ``labels_df`` is the output of ``aggregate_labels``. Texts are deduplicated, the sample depends only on their
    content, and ``weight`` is the number of labelled texts that each example represents.
    """
    texts_df = docs_df.select("doc_id", sanitized_text().alias("text")).withColumn(
        "fingerprint", F.xxhash64("text")
    )
    labelled_df = (
        texts_df.select("doc_id", "fingerprint", F.octet_length("text").alias("size"))
        .join(labels_df, "doc_id")
        .groupBy("fingerprint")
        .agg(F.max("flagged").alias("flagged"), F.max("size").alias("size"))
    )
    sample_rows = []
    with materialized(labelled_df) as candidates_df:
        for flagged, count in candidates_df.groupBy("flagged").count().collect():
            fingerprints = _sample_fingerprints(
                candidates_df.filter(F.col("flagged") == flagged),
                count,
                max_texts,
                max_bytes,
            )
            sample_rows += [
                (fingerprint, flagged, count / len(fingerprints))
                for fingerprint in fingerprints
            ]
    sample_df = create_small_df(
        docs_df.sparkSession,
        sample_rows,
        "fingerprint long, flagged boolean, weight double",
    )
    # At most 2 * max_texts rows are broadcast.
    examples_df = texts_df.drop("doc_id").join(F.broadcast(sample_df), "fingerprint")
    return examples_df.dropDuplicates(["fingerprint"]).drop("fingerprint")
