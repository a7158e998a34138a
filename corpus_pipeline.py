"""Pipeline from raw documents to packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage consumes the previous stage's output, which is written to Parquet and read back. No stage requires non-null
or unique ids, every stage except the last passes extra columns through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegauge.llm import near_duplicates, packing, quality, secret_scan, toxicity
from placegauge.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    is_held_out,
    read_corpus_table,
)
from placegauge.llm.task_files import temporary_path
from placegauge.llm.tokenizing import resolve_tokenizer_path
from placegauge.session import create_session
from placegauge.storage.store import Store

SEQUENCES = "sequences"
PAD_ID = 0


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression-distance classifier flags as toxic.

    Null and empty texts are kept, long texts are not truncated, and duplicate rows get the same result.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(docs, labels).drop_toxic(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed checks or the learned quality rules.

    Null and empty texts are dropped as too short, long texts are not truncated, and duplicate rows get the same result.
    """
    return quality.drop_low_quality(
        docs, quality.learn_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each cluster of exact and near duplicates.

    All texts with no words form one cluster, long texts are aligned in full, and duplicate rows are reduced to one.
    """
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.find_near_duplicates(docs)
    )


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger: Store | None = None
) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` if the column exists.

    Null and empty texts are unchanged, long texts are scanned in full, and duplicate rows are each redacted. Texts
    recorded in ``ledger`` by an earlier run are not rescanned.
    """
    redacted = secret_scan.redact_secrets(
        docs, ledger or Store(spark, temporary_path(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces, and assign each piece a sequence and an offset.

    A null or empty text yields only the end token, a long text spans several pieces, and duplicates are each packed.
    """
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    packed = packing.pack_pieces(pieces).withColumn("ids_crc32", F.crc32("ids"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is a table in the store at ``out_dir``, or by default in a temporary store that lasts until the
    application ends. With ``resume``, the inputs are assumed unchanged, and a stage is skipped if its stored output
    was built from the previous stage's current output. The store also persists the secret scan ledger across runs.
    If ``out_dir`` is set, the padded ``sequences`` table for training is written as well.
    """
    store = Store(spark, out_dir or temporary_path(spark))
    docs = read_corpus_table(spark, sf_dir, "documents")
    source = str(sf_dir)

    def load_or_compute(name: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        if not (
            resume and store.has(name) and store.notes(name).get("source") == source
        ):
            store.write(name, compute_fn(), source=source)
        return store.read(name)

    for name, stage in STAGES:
        stage_kwargs = {"ledger": store} if stage is redact_secrets else {}
        docs, source = load_or_compute(
            name, partial(stage, spark, docs, sf_dir, **stage_kwargs)
        ), store.path(name)
        if stage is pack and out_dir:
            load_or_compute(SEQUENCES, partial(packing.build_sequences, docs, PAD_ID))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder of the tables documents and labels")
    parser.add_argument(
        "out_dir", help="root of the store that gets one table per stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on at the first stage that a stopped run left undone",
    )
    arguments = parser.parse_args()
    run(create_session(), arguments.data_dir, arguments.out_dir, arguments.resume)
