"""Queries that run each operator on the full tables of a data directory and return a compact summary of the output.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id,
url, html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Queries that write
files take a new directory ``out_dir``; if it is omitted, the files are temporary and last until the application ends.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placegauge.llm import (
    bpe,
    near_duplicates,
    neighbours,
    packing,
    quality,
    secret_scan,
    sharding,
    toxicity,
    warc,
)
from placegauge.llm.conversations import repair_conversations, summarize_repairs
from placegauge.llm.fill_in_middle import fill_in_middle, restore_text
from placegauge.llm.substrings import remove_repeats
from placegauge.llm.task_files import temporary_path
from placegauge.llm.token_files import read_token_files, write_token_files
from placegauge.llm.tokenizing import resolve_tokenizer_path
from placegauge.sources.inputs import table_path
from placegauge.storage.store import Store

log = logging.getLogger(__name__)

SHARDS = 16
NEIGHBOURS = 20
QUERY_EVERY = 20

MERGE_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
EXPORT_TOKENIZER = "byte_bpe_50k.json"
EXPORT_END_ID = 0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from toxicity training; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed checks and the learned quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = quality.learn_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    log.info("learned quality rules: %s", rules.sql())
    evaluated = quality.evaluate_quality(docs, rules)
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write 16 shards with balanced row counts, stratified by source, and return a manifest of their contents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return sharding.write_shards(docs, out_dir or temporary_path(spark), SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def round_trip_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_texts(
        docs, resolve_tokenizer_path(MERGE_RANKS, tokenizer_dir), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Runs with the same ``out_dir`` share a ledger and scan incrementally."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(
        docs, Store(spark, out_dir or temporary_path(spark))
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, read them back, and resolve each revisit record to its response."""
    output_path = out_dir or temporary_path(spark)
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_path)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        warc.read_archives(spark, output_path).withColumns(payload_cols).drop("payload")
    )
    return warc.resolve_revisits(records, tuple(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours found by inner product search for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative kept for that cluster."""
    return near_duplicates.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("blob")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 75% of the labels and holding out the rest for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scores = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compact token files, read them back, and return each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_path = out_dir or temporary_path(spark)
    write_token_files(
        docs,
        output_path,
        resolve_tokenizer_path(EXPORT_TOKENIZER, tokenizer_dir),
        EXPORT_END_ID,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half of the documents and return digests of each example and its restored text."""
    examples = fill_in_middle(read_corpus_table(spark, data_dir, "documents"))
    return examples.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def audit_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's violations, its minimum-cost structural repairs, and a digest of the result."""
    return summarize_repairs(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def trim_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words, and return word counts and a digest of the remaining words."""
    trimmed = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return trimmed.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
