"""Incremental secret scanning over every version of every file, backed by a ledger of completed scans.

A file version is identified by the SHA-256 of its text, and a rule by a hash of its definition. The ledger records
each scanned (blob, rule) pair with its findings. A run scans only the missing pairs, so a text is scanned once
regardless of how many paths and commits contain it, and changing one rule doesn't rerun the others. The ledger
stores only offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegauge.llm.blobs import (
    blob_id,
    join_one_row_per_key,
    scratch_tables,
    split_by_bloom_filter,
    sparse_lookup,
    pack_row,
    unpack_row_with_results,
)
from placegauge.llm.texts import split_batches, map_batches, sanitized_text
from placegauge.storage.scratch import materialize
from placegauge.storage.store import Store

LEDGER_TABLE = "secret_ledger"
REDACTION_MARKER = "[REDACTED]"

_SCANS_SCHEMA = "blob binary, rules array<long>, spans array<struct<rule: long, start: long, end: long>>"
_SPANS_TYPE = pa.list_(
    pa.struct([("rule", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost, non-overlapping matches of a pattern valid in both ``re`` and RE2.

    Matches whose ``value`` group is shorter than ``min_value`` are dropped.
    """

    kind: str
    pattern: str
    min_value: int = 0

    @property
    def version(self) -> int:
        """A 64-bit hash of the rule definition, which changes whenever the rule does."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each full match, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if not self.min_value or len(match["value"]) >= self.min_value:
                yield match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n ]*(-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("web_token", r"\beyJ[\w-]{8,500}\.eyJ[\w-]{8,}\.[\w-]*"),
    Rule("bearer", r"\bBearer +[\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[\w.%+-]{1,64}:[\w.%+!$*~=-]{4,128}@"),
    Rule(
        "service_token",
        r"\b(gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
)


def _scan_batch(batch: pa.RecordBatch, rules: Sequence[Rule]) -> pa.RecordBatch:
    """Scan texts with their pending rules and return ledger rows. RE2 prefilters; ``re`` locates the matches."""
    row_idx = batch["rules"].value_parent_indices().to_numpy()
    pending_versions = batch["rules"].flatten().to_numpy()
    spans = [[] for _ in range(batch.num_rows)]
    for rule in rules:
        version = rule.version
        pending_rows = row_idx[pending_versions == version]
        texts = batch["text"].take(pending_rows)
        for match_idx in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
            spans[pending_rows[match_idx]] += [
                (version, *span) for span in rule.spans(texts[match_idx].as_py())
            ]
    return pa.record_batch(
        {
            "blob": batch["blob"],
            "rules": batch["rules"],
            "spans": pa.array(spans, _SPANS_TYPE),
        }
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<long>")


def _find_unscanned_blobs(
    blobs: DataFrame, store: Store, rules: Sequence[Rule]
) -> DataFrame:
    """Add the ``rules`` that each blob hasn't been scanned with. A blob has at most one ledger row per rule."""
    if not store.has(LEDGER_TABLE):
        return blobs.withColumn("rules", _rule_versions(rules))
    scanned = (
        store.read(LEDGER_TABLE)
        .groupBy("blob")
        .agg(F.flatten(F.collect_list("rules")).alias("seen"))
    )
    pending_rules = F.array_except(_rule_versions(rules), F.coalesce("seen", F.array()))
    return blobs.join(scanned, "blob", "left").select(
        *blobs.columns, pending_rules.alias("rules")
    )


def _read_findings(store: Store, rules: Sequence[Rule]) -> DataFrame:
    """Return the sorted ``findings`` of each blob that has matches for the current rules."""
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

    def to_finding(span: Column) -> Column:
        return F.struct(
            kinds[span["listed"] - 1].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return (
        store.read(LEDGER_TABLE)
        .select("blob", F.inline("spans"))
        .withColumn("listed", F.array_position(_rule_versions(rules), F.col("rule")))
        .filter("listed > 0")
        .groupBy("blob")
        .agg(
            F.transform(
                F.sort_array(F.collect_set(F.struct("start", "listed", "end"))),
                to_finding,
            ).alias("findings")
        )
    )


def _with_findings(
    file_versions: DataFrame, row: Column, store: Store, rules: Sequence[Rule]
) -> DataFrame:
    """Update the ledger and return ``row, findings`` for each file version."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_scan_batch(batch, rules) for batch in split_batches(batches, "text"))

    with scratch_tables() as persist:
        blobs = persist(
            _find_unscanned_blobs(
                file_versions.groupBy(blob_id()).count(), store, rules
            )
        )
        if not (store.has(LEDGER_TABLE) and blobs.filter("size(rules) > 0").isEmpty()):
            # Unique texts that no rule has scanned yet skip the join and are scanned without a shuffle.
            duplicate_or_seen = persist(
                blobs.filter(f"count > 1 OR size(rules) < {len(rules)}")
            )
            candidates, new_unique = split_by_bloom_filter(
                file_versions.select(blob_id(), sanitized_text().alias("text")),
                duplicate_or_seen,
                "blob",
            )
            pending_blobs, _ = split_by_bloom_filter(
                blobs.filter("size(rules) > 0").drop("count"), duplicate_or_seen, "blob"
            )
            texts = join_one_row_per_key(
                candidates, persist(pending_blobs), "blob"
            ).union(new_unique.withColumn("rules", _rule_versions(rules)))
            store.append(
                LEDGER_TABLE,
                map_batches(texts, scan_batches, _SCANS_SCHEMA),
                uuid.uuid4().hex,
            )
        rows = file_versions.select(blob_id(), row.alias("row"))
        joined = sparse_lookup(
            rows,
            materialize(_read_findings(store, rules)),
            counted=blobs,
            weight="count",
        )
    return joined.select("row", F.coalesce("findings", F.array()).alias("findings"))


def find_secrets(
    file_versions: DataFrame, store: Store, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return each row with ``text`` replaced by ``findings``, preserving other columns such as path and commit.

    Findings are ``kind, start, end`` in code points with an exclusive end, sorted by start and then by rule order;
    different kinds may overlap. A null or empty text has no findings, and long texts are scanned in full. Duplicate
    rows and rows with null keys each get their findings, an existing ``findings`` column is replaced, and empty input
    returns no rows. The ledger is the store's ``LEDGER_TABLE`` table; an interrupted run appends nothing to it.
    """
    metadata = pack_row().withField("text", F.lit(False))
    return unpack_row_with_results(
        _with_findings(file_versions, metadata, store, rules),
        "findings",
        without="text",
    )


def _redact(text: str | None, findings: list[dict], marker: str) -> str | None:
    if text is None:
        return None
    segments, position = [], 0
    for finding in findings:
        if finding["start"] >= position:
            segments.append(text[position : finding["start"]])
        position = max(position, finding["end"])
    return marker.join([*segments, text[position:]])


def redact_secrets(
    docs: DataFrame,
    store: Store,
    rules: Sequence[Rule] = RULES,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each span of ``text`` reported by ``find_secrets`` with ``marker``, preserving all rows and columns.

    Texts without findings, including nulls, are left unchanged and are never sent to the redaction UDF.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist(), strict=True)
        return pa.array(
            [_redact(text, text_findings, marker) for text, text_findings in pairs],
            pa.string(),
        )

    text_to_redact = F.when(F.size("findings") > 0, F.make_valid_utf8("row.text"))
    row = F.col("row").withField(
        "text", F.coalesce(redact_udf(text_to_redact, "findings"), "row.text")
    )
    return (
        _with_findings(docs, pack_row(), store, rules)
        .select(row.alias("row"))
        .select("row.*")
    )
