"""Compression-based toxicity classifier: a window looks toxic if it compresses better with a toxic dictionary.

Each text is split into windows of a few words, so a single insult is detectable even in a long document. A window's
gain is its compressed size with the ordinary dictionary minus its compressed size with the toxic one. A document's
evidence is the sum of the gains in excess of a threshold. The threshold and the logistic curve that maps evidence to
a probability are calibrated on all labelled documents.
"""

from __future__ import annotations

import string
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegauge.llm.blobs import blob_id, split_by_bloom_filter, sparse_lookup, pack_row
from placegauge.llm.dictionaries import (
    DICTIONARY_BYTES,
    make_compressor,
    train_dictionary,
    deduplicate_texts,
)
from placegauge.llm.examples import sample_examples, aggregate_labels
from placegauge.llm.texts import (
    binary_array,
    byte_view,
    apply_text_kernel,
    run_positions,
    split_words,
)
from placegauge.storage.scratch import materialize
from placegauge.storage.store import Store

WINDOW_WORDS = 6
CUTOFF = 0.3

# Default per-class limits on the sample used to train a dictionary.
MAX_TEXTS = 4000
MAX_BYTES = 6 << 20

# Candidate gain thresholds for calibration, in bytes.
THRESHOLDS = range(6)

_SEPARATORS = (string.punctuation + "".join(map(chr, range(32)))).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

# Zstandard stores a block uncompressed unless compression saves several bytes. This padding makes every window
# compressible, so each dictionary match is reflected in the output size.
_PADDING = "\1" * 24

_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class Dictionaries:
    """Raw bytes of the toxic and ordinary compression dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class Calibration:
    """The window gain threshold and the logistic regression weights for ``_logistic_terms``."""

    threshold: int
    weights: tuple[float, ...]

    def score(self) -> Column:
        """Return the toxicity probability as an expression over the columns of ``compute_evidence``."""
        terms = _logistic_terms(F.col("evidence")[self.threshold])
        return 1 / (
            1
            + F.exp(
                -sum(
                    weight * term
                    for weight, term in zip(self.weights, terms, strict=True)
                )
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by ``train_toxicity``. Without toxic examples, ``calibration`` is None and all scores are 0."""

    dictionaries: Dictionaries
    calibration: Calibration | None

    def score(self, docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
        """Score documents like ``score_toxicity``, but without labels, in a single scan with no shuffle."""
        return _score_evidence(
            compute_evidence(docs, self.dictionaries), self.calibration, cutoff
        )

    def drop_toxic(self, docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
        """Return the rows that score below the cutoff, with all columns unchanged, in a single scan with no shuffle.

        Null, empty and long texts, null ids and duplicate rows are handled as in ``score``. Empty input returns no
        rows.
        """
        if self.calibration is None:
            return docs
        with_evidence = docs.select(
            pack_row(), _evidence_column(docs, self.dictionaries)
        ).select("row", "weighed.*")
        return with_evidence.filter(self.calibration.score() < cutoff).select("row.*")

    def save(self, store: Store, name: str = "toxicity_model") -> None:
        """Save the model to the store as a new version, to be read by ``load``."""
        hex_dictionaries = {
            kind: content.hex() for kind, content in asdict(self.dictionaries).items()
        }
        store.report(
            name,
            dictionaries=hex_dictionaries,
            calibration=self.calibration and asdict(self.calibration),
        )

    @classmethod
    def load(cls, store: Store, name: str = "toxicity_model") -> ToxicityModel:
        """Load the most recently saved model."""
        saved = store.notes(name)
        dictionaries = Dictionaries(
            **{
                kind: bytes.fromhex(encoded)
                for kind, encoded in saved["dictionaries"].items()
            }
        )
        calibration = saved["calibration"]
        return cls(
            dictionaries,
            calibration
            and Calibration(calibration["threshold"], tuple(calibration["weights"])),
        )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace ASCII punctuation and control characters with spaces."""
    data, offsets = byte_view(pc.utf8_lower(texts))
    return binary_array(
        np.frombuffer(data.tobytes().translate(_TO_SPACES), np.uint8), offsets
    ).view(pa.string())


def _split_into_windows(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return non-overlapping word windows and each window's text index. Every word has a space on both sides."""
    words, text_indices = split_words(_normalize_texts(texts))
    window_starts = np.flatnonzero(run_positions(text_indices) % WINDOW_WORDS == 0)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(np.append(window_starts, len(words)), words), " "
    )
    windows = pc.binary_join_element_wise("", joined, _PADDING, " ").view(pa.binary())
    return windows.to_numpy(zero_copy_only=False).tolist(), text_indices[window_starts]


def train_dictionaries(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int, size: int
) -> Dictionaries:
    """Train one dictionary of up to ``size`` bytes per class.

    Each class is sampled as whole texts, limited to ``max_texts`` texts and ``max_bytes`` bytes.
    """
    sample = (
        sample_examples(docs, labels, max_texts, max_bytes).toArrow().sort_by("text")
    )

    def get_class_texts(flagged: bool) -> list[bytes]:
        texts = _normalize_texts(
            sample["text"].filter(pc.equal(sample["flagged"], flagged)).combine_chunks()
        )
        return deduplicate_texts(
            b" ".join([b"", *text.split(), b""])
            for text in texts.view(pa.binary()).to_pylist()
        )

    toxic = get_class_texts(True)
    ordinary = get_class_texts(False)
    return Dictionaries(
        train_dictionary(toxic, ordinary, size), train_dictionary(ordinary, toxic, size)
    )


def score_windows(texts: pa.Array, dictionaries: Dictionaries) -> pa.StructArray:
    """Return each text's number of ``windows`` and its ``evidence`` at each of the ``THRESHOLDS``."""
    windows, text_indices = _split_into_windows(texts)

    def compressed_sizes(dictionary: bytes) -> np.ndarray:
        return np.fromiter(
            map(len, map(make_compressor(dictionary), windows)), np.int64, len(windows)
        )

    gains = compressed_sizes(dictionaries.ordinary) - compressed_sizes(
        dictionaries.toxic
    )
    evidence = np.stack(
        [
            np.bincount(text_indices, (gains - t).clip(0), len(texts))
            for t in THRESHOLDS
        ],
        axis=1,
    )
    lists = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(THRESHOLDS), evidence.astype(np.int64).ravel()
    )
    return pa.StructArray.from_arrays(
        [np.bincount(text_indices, minlength=len(texts)), lists],
        ["windows", "evidence"],
    )


def _evidence_column(docs: DataFrame, dictionaries: Dictionaries) -> Column:
    schema = "windows long, evidence array<long>"
    return apply_text_kernel(
        docs, lambda texts: score_windows(texts, dictionaries), schema
    ).alias("weighed")


def compute_evidence(docs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return ``doc_id, blob, windows, evidence`` for every row, in a single scan with no shuffle."""
    return docs.select(
        "doc_id", blob_id(), _evidence_column(docs, dictionaries)
    ).select("doc_id", "blob", "weighed.*")


def _logistic_terms(evidence: Column) -> list[Column]:
    """Return the logistic regression terms, rounded to a coarse grid.

    The length term discounts chance matches, which are more frequent in longer texts.
    """
    has_evidence = (evidence > 0).cast("double")
    return [
        F.lit(1.0),
        has_evidence,
        F.round(F.log1p(evidence), 1),
        has_evidence * F.round(F.log1p("windows"), 1),
    ]


def _fit_logistic(
    terms: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularized logistic regression to grouped counts by Newton's method. Return the loss and weights."""

    def loss(weights: np.ndarray) -> float:
        logits = terms @ weights
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + _RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(terms.shape[1])
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -terms @ weights))
        hessian = (
            terms.T * totals * probs * (1 - probs)
        ) @ terms + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, terms.T @ (positives - totals * probs) - _RIDGE_PENALTY * weights
        )
        weights = min(
            (weights + step / 2**halvings for halvings in range(10)), key=loss
        )
    return loss(weights), weights


def calibrate(evidence: DataFrame, labels: DataFrame) -> Calibration | None:
    """Return the threshold and weights that best fit the labels, or None if no labelled document is toxic.

    All labelled documents are used, but only their counts on the bounded grid of ``_logistic_terms`` are collected
    to the driver.
    """
    grouped_counts = (
        evidence.join(labels, "doc_id")
        .select(
            "flagged", "windows", F.posexplode("evidence").alias("threshold", "amount")
        )
        .groupBy("threshold", F.array(*_logistic_terms(F.col("amount"))).alias("terms"))
        .agg(F.count_if("flagged"), F.count("*"))
        .collect()
    )
    if not any(positives for _, _, positives, _ in grouped_counts):
        return None
    thresholds, terms, positives, totals = map(
        np.array, zip(*sorted(grouped_counts), strict=True)
    )
    fits = [
        _fit_logistic(*(x[thresholds == t] for x in (terms, positives, totals)))
        for t in THRESHOLDS
    ]
    best_threshold = min(THRESHOLDS, key=lambda t: fits[t][0])
    return Calibration(best_threshold, tuple(fits[best_threshold][1].tolist()))


def _score_evidence(
    evidence: DataFrame, calibration: Calibration | None, cutoff: float
) -> DataFrame:
    scored = evidence.select(
        "doc_id",
        "blob",
        (calibration.score() if calibration else F.lit(0.0)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TEXTS,
    max_bytes: int = MAX_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> ToxicityModel:
    """Train the same model as ``score_toxicity`` and return it for scoring other documents.

    Most unlabelled texts are filtered out before compression, and only the sampled texts are shuffled.
    """
    doc_labels = materialize(aggregate_labels(labels, F.col("toxic") == 1))
    labelled, _ = split_by_bloom_filter(
        docs.select(F.col("doc_id").cast(doc_labels.schema["doc_id"].dataType), "text"),
        doc_labels,
        "doc_id",
    )
    dictionaries = train_dictionaries(
        labelled, doc_labels, max_texts, max_bytes, dictionary_bytes
    )
    return ToxicityModel(
        dictionaries, calibrate(compute_evidence(labelled, dictionaries), doc_labels)
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    cutoff: float = CUTOFF,
    max_texts: int = MAX_TEXTS,
    max_bytes: int = MAX_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> DataFrame:
    """Train on the labels and return ``doc_id, blob, score, predicted`` for every row.

    ``blob`` identifies the text, ``score`` ranges from 0 to 1, and ``predicted`` is 1 if ``score >= cutoff``.

    All ``labels`` (``doc_id, toxic``) are used for training, so exclude any holdout set first. Each dictionary is
    trained on at most ``max_texts`` texts and ``max_bytes`` bytes per class and is limited to ``dictionary_bytes``,
    with a warning if that is too small. Null labels are ignored, an id with conflicting labels counts as toxic, and
    all scores are 0 if there are no toxic examples.

    A score depends only on the text, which is read in full. A null or empty text is scored as having no evidence.
    Null ids and duplicate rows are scored normally, other columns are ignored, and empty input returns no rows.
    """
    doc_labels = materialize(aggregate_labels(labels, F.col("toxic") == 1))
    dictionaries = train_dictionaries(
        docs, doc_labels, max_texts, max_bytes, dictionary_bytes
    )
    evidence = materialize(compute_evidence(docs, dictionaries))
    return _score_evidence(evidence, calibrate(evidence, doc_labels), cutoff)


def drop_toxic(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the rows whose text ``score_toxicity`` did not predict as toxic, with all columns unchanged.

    Predictions are matched on the full text rather than the id, with null treated as empty, so duplicate rows get
    the same prediction. Empty input returns no rows.
    """
    toxic_blobs = materialize(
        scores.filter("predicted = 1").select("blob", "predicted").distinct()
    )
    joined = sparse_lookup(
        docs.select(blob_id(), pack_row()), toxic_blobs, counted=scores
    )
    return joined.filter("predicted IS NULL").select("row.*")
