"""Quality filtering based on text statistics, two fixed checks, and a decision list learned from labels.

A word is a run of characters other than ASCII whitespace. Evaluating a corpus takes one scan and no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegauge.llm.blobs import pack_row
from placegauge.llm.decision_lists import DecisionList, Examples, learn_decision_list
from placegauge.llm.examples import sample_examples, aggregate_labels
from placegauge.llm.texts import (
    dense_ids,
    apply_text_kernel,
    run_positions,
    split_words,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

# Lexical diversity is measured over fixed-length segments. Over whole texts it would decrease with length.
VARIETY_WORDS = 100

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "symbol characters",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words within a window of eight that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words, added up over stretches of a hundred",
    "n_letter_words": "words with a letter",
    "n_echo_words": "words that equal the one before",
}

# Features available to rules besides ``n_words``, as (numerator, denominator). All are 0 for a text without words.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "letter_share": ("n_letter_words", "n_words"),
    "echo_share": ("n_echo_words", "n_words"),
}


def _is_first_occurrence(group_idx: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each id within its group."""
    return (
        np.diff(np.maximum.accumulate(dense_ids(group_idx << 32 | ids)), prepend=-1) > 0
    )


def _in_repeated_window(text_idx: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated n-grams, extending prefixes word by word and pruning unique ones."""
    starts = np.flatnonzero(
        text_idx[: 1 - REPEAT_WINDOW] == text_idx[REPEAT_WINDOW - 1 :]
    )
    prefix_ids = text_idx[starts]
    for offset in range(REPEAT_WINDOW):
        prefix_ids = dense_ids(prefix_ids << 32 | word_ids[starts + offset])
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask


def count_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the ``COUNTS`` statistics for each text."""

    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)).astype(np.int64)

    words, text_idx = split_words(texts)
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary
    word_ids = encoded.indices.to_numpy()

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return count_per_text(
            text_idx, vocab_values.to_numpy(zero_copy_only=False)[word_ids]
        )

    line_lists = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(line_lists.flatten()), "")
    lines = line_lists.flatten().filter(has_word)
    line_text_idx = line_lists.value_parent_indices().filter(has_word).to_numpy()
    counts = {
        "n_words": count_per_text(text_idx),
        "word_chars": sum_over_words(pc.utf8_length(vocab)),
        "n_symbols": sum_over_words(pc.count_substring_regex(vocab, SYMBOL_PATTERN)),
        "n_dup_lines": count_per_text(
            line_text_idx, ~_is_first_occurrence(line_text_idx, dense_ids(lines))
        ),
        "n_repeat_words": count_per_text(
            text_idx, _in_repeated_window(text_idx, word_ids)
        ),
        "n_lines": count_per_text(line_text_idx),
        "n_distinct_words": count_per_text(
            text_idx,
            _is_first_occurrence(
                np.cumsum(run_positions(text_idx) % VARIETY_WORDS == 0), word_ids
            ),
        ),
        "n_letter_words": sum_over_words(pc.match_substring_regex(vocab, r"\pL")),
        "n_echo_words": count_per_text(
            text_idx[1:],
            (word_ids[1:] == word_ids[:-1]) & (text_idx[1:] == text_idx[:-1]),
        ),
    }
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], list(COUNTS))


def _compute_text_stats(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return the passthrough columns along with the ``counts`` and ``features`` structs."""
    counts = apply_text_kernel(
        docs, count_statistics, ", ".join(f"{name} long" for name in COUNTS)
    )
    ratios = [
        F.coalesce(
            F.try_divide(f"counts.{numerator}", f"counts.{denominator}"), F.lit(0.0)
        ).alias(name)
        for name, (numerator, denominator) in RATIOS.items()
    ]
    return docs.select(*passthrough_cols, counts.alias("counts")).withColumn(
        "features", F.struct("counts.n_words", *ratios)
    )


def _apply_quality_rules(
    docs: DataFrame, rules: DecisionList, passthrough_col: Column | str
) -> DataFrame:
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    evaluated = _compute_text_stats(docs, passthrough_col).withColumns(
        {"base_failed": base_failed, "rule": rules.first_match("features.")}
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 10_000,
    max_bytes: int = 1 << 30,
) -> DecisionList:
    """Learn rules that reject the documents labeled 0 in ``labels`` (``doc_id, quality``).

    The rules are fitted on the statistics of at most ``max_texts`` texts and ``max_bytes`` bytes per class. Null
    labels and labels without a matching document are ignored, and an id with conflicting labels counts as low
    quality. If either class has no examples, no rules are learned and only the fixed checks apply.
    """
    sample = sample_examples(
        docs, aggregate_labels(labels, F.col("quality") == 0), max_texts, max_bytes
    )
    table = (
        _compute_text_stats(sample, "flagged", "weight")
        .select("flagged", "weight", "features.*")
        .toArrow()
    )
    columns = {name: table[name].to_numpy() for name in table.column_names}
    flagged = columns.pop("flagged")
    weights = columns.pop("weight")
    return learn_decision_list(Examples(columns, flagged, weights))


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept``, and the first matching ``rule`` for each row.

    A text fails the fixed checks if it has fewer than 20 words or over 30% of its words are in repeated n-grams. A
    document is kept if it passes both checks and matches no rule. A null or empty text has counts of 0 and fails.
    Long texts are never truncated. Null ids and duplicate rows are evaluated like any others, other columns are
    ignored, and empty input returns no rows.
    """
    return _apply_quality_rules(docs, rules, "doc_id").select(
        "doc_id", "counts.*", "base_failed", "kept", "rule"
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all columns unchanged."""
    return _apply_quality_rules(docs, rules, pack_row()).filter("kept").select("row.*")
