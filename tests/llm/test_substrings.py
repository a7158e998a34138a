"""Test substring deduplication against a brute-force count of all word windows."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from placegauge.llm import queries, substrings
from placegauge.llm.substrings import remove_repeats
from tests.helpers import (
    force_large_table_plans,
    collect_sorted_rows,
    read_sample_table,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_nulls_last,
    generate_text,
)

WORD_PATTERN = re.compile(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*")


def reference_substring_dedup(rows, window):
    """Remove repeated word windows from ``(doc_id, text)`` rows and return ``(doc_id, text, n_words, n_removed)``."""
    words_by_doc = [WORD_PATTERN.findall(text or "") for _, text in rows]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    trimmed_rows = []
    for (doc_id, text), words, ngrams in zip(
        rows, words_by_doc, ngrams_by_doc, strict=True
    ):
        removed_indices = {
            i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(start, start + window)
        }
        remaining_words = [
            match[0]
            for i, match in enumerate(WORD_PATTERN.finditer(text or ""))
            if i not in removed_indices
        ]
        trimmed_rows.append(
            (
                doc_id,
                WORD_PATTERN.sub("", text or "") + "".join(remaining_words),
                len(words),
                len(removed_indices),
            )
        )
    return sort_nulls_last(trimmed_rows)


def collect_trimmed_rows(trimmed_df):
    return collect_sorted_rows(trimmed_df, "doc_id", "text", "n_words", "n_removed")


def make_edge_case_corpus():
    """Build a corpus of deduplication edge cases.

    Includes passages around the window length, near-duplicates, periodic text,
    and one passage shared by about a third of the documents.
    """
    shared_passage = generate_text(10, 50)
    base_text = generate_text(11, 400)
    texts = [
        *(
            f"{generate_text(20 + seed, seed % 3)} {shared_passage}\n{generate_text(200 + seed, seed % 4)}"
            for seed in range(60)
        ),
        *(
            f"left{variant} {generate_text(length, length)} right{variant}"
            for length in (34, 35, 36)
            for variant in "ab"
        ),
        *(apply_random_edits(base_text, seed, 6) for seed in range(40)),
        *(generate_text(500 + seed, 80) for seed in range(60)),
        *[
            "la " * 35,
            "lo " * 36,
            "tick tock " * 40,
            generate_text(12, 40).upper(),
            generate_text(12, 40),
        ],
        *[
            generate_text(13, 40),
            " " + generate_text(13, 40).replace(" ", "\t\r\n"),
            *[generate_text(14, 34)] * 2,
            *[generate_text(15, 35)] * 2,
        ],
        *[
            " ".join(generate_text(16, 40).split()[part])
            for part in (slice(20), slice(20, None), slice(None))
        ],
    ]
    return [*enumerate(texts, 100), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("group_suffixes", [substrings.GROUP_SUFFIXES, 160])
def test_remove_repeats_matches_reference_regardless_of_suffix_tree_partitioning(
    spark, monkeypatch, group_suffixes
):
    max_group_sizes = []
    original_search = substrings._borders_in_subtrees

    def record_group_sizes(suffixes_df, window, groups):
        for key in ("prefix", F.pmod("prefix", F.lit(groups))):
            max_group_sizes.append(
                suffixes_df.groupBy(key).count().agg(F.max("count")).first()[0]
            )
        return original_search(suffixes_df, window, groups)

    monkeypatch.setattr(substrings, "_borders_in_subtrees", record_group_sizes)
    with force_large_table_plans(spark):
        trimmed_df = remove_repeats(
            documents(spark, make_edge_case_corpus()), group_suffixes=group_suffixes
        )
        assert collect_trimmed_rows(trimmed_df) == reference_substring_dedup(
            make_edge_case_corpus(), 35
        )
    assert (
        max_group_sizes[0] <= group_suffixes / substrings.PREFIXES_PER_GROUP
        and max_group_sizes[1] <= 2 * group_suffixes
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 4000), (2, 60), (12, 2)])
def test_remove_repeats_matches_reference_on_random_overlapping_repeats(
    spark, window, vocabulary
):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(map(str, rng.choices(range(vocabulary), k=doc_id))))
        for doc_id in range(90)
    ]
    assert collect_trimmed_rows(
        remove_repeats(documents(spark, rows), window, 24)
    ) == reference_substring_dedup(rows, window)


def test_reports_maximal_repeats_and_preserves_other_columns(spark):
    rows = [(1, "a b c d e f g h"), (2, "x a b c d e y"), (3, "d e f g z"), (4, None)]
    docs_df = documents(spark, rows).withColumn("n_words", F.lit("old"))
    trimmed_df = remove_repeats(docs_df, window=3)
    assert collect_sorted_rows(trimmed_df, "doc_id", "repeats", "text", "row") == [
        (1, [(0, 5), (3, 7)], "h", "extra"),
        (2, [(1, 6)], "x y", "extra"),
        (3, [(0, 4)], "z", "extra"),
        (4, [], "", "extra"),
    ]
    assert sorted(trimmed_df.columns) == sorted(
        [*docs_df.columns, "n_removed", "repeats"]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_trim_query_hashes_remaining_words(spark, larger_data_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(larger_data_dir, "documents").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(" ".join(WORD_PATTERN.findall(text)).encode()).hexdigest(),
        )
        for doc_id, text, n_words, n_removed in reference_substring_dedup(rows, 35)
    ]
    assert (
        collect_sorted_rows(queries.trim_documents(spark, larger_data_dir)) == expected
    )
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
