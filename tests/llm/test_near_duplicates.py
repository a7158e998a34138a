"""Tests for near-duplicate sketching, alignment and clustering, checked against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placegauge.llm import near_duplicates, queries
from placegauge.llm.components import connected_components
from placegauge.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from placegauge.llm.order_minhash import (
    Kmers,
    SimilarityConfig,
    has_alignment,
    compute_sketches,
)
from placegauge.storage.tables import create_small_df
from tests.helpers import (
    force_large_table_plans,
    collect_sorted_rows,
    read_sample_table,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)


def lcs_length(first, second):
    """Return the length of the longest common subsequence, using unbanded dynamic programming."""
    row = np.zeros(len(second) + 1, int)
    second = np.array(second)
    for symbol in first:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (second == symbol))
        )
    return row[-1]


def are_similar(words, other_words):
    matches = lcs_length([*map(hash, words)], [*map(hash, other_words)])
    return 5 * matches >= 4 * (len(words) + len(other_words) - matches)


def are_candidates(texts, likeness=SimilarityConfig()):
    """Return whether two texts share a sketch and meet the k-mer overlap and gap thresholds."""
    labelled_kmers = []
    for words in (text.lower().split() for text in texts):
        kmers = [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
        labelled_kmers.append(
            [(kmer, kmers[:i].count(kmer)) for i, kmer in enumerate(kmers)]
        )
    shared = set(labelled_kmers[0]) & set(labelled_kmers[1])
    masks = [
        "".join("+" if kmer in shared else "-" for kmer in doc_kmers)
        for doc_kmers in labelled_kmers
    ]
    return np.equal(
        *compute_sketches(Kmers.of(pa.array(texts), 5), likeness)
    ).any() and all(
        mask.count("+") >= likeness.least_overlap * len(mask)
        and max(map(len, (mask * 2).split("+"))) <= likeness.longest_gap * len(mask)
        for mask in masks
    )


def reference_clusters(texts, pair_filter=lambda pair: True):
    """Label each text with the lowest index in its cluster, by aligning all pairs that share a k-mer."""
    words = [text.lower().split() for text in texts]
    labels = np.arange(len(texts))
    kmer_sets = [
        {tuple(doc_words[i : i + 5]) for i in range(max(len(doc_words) - 4, 1))}
        for doc_words in words
    ]
    for a, b in combinations(range(len(texts)), 2):
        should_compare = labels[a] != labels[b] and not kmer_sets[a].isdisjoint(
            kmer_sets[b]
        )
        if (
            should_compare
            and are_similar(words[a], words[b])
            and pair_filter([texts[a], texts[b]])
        ):
            labels[labels == max(labels[[a, b]])] = min(labels[[a, b]])
    return list(enumerate(labels.tolist()))


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 700),
    st.integers(1, 300),
    st.sampled_from([2, 1000]),
)
def test_banded_alignment_matches_full_lcs(seed, length, shift, alphabet_size):
    rng = np.random.default_rng(seed)
    first = rng.integers(alphabet_size, size=length)
    second = np.append(
        rng.integers(alphabet_size, size=shift), first[rng.random(length) < 0.9]
    )[:length]
    for rows, columns in ((first, second), (second, first)):
        matches = int(lcs_length(rows, columns))
        assert has_alignment(rows, columns, matches) and not has_alignment(
            rows, columns, matches + 1
        )


def test_sketches_are_sensitive_to_edits_order_and_repetition():
    def collision_rate(first, second):
        sketches = compute_sketches(
            Kmers.of(pa.array([first, "", second]), 5),
            SimilarityConfig(picks=4, sketches=400),
        )
        return np.mean(sketches[0] == sketches[2])

    passages = [generate_text(seed, 300) for seed in range(8)]
    text = " ".join(passages)
    assert collision_rate(text, f" {text.upper()}\n") == 1
    assert collision_rate(text, " ".join(text.split()[:1921])) == pytest.approx(
        0.8**4, abs=0.07
    )
    assert collision_rate(text, " ".join(reversed(passages))) < 0.03
    assert collision_rate(passages[0] * 2, passages[0] * 8) < 0.03


def make_edge_case_corpus():
    """Build variants above and below the threshold, an edit chain, shared boilerplate and a reordered text."""
    base = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    chain = [generate_text(3, 150)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 900 + step, 10))
    texts = [
        *(apply_random_edits(base, seed, 1 + seed % 24) for seed in range(70)),
        *(f"{generate_text(100 + seed, 2 + seed)} {boilerplate}" for seed in range(50)),
        *(
            apply_random_edits(
                f"{generate_text(100 + seed, 2 + seed)} {boilerplate}", seed, 1
            )
            for seed in range(30, 50)
        ),
        *chain,
        f"{generate_text(4, 100)} {generate_text(5, 100)}",
        f"{generate_text(5, 100)} {generate_text(4, 100)}",
        *["again and " * 50, "again and " * 55, "again and " * 90],
        *[generate_text(6, 30)] * 120,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("block_texts", [128, 3])
def test_clusters_match_brute_force_for_any_block_size(spark, monkeypatch, block_texts):
    texts = make_edge_case_corpus()
    monkeypatch.setattr(near_duplicates, "HOT_KMERS", 150)
    with force_large_table_plans(spark):
        clusters_df = find_near_duplicates(
            documents(spark, enumerate(texts)), block_texts=block_texts
        )
        assert collect_sorted_rows(
            clusters_df, "doc_id", "class_id"
        ) == reference_clusters(texts, are_candidates)


def test_high_recall_up_to_ten_percent_edits_with_no_false_positives(spark):
    pairs = [
        (percent, generate_text(seed, 60 + seed % 400))
        for seed, percent in enumerate([3, 5, 10, 30] * 200)
    ]
    pairs = [
        (
            percent,
            text,
            apply_random_edits(text, len(text), len(text.split()) * percent // 100),
        )
        for percent, text in pairs
    ]
    texts = [text for _, *pair in pairs for text in pair]
    labels = np.array(
        collect_sorted_rows(
            find_near_duplicates(documents(spark, enumerate(texts))),
            "doc_id",
            "class_id",
        )
    )[:, 1]
    is_detected = labels[::2] == labels[1::2]
    is_similar = np.array(
        [are_similar(text.split(), edited.split()) for _, text, edited in pairs]
    )
    recalls = [is_detected[level::4][is_similar[level::4]].mean() for level in range(3)]
    assert (labels // 2 == np.arange(len(texts)) // 2).all() and is_similar[
        is_detected
    ].all()
    assert recalls[0] == 1 and recalls[1] >= 0.99 and recalls[2] >= 0.9, recalls


def test_large_cluster_and_shared_boilerplate_scale_linearly(spark, monkeypatch):
    tile_row_counts = []
    original_merge = near_duplicates._merge_in_tiles

    def merge_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_merge(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_merge_in_tiles", merge_spy)
    variants = [
        apply_random_edits(generate_text(1, 200), seed, 1) for seed in range(600)
    ]
    boilerplate_texts = [
        f"{generate_text(1000 + seed, 40)} {generate_text(2, 60)}"
        for seed in range(600)
    ]
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(variants + boilerplate_texts)), block_texts=8
    )
    assert collect_sorted_rows(clusters_df.groupBy("class_size").count()) == [
        (1, 600),
        (600, 600),
    ]
    assert tile_row_counts[0] < 10 * 1200 and tile_row_counts[1] == 0


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (11, apply_random_edits(generate_text(4, 40_000), 0, 300)),
            (12, "ONE"),
            (13, "one two"),
        ],
    )
    clusters_df = find_near_duplicates(docs)
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id", "class_size", "kept"
    ) == [
        *[
            (-7, -7, 1, True),
            (1, 1, 4, True),
            (2, 1, 4, False),
            (3, 1, 4, False),
            (4, 4, 2, True),
        ],
        *[
            (5, 5, 1, True),
            (5, 5, 3, False),
            (5, 5, 3, True),
            (6, 5, 3, False),
            (9, 9, 1, True),
            (10, 10, 1, True),
        ],
        *[
            (11, 11, 2, True),
            (12, 4, 2, False),
            (13, 13, 1, True),
            (2**62, 11, 2, False),
        ],
        *[(None, 1, 4, False), (None, None, 1, True)],
    ]
    deduped_df = drop_near_duplicates(docs, clusters_df)
    assert (
        collect_sorted_rows(deduped_df, "doc_id")
        == collect_sorted_rows(clusters_df.filter("kept"), "doc_id")
        and deduped_df.dtypes == docs.dtypes
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_group_documents_matches_brute_force(spark, data_dir):
    texts = (
        read_sample_table(data_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    assert collect_sorted_rows(
        queries.group_documents(spark, data_dir), "doc_id", "class_id"
    ) == reference_clusters(texts)


def test_long_chain_and_star_each_form_one_component(spark):
    edges = [
        *((node, node + 1) for node in range(200)),
        *((node, 1000) for node in range(1000, 1300)),
        (5, 4),
    ]
    components = collect_sorted_rows(
        connected_components(create_small_df(spark, edges, "node long, other long"))
    )
    assert [node for node, _ in components] == [*range(201), *range(1000, 1300)]
    assert len({component for _, component in components}) == 2
    assert all((node < 1000) == (component < 1000) for node, component in components)
