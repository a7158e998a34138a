"""Test text statistics against a Python reference, and learned quality rules on synthetic and held-out data."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from placegauge.llm import queries
from placegauge.llm.decision_lists import (
    Condition,
    DecisionList,
    Examples,
    grow_rule,
    learn_decision_list,
    prune_rule,
)
from placegauge.llm.examples import sample_examples, aggregate_labels
from placegauge.llm.quality import (
    COUNTS,
    RATIOS,
    count_statistics,
    drop_low_quality,
    evaluate_quality,
    learn_rules,
)
from placegauge.storage.tables import create_small_df
from tests.helpers import collect_sorted_rows, read_sample_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_nulls_last, generate_text


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, window in enumerate(windows)
                if window_counts[window] > 1
                for offset in range(8)
            }
        ),
        len(lines),
        sum(
            len(set(words[start : start + 100])) for start in range(0, len(words), 100)
        ),
        sum(any(map(str.isalpha, word)) for word in words),
        sum(map(str.__eq__, words, words[1:])),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "b ", "é#", "\n", "\t", "\xa0", "a " * 8])
        ),
        min_size=1,
    )
)
def test_count_statistics_matches_reference(parts):
    texts = ["".join(part) for part in parts]
    actual = count_statistics(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        reference_counts(text) for text in texts
    ]


def test_evaluate_quality_handles_edge_case_rows(spark):
    quality_df = evaluate_quality(documents(spark, EDGE_CASE_ROWS), DecisionList())
    assert collect_sorted_rows(quality_df, "doc_id", *COUNTS) == sort_nulls_last(
        (doc_id, *reference_counts(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(quality_df.filter("kept"), "doc_id") == [
        (5,),
        (5,),
        (5,),
        (6,),
        (2**62,),
        (None,),
    ]


def test_base_checks_fail_just_past_thresholds(spark):
    def make_text_with_repeats(num_unique_words):
        return " ".join(
            [
                *map(str, range(9)),
                *(f"w{i}" for i in range(num_unique_words)),
                *map(str, range(9)),
            ]
        )

    rows = [
        (19, generate_text(0, 19)),
        (20, generate_text(0, 20)),
        (59, make_text_with_repeats(41)),
        (60, make_text_with_repeats(42)),
    ]
    quality_df = evaluate_quality(documents(spark, rows), DecisionList())
    assert collect_sorted_rows(quality_df, "doc_id", "base_failed") == [
        (19, True),
        (20, False),
        (59, True),
        (60, False),
    ]


def generate_noisy_examples(seed, count=3000):
    rng = np.random.default_rng(seed)
    features = {name: rng.random(count) for name in ("x", "y", "z", "noise")}
    true_labels = (features["x"] > 0.8) | (
        (features["y"] <= 0.3) & (features["z"] > 0.6)
    )
    return (
        Examples(features, true_labels ^ (rng.random(count) < 0.02), np.ones(count)),
        true_labels,
    )


def test_sequential_covering_recovers_threshold_and_conjunction_despite_label_noise():
    decision_list = learn_decision_list(generate_noisy_examples(1)[0])
    held_out, true_labels = generate_noisy_examples(2)
    assert {
        frozenset(condition.feature for condition in rule)
        for rule in decision_list.rules[:2]
    } == {
        frozenset("x"),
        frozenset("yz"),
    }
    assert (
        np.mean(
            np.any([held_out.meet(rule) for rule in decision_list.rules], axis=0)
            == true_labels
        )
        > 0.985
    )
    assert decision_list == learn_decision_list(
        generate_noisy_examples(1)[0][np.arange(3000)[::-1]]
    )


def test_first_condition_maximizes_gain():
    examples = generate_noisy_examples(4, 200)[0]

    def compute_gain(condition):
        covered_labels = examples.flagged[examples.meet((condition,))]
        return (
            covered_labels.sum()
            * np.log(covered_labels.mean() / examples.flagged.mean())
            if covered_labels.any()
            else 0
        )

    candidates = (
        Condition(name, above, x)
        for name, xs in examples.features.items()
        for x in xs
        for above in (True, False)
    )
    assert np.isclose(
        compute_gain(grow_rule(examples)[0]), max(map(compute_gain, candidates))
    )


def test_rule_count_and_length_are_limited_only_by_support_and_precision():
    categories = np.arange(800) // 10
    one_hot_examples = Examples(
        {f"x{category}": 1.0 * (categories == category) for category in range(40)},
        categories < 40,
        np.ones(800),
    )
    binary_encoded_examples = Examples(
        {f"x{bit}": 1.0 * (categories >> bit & 1) for bit in range(6)},
        categories == 63,
        np.ones(800),
    )
    assert [len(rule) for rule in learn_decision_list(one_hot_examples).rules] == [
        1
    ] * 40
    assert [
        len(rule) for rule in learn_decision_list(binary_encoded_examples).rules
    ] == [6]


def test_prune_rule_drops_overfitted_condition():
    rule = (Condition("x", True, 0.8), Condition("noise", True, 0.5))
    assert prune_rule(rule, generate_noisy_examples(3)[0]) == rule[:1]


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            (Condition("x", True, 5.0), Condition("y", False, 1.0)),
            (Condition("x", True, 2.0),),
        )
    )
    df = create_small_df(
        spark, [(6.0, 1.0), (6.0, 2.0), (2.0, 0.0)], "x double, y double"
    )
    assert (
        rules.sql()
        == "CASE WHEN x > 5.0D AND y <= 1.0D THEN 1 WHEN x > 2.0D THEN 2 END"
    )
    assert [row[0] for row in df.select(rules.first_match()).collect()] == [1, 2, None]


def test_learned_rules_generalize_to_held_out_labels(spark, larger_data_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, larger_data_dir, name)
        for name in ("documents", "labels")
    )
    quality_df = evaluate_quality(
        docs_df, learn_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out = collect_sorted_rows(
        quality_df.filter("n_words >= 20").join(
            labels_df.filter("doc_id % 2 = 1"), "doc_id"
        ),
        "quality",
        "kept",
    )
    assert np.mean([kept for quality, kept in held_out if quality]) > 0.97
    assert np.mean([kept for quality, kept in held_out if not quality]) < 0.1


def test_quality_query_matches_reference_on_sample(spark, data_dir):
    rules = learn_rules(
        *(
            queries.read_corpus_table(spark, data_dir, name)
            for name in ("documents", "labels")
        )
    ).rules

    def reference_quality(text):
        counts = dict(zip(COUNTS, reference_counts(text), strict=True))
        features = counts | {
            name: counts[numerator] / (counts[denominator] or np.inf)
            for name, (numerator, denominator) in RATIOS.items()
        }
        rule_matches = (
            all(
                (features[condition.feature] > condition.threshold) == condition.above
                for condition in rule
            )
            for rule in rules
        )
        passes_base_checks = (
            counts["n_words"] >= 20
            and 100 * counts["n_repeat_words"] <= 30 * counts["n_words"]
        )
        return *counts.values(), passes_base_checks and not any(rule_matches)

    docs = read_sample_table(data_dir, "documents").to_pylist()
    expected = sort_nulls_last(
        (doc["doc_id"], *reference_quality(doc["text"])) for doc in docs
    )
    assert (
        rules
        and collect_sorted_rows(
            queries.judge_documents(spark, data_dir), "doc_id", *COUNTS, "kept"
        )
        == expected
    )


def test_sample_examples_caps_each_class_and_deduplicates(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id % 50, 30)) for doc_id in range(100)]
    )
    labels_df = spark.range(100).selectExpr("id AS doc_id", "id % 50 < 5 AS bad")
    aggregated_labels_df = aggregate_labels(labels_df, labels_df["bad"])
    weights = Counter(
        collect_sorted_rows(
            sample_examples(docs_df, aggregated_labels_df, 9, 10**6),
            "flagged",
            "weight",
        )
    )
    assert weights == {(True, 1): 5, (False, 5): 9}
    size_capped_sample = collect_sorted_rows(
        sample_examples(docs_df, aggregated_labels_df, 9, 400).filter("NOT flagged"),
        "text",
    )
    assert 200 < sum(len(text) for (text,) in size_capped_sample) <= 400


def test_unusable_labels_and_empty_tables_fall_back_to_base_checks(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels_df = create_small_df(
        spark,
        [(5, 1), (5, None), (None, 0), (99, 0), (1, 0), (1, 1)],
        "doc_id long, quality int",
    )
    assert (
        learn_rules(docs_df, labels_df)
        == learn_rules(docs_df.limit(0), labels_df.limit(0))
        == DecisionList()
    )
    filtered_df = drop_low_quality(docs_df, DecisionList())
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == 6
    assert evaluate_quality(docs_df.limit(0), DecisionList()).collect() == []


def test_save_and_load_preserve_exact_thresholds(store):
    two_condition_rule = Condition("symbols_per_word", True, 0.1 + 0.2), Condition(
        "n_words", False, 40.5
    )
    for rules in (
        DecisionList((two_condition_rule, (Condition("echo_share", True, 1e-9),))),
        DecisionList(),
    ):
        rules.save(store)
        assert DecisionList.load(store) == rules
