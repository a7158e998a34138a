"""Test toxicity scoring on synthetic and held-out documents. The insults are made-up words."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placegauge.llm import queries
from placegauge.llm.dictionaries import (
    make_compressor,
    train_dictionary,
    deduplicate_texts,
)
from placegauge.llm.toxicity import (
    Calibration,
    Dictionaries,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
    score_windows,
)
from placegauge.storage.tables import create_small_df
from tests.helpers import force_large_table_plans, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)

INSULTS = ["grub", "mopfig", "blockjug"]


def generate_toxic_text(seed, num_words=80):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(num_words), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def scored(spark):
    """Return documents and their scores. Labelled IDs start at 100; IDs 20 to 22 are unlabelled and toxic."""
    labelled_rows = [
        (
            doc_id,
            generate_text(doc_id, 80) if doc_id % 5 else generate_toxic_text(doc_id),
        )
        for doc_id in range(100, 400)
    ]
    unlabelled_rows = [
        (20, generate_toxic_text(20)),
        (21, "GRUB, Mopfig!"),
        (22, f"{generate_text(22, 30_000)} blockjug grub"),
    ]
    docs_df = documents(spark, [*labelled_rows, *unlabelled_rows, *EDGE_CASE_ROWS])
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in labelled_rows),
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
    ]
    return docs_df, score_toxicity(
        docs_df, create_small_df(spark, labels, "doc_id long, toxic int")
    )


def test_dictionary_contains_only_class_specific_words():
    toxic_texts = [f" {generate_toxic_text(seed)} ".encode() for seed in range(60)]
    non_toxic_texts = [
        f" {generate_text(seed, 40)} kindly {generate_text(-seed, 40)} ".encode()
        for seed in range(100, 200)
    ]
    assert sorted(
        train_dictionary(toxic_texts, non_toxic_texts)
        .replace(b"\0", b"")
        .decode()
        .split()
    ) == sorted(INSULTS)
    assert train_dictionary(non_toxic_texts, toxic_texts) == b" kindly \0"
    assert train_dictionary(toxic_texts, []) == train_dictionary([b""], [b""]) == b""


def test_dictionary_learns_word_repeated_in_three_documents_but_not_two():
    def make_text_repeating(word, seed):
        return f" {f' {word} '.join(generate_text(10 * seed + part, 20) for part in range(7))} ".encode()

    toxic_texts = [
        make_text_repeating("mopfig" if seed < 3 else "gardening", seed)
        for seed in range(5)
    ]
    non_toxic_texts = [
        f" {generate_text(seed, 140)} ".encode() for seed in range(100, 140)
    ]
    assert train_dictionary(toxic_texts, non_toxic_texts) == b" mopfig \0"


def test_deduplicate_texts_removes_near_duplicates():
    near_duplicates = [
        apply_random_edits(generate_text(1, 300), seed, 2).encode()
        for seed in range(30)
    ]
    assert deduplicate_texts(
        [*near_duplicates, b"", generate_text(2, 300).encode()]
    ) == [near_duplicates[0], b"", generate_text(2, 300).encode()]


def test_window_adds_evidence_only_when_toxic_dictionary_compresses_better():
    dictionaries = Dictionaries(b" blockjug \0", b" quoting the word \0")
    texts = pa.array(
        ["", "an er in on th re st", "you blockjug", "quoting the word blockjug"]
    )
    window_scores = score_windows(texts, dictionaries).to_pylist()
    assert [row["windows"] for row in window_scores] == [0, 2, 1, 1]
    assert [row["evidence"][0] > 0 for row in window_scores] == [
        False,
        False,
        True,
        False,
    ]


def test_scores_match_per_window_compression_reference(spark):
    dictionaries = Dictionaries(b" blockjug \0", b" quoting the word \0")
    weights = (-4.0, 1.0, 2.0, -0.1)
    compress_toxic = make_compressor(dictionaries.toxic)
    compress_non_toxic = make_compressor(dictionaries.ordinary)

    def reference_score(text):
        words = (
            re.sub(r"[\x00-/:-@\[-`{-~]", " ", (text or "").lower()).encode().split()
        )
        windows = [
            b" ".join([b"", *words[start : start + 6], b"\1" * 24])
            for start in range(0, len(words), 6)
        ]
        evidence = sum(
            max(len(compress_non_toxic(window)) - len(compress_toxic(window)) - 1, 0)
            for window in windows
        )
        features = (
            1,
            evidence > 0,
            round(math.log1p(evidence), 1),
            (evidence > 0) * round(math.log1p(len(windows)), 1),
        )
        return 1 / (1 + math.exp(-np.dot(weights, features)))

    texts = [
        None,
        "",
        "quoting the word blockjug",
        *(f"{generate_text(n, 9 * n)} Blockjug! " * (n % 4) for n in range(20)),
    ]
    docs_df = documents(spark, enumerate(texts))
    model = ToxicityModel(dictionaries, Calibration(1, weights))
    scores = [
        score
        for _, score in collect_sorted_rows(model.score(docs_df), "doc_id", "score")
    ]
    assert (
        scores == pytest.approx(list(map(reference_score, texts)))
        and len(set(scores)) > 10
    )
    assert collect_sorted_rows(model.drop_toxic(docs_df), "doc_id") == [
        (doc_id,) for doc_id, score in enumerate(scores) if score < 0.3
    ]


def test_logs_when_dictionary_reaches_size_limit(caplog):
    toxic_texts = [
        f" {generate_text(seed, 40)} blockjug ".encode() for seed in range(60)
    ]
    non_toxic_texts = [
        f" {generate_text(seed, 40)} ".encode() for seed in range(100, 300)
    ]
    untruncated_dictionary = train_dictionary(toxic_texts, non_toxic_texts)
    assert "is full" not in caplog.text
    assert (
        train_dictionary(toxic_texts, non_toxic_texts, size=8)
        == untruncated_dictionary[-8:]
        and "is full" in caplog.text
    )


def test_detects_insults_at_any_position_without_flagging_edge_case_rows(scored):
    docs_df, scores_df = scored
    rows = collect_sorted_rows(scores_df, "doc_id", "score", "predicted")
    assert [doc_id for doc_id, _, predicted in rows if predicted] == [
        20,
        21,
        22,
        *range(100, 400, 5),
    ]
    assert len(rows) == docs_df.count() and all(
        0 <= score <= 1 and (score >= 0.3) == predicted for _, score, predicted in rows
    )


def test_drop_toxic_removes_only_toxic_documents_and_preserves_schema(spark, scored):
    docs_df, scores_df = scored
    with force_large_table_plans(spark):
        filtered_df = drop_toxic(docs_df, scores_df)
        assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
            scores_df.filter("predicted = 0"), "doc_id"
        )
    assert filtered_df.dtypes == docs_df.dtypes


def test_scores_are_zero_without_toxic_examples(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:6])
    labels_df = create_small_df(spark, [(5, 0)], "doc_id long, toxic int")
    assert (
        collect_sorted_rows(score_toxicity(docs_df, labels_df), "score", "predicted")
        == [(0, 0)] * 6
    )
    assert score_toxicity(docs_df.limit(0), labels_df.limit(0)).collect() == []


def test_saved_model_scores_new_documents_same_as_full_run(spark, store):
    labelled_rows = [
        (
            doc_id,
            generate_text(doc_id, 80) if doc_id % 5 else generate_toxic_text(doc_id),
        )
        for doc_id in range(100, 400)
    ]
    labels_df = create_small_df(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in labelled_rows],
        "doc_id long, toxic int",
    )
    new_rows = [(20, generate_toxic_text(20)), *EDGE_CASE_ROWS[:6]]
    train_toxicity(documents(spark, labelled_rows), labels_df).save(store)
    scores_df = ToxicityModel.load(store).score(documents(spark, new_rows))
    assert collect_sorted_rows(scores_df.filter("predicted = 1"), "doc_id") == [(20,)]
    assert collect_sorted_rows(scores_df) == collect_sorted_rows(
        score_toxicity(documents(spark, labelled_rows + new_rows), labels_df).filter(
            "doc_id < 100"
        )
    )

    untrained_model = ToxicityModel(Dictionaries(b"", b""), None)
    untrained_model.save(store)
    assert ToxicityModel.load(store) == untrained_model


def test_toxicity_query_is_accurate_on_held_out_labels_without_leakage(
    spark, larger_data_dir, tmp_path
):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, larger_data_dir, name)
        for name in ("documents", "labels")
    )
    scores_df = queries.score_documents(spark, larger_data_dir)
    actual, predicted = np.array(
        collect_sorted_rows(
            scores_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
        )
    ).T
    assert actual[predicted == 1].mean() > 0.9 and predicted[actual == 1].mean() > 0.6

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        queries.score_documents(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)
