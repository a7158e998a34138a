"""Tests for the fill-in-the-middle transform and its round trip, checked against a pure-Python reference."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from placegauge.llm import queries
from placegauge.llm.fill_in_middle import (
    CHARACTER_PATTERN,
    LINE_PATTERN,
    FimConfig,
    fill_in_middle,
    restore_text,
)
from tests.helpers import collect_sorted_rows, read_sample_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_nulls_last, generate_text

RESULT_COLUMNS = ("units", "form", "prefix_chars", "middle_chars", "output")


def reference_fim_transform(doc_id, text, config=FimConfig()):
    text, (prefix_token, middle_token, suffix_token) = text or "", config.sentinels
    units = re.findall(config.unit, text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    random_ints = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(token in text for token in config.sentinels)
        or random_ints[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in random_ints[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if random_ints[3] % 100 < config.suffix_first_percent:
        form = "spm"
        context = suffix_token + suffix + prefix_token + prefix
    else:
        form = "psm"
        context = prefix_token + prefix + suffix_token + suffix
    return len(units), form, len(prefix), len(middle), context + middle_token + middle


# Synthetic regex and replacement edge cases: sentinels, partial sentinels, backreferences and rare line endings.
EDGE_CASE_TEXTS = [
    "a <M> b",
    "< P> <S <",
    "M> x <P",
    "$1 \\1 %s \\",
    "a\u2028b \x85 c\n",
    " lead and trail \r\n",
    "🙂 🙂🙂 é",
]


@pytest.mark.parametrize(
    "rules",
    [
        FimConfig(),
        FimConfig(percent=100, suffix_first_percent=50, seed=1),
        FimConfig(percent=100, unit=LINE_PATTERN, sentinels=("[$1\\]", "[m]", "[%s]")),
        FimConfig(percent=100, suffix_first_percent=0, unit=CHARACTER_PATTERN),
    ],
    ids=["default", "all", "lines", "characters"],
)
def test_examples_match_reference_and_round_trip(spark, rules):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS * 12, 100),
        (11, generate_text(5, 300_000)),
        (12, "x" + " " * 200_000),
    ]
    examples = fill_in_middle(documents(spark, rows), rules)
    examples = examples.withColumn(
        "back", restore_text(F.col("output"), F.col("form"), rules)
    )
    expected = [
        (doc_id, *reference_fim_transform(doc_id, text, rules), text or "")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        examples, "doc_id", *RESULT_COLUMNS, "back"
    ) == sort_nulls_last(expected)


def test_preserves_other_columns_and_avoids_shuffles_and_python_udfs(spark, data_dir):
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {"Form": F.lit(1), "draws": F.lit(2)}
    )
    examples = fill_in_middle(docs)
    assert examples.columns == [*docs.drop("Form").columns, *RESULT_COLUMNS]
    assert collect_sorted_rows(
        examples, "doc_id", "text", "row", "draws"
    ) == collect_sorted_rows(docs, "doc_id", "text", "row", "draws")
    assert fill_in_middle(docs.limit(0)).collect() == []
    plan = (
        queries.infill_documents(spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("regexp_extract_all") == 1
    )


@pytest.mark.parametrize(
    "sentinels",
    [("a", "a", "b"), ("||", "<m>", "<s>"), ("<p", "p>", "<s>"), ("", "a", "b")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="ambiguous"):
        FimConfig(sentinels=sentinels)


def test_infill_documents_matches_reference(spark, larger_data_dir):
    expected = []
    for doc in read_sample_table(larger_data_dir, "documents").to_pylist():
        *metadata, output = reference_fim_transform(doc["doc_id"], doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest() for text in (output, doc["text"])
        )
        expected.append((doc["doc_id"], *metadata, *digests))
    assert collect_sorted_rows(
        queries.infill_documents(spark, larger_data_dir)
    ) == sort_nulls_last(expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
