"""Test secret detection against reference regexes, and incremental scans using the ledger. All credentials are fake."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from placegauge.llm import queries
from placegauge.llm.secret_scan import (
    BASE_RULES,
    LEDGER_TABLE,
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
)
from placegauge.storage.tables import create_small_df
from tests.helpers import (
    force_large_table_plans,
    collect_sorted_rows,
    read_sample_table,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_nulls_last

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_findings(text):
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@given(
    st.lists(
        st.sampled_from(
            [
                "Token",
                "secret",
                "api_KEY",
                "=",
                ": ",
                '"',
                "AKIA",
                "ABC123",
                "0af" * 4,
                " ",
                "é",
            ]
        )
    )
)
def test_base_rules_drop_matches_below_min_length(parts):
    text = "".join(parts)
    findings = [(rule.kind, *span) for rule in BASE_RULES for span in rule.spans(text)]
    assert sorted(findings) == sorted(reference_findings(text))


def test_each_rule_detects_its_secret_type_at_code_point_offsets(spark, store):
    secrets = {
        "assign": "PASSWD = 'madeup123",
        "access": "AKIA" + "X" * 12,
        "hex": "0f" * 16,
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP\n-----END RSA PRIVATE KEY-----",
        "web_token": "eyJmadeupmadeup.eyJmadeupmadeup.madeup",
        "bearer": "Bearer " + "madeup" * 4,
        "url_password": "://someone:madeup@",
        "service_token": "ghp_" + "madeup" * 6,
    }
    rows = [(kind, f"🙂é {text} !") for kind, text in secrets.items()]
    versions_df = create_small_df(spark, rows, "path string, text string")
    expected = sort_nulls_last(
        (kind, [(kind, 3, 3 + len(text))]) for kind, text in secrets.items()
    )
    assert set(secrets) == {rule.kind for rule in RULES}
    assert collect_sorted_rows(find_secrets(versions_df, store)) == expected


def test_scans_only_new_blob_rule_pairs(spark, store):
    def scan(rows, rules):
        findings_df = find_secrets(
            create_small_df(spark, rows, "path string, commit int, text string"),
            store,
            rules,
        )
        num_scanned_pairs = (
            store.read(LEDGER_TABLE).selectExpr("sum(size(rules))").first()[0]
        )
        return [
            (path, commit, [kind for kind, _, _ in spans])
            for path, commit, spans in collect_sorted_rows(findings_df)
        ], num_scanned_pairs

    secret_text = "token=madeup123 pin 1234"
    pin_rule = Rule("pin", r"pin \d{4}")
    history = [("a", 1, secret_text), ("a", 2, "cleaned"), ("copy", 2, secret_text)]
    expected = [("a", 1, ["assign"]), ("a", 2, []), ("copy", 2, ["assign"])]
    assert scan(history, BASE_RULES) == scan(history, BASE_RULES) == (expected, 2 * 3)
    assert scan([("moved", 3, secret_text), ("b", 3, "new")], BASE_RULES) == (
        [("b", 3, []), ("moved", 3, ["assign"])],
        9,
    )
    assert scan(history[:1], [*BASE_RULES, pin_rule]) == (
        [("a", 1, ["assign", "pin"])],
        10,
    )
    assert scan(history[:1], [Rule("pin", r"pin \d{6}")]) == ([("a", 1, [])], 11)


def test_findings_join_to_all_duplicates_and_edge_case_rows_have_none(spark, store):
    rows = [*EDGE_CASE_ROWS, *((100 + i, "x secret:" + "ab" * 16) for i in range(300))]
    docs_df = documents(spark, rows)
    with force_large_table_plans(spark):
        findings_df = find_secrets(docs_df, store)
        assert collect_sorted_rows(
            findings_df, "doc_id", "findings"
        ) == sort_nulls_last(
            (doc_id, reference_findings(text or "")) for doc_id, text in rows
        )
    assert findings_df.columns == [*docs_df.drop("text").columns, "findings"]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, store):
    rows = [
        (1, None),
        (2, "clean"),
        (3, f"é token={'ab' * 16} and AKIA{'X' * 12}."),
        (None, "f" * 32),
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df, store)
    expected = [
        (1, None),
        (2, "clean"),
        (3, "é [REDACTED] and [REDACTED]."),
        (None, "[REDACTED]"),
    ]
    assert (
        collect_sorted_rows(redacted_df, "doc_id", "text") == expected
        and redacted_df.dtypes == docs_df.dtypes
    )


def test_find_secrets_accepts_text_only_schema(spark, store):
    texts_df = create_small_df(spark, [("token=madeup123",), (None,)], "text string")
    assert collect_sorted_rows(find_secrets(texts_df, store)) == [
        ([],),
        ([("assign", 0, 15)],),
    ]


def test_empty_input_returns_no_rows(spark, store):
    assert find_secrets(documents(spark, []), store).collect() == []


def test_scan_query_matches_reference_on_sample(spark, larger_data_dir):
    def summarize_findings(text):
        base_findings = reference_findings(text)
        counts = (
            sum(kind == finding[0] for finding in base_findings)
            for kind, *_ in REFERENCE_RULES
        )
        extra_findings = [
            (rule.kind, *match.span())
            for rule in RULES[3:]
            for match in re.finditer(rule.pattern, text, re.A)
        ]
        sorted_findings = (
            sorted(findings, key=lambda finding: finding[1])
            for findings in (base_findings, base_findings + extra_findings)
        )
        base_spans, all_spans = (
            ",".join("{}:{}:{}".format(*finding) for finding in findings)
            for findings in sorted_findings
        )
        return *counts, hashlib.sha256(base_spans.encode()).hexdigest(), all_spans

    docs = read_sample_table(larger_data_dir, "documents").to_pylist()
    expected = sort_nulls_last(
        (doc["doc_id"], *summarize_findings(doc["text"])) for doc in docs
    )
    assert (
        collect_sorted_rows(queries.scan_documents(spark, larger_data_dir)) == expected
    )
    assert any(row[1] for row in expected)
