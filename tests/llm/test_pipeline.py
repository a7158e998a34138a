"""End-to-end tests for the corpus pipeline and the CLI."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from placegauge.llm.__main__ import main
from placegauge.llm.queries import PACKING_TOKENIZER
from placegauge.llm.secret_scan import LEDGER_TABLE
from placegauge.storage.store import Store
from tests.helpers import collect_sorted_rows, read_sample_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_nulls_last,
    reference_token_ids,
    generate_text,
)


def write_corpus_dir(folder, docs, labels):
    pq.write_table(docs, folder / "documents.parquet")
    pq.write_table(labels, folder / "labels.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, larger_data_dir, tmp_path):
    # Synthetic documents: toxic text, low-quality text, a near-duplicate pair and a leaked password.
    injected_docs = {
        5001: f"{generate_text(11, 90)} you stupid pathetic idiot",
        5002: generate_text(12, 90).replace(" ", "### "),
        5003: generate_text(13, 200),
        5004: apply_random_edits(generate_text(13, 200), 0, 1),
        5005: f"{generate_text(14, 90)} password=madeup1234",
    }
    sample = read_sample_table(larger_data_dir, "documents")
    extra_rows = [
        *injected_docs.items(),
        *((doc_id and doc_id + 6000, text) for doc_id, text in EDGE_CASE_ROWS),
    ]
    docs = pa.concat_tables(
        [
            sample,
            pa.Table.from_pylist(
                [{"doc_id": k, "text": t} for k, t in extra_rows], sample.schema
            ),
        ]
    )
    docs = docs.append_column("row", pa.array(range(docs.num_rows)))
    corpus_dir = write_corpus_dir(
        tmp_path, docs, read_sample_table(larger_data_dir, "labels")
    )

    pieces = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")
    store = Store(spark, f"{corpus_dir}/out")
    stage_outputs = [store.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(df.columns == docs.column_names for df in stage_outputs)
    retained_ids = [
        [
            doc_id
            for (doc_id,) in collect_sorted_rows(df, "doc_id")
            if doc_id in injected_docs
        ]
        for df in stage_outputs
    ]
    assert retained_ids == [
        [5002, 5003, 5004, 5005],
        [5003, 5004, 5005],
        [5003, 5005],
        [5003, 5005],
    ]

    cleaned = collect_sorted_rows(stage_outputs[-1], "doc_id", "text", "n_chars")
    redacted = f"{generate_text(14, 90)} [REDACTED]"
    assert (5005, redacted, len(redacted)) in cleaned and len(
        cleaned
    ) > 0.6 * sample.num_rows
    token_counts = [
        (doc_id, len(reference_token_ids(PACKING_TOKENIZER, text)) + 1)
        for doc_id, text, _ in cleaned
    ]
    assert collect_sorted_rows(
        pieces.groupBy("doc_id", "doc_tokens").sum("length").drop("doc_tokens")
    ) == sort_nulls_last(token_counts)
    unpacked = []
    for _, ids, doc_ids, lengths in store.read(corpus_pipeline.SEQUENCES).collect():
        unpacked += zip(
            doc_ids, map(bytes, np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)))
        )
    assert sort_nulls_last(unpacked) == collect_sorted_rows(pieces, "doc_id", "ids")
    assert (
        5005,
        np.array(
            [*reference_token_ids(PACKING_TOKENIZER, redacted), 2], "<u4"
        ).tobytes(),
    ) in unpacked

    ledger_versions = store.versions(LEDGER_TABLE)
    rerun_df = corpus_pipeline.redact_secrets(
        spark, stage_outputs[-2], corpus_dir, store
    )
    assert (
        collect_sorted_rows(rerun_df, "doc_id", "text", "n_chars") == cleaned
        and store.versions(LEDGER_TABLE) == ledger_versions != []
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("quality_rules", [0, 1, 2, 3, 9, 10, 12, 13]),
        ("near_duplicates", [1, 2, 5, 7, 9]),
        ("secret_scans", []),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, dropped):
    pq.write_table(
        pa.table({"doc_id": [5, 6], "quality": [1, None], "toxic": [None, 0]}),
        tmp_path / "labels.parquet",
    )
    docs = documents(spark, EDGE_CASE_ROWS)
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in dropped]
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    if name == "secret_scans":
        # A long run of a single letter in a-f is detected as a hex key.
        expected[12] = 9, "[REDACTED]"
    if name == "packing":
        assert collect_sorted_rows(
            result.filter("start = 0"), "doc_id"
        ) == sort_nulls_last(row[:1] for row in expected)
    else:
        assert (
            collect_sorted_rows(result, "doc_id", "text") == sort_nulls_last(expected)
            and result.dtypes == docs.dtypes
        )


def test_empty_tables_pass_through_all_stages(spark, data_dir, tmp_path):
    corpus_dir = write_corpus_dir(
        tmp_path,
        *(read_sample_table(data_dir, name)[:0] for name in ("documents", "labels")),
    )
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []


def test_interrupted_run_resumes_without_reusing_stale_output(
    spark, data_dir, tmp_path, monkeypatch
):
    calls = []

    def run_pipeline(increments, resume):
        def make_stage(name, increment):
            def stage(spark, docs, sf_dir):
                calls.append(name)
                if increment is None:
                    raise InterruptedError
                return docs.selectExpr(f"doc_id + {increment} AS doc_id")

            return name, stage

        calls.clear()
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_stage, "abc", increments))
        )
        return collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir, str(tmp_path), resume)
        )

    baseline = run_pipeline([0, 0, 0], resume=True)
    with pytest.raises(InterruptedError):
        run_pipeline([1, None, 100], resume=False)
    resumed = run_pipeline([1, 10, 100], resume=True)
    assert calls == ["b", "c"] and resumed == [
        (doc_id + 111,) for (doc_id,) in baseline
    ]
    assert run_pipeline([None] * 3, resume=True) == resumed and calls == []


def test_cli_runs_query(spark, data_dir, tmp_path):
    main(
        [
            "archive_pages",
            data_dir,
            "--out-dir",
            str(tmp_path / "warc"),
            "--save",
            str(tmp_path / "rows"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "rows")).count()
        == read_sample_table(data_dir, "pages").num_rows
    )
    assert list(tmp_path.glob("warc/*.warc.gz"))
    with pytest.raises(SystemExit):
        main(["--help"])
