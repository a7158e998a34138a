"""Test variable-length integer encoding and lossless round trips through token files."""

import json
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from placegauge.llm import queries
from placegauge.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from placegauge.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import (
    force_large_table_plans,
    collect_sorted_rows,
    read_sample_table,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_last,
    reference_token_ids,
)


def expected_token_ids(text):
    return np.array([*reference_token_ids(queries.EXPORT_TOKENIZER, text), 0], "<u4")


def write(spark, rows, folder, **options):
    write_token_files(
        documents(spark, rows),
        str(folder),
        resolve_tokenizer_path(queries.EXPORT_TOKENIZER),
        0,
        **options,
    )
    return read_token_files(spark, str(folder))


def test_encodes_lengths_in_control_bytes_and_values_in_data_bytes():
    control, data = encode_values(np.array([255, 256, 2**16, 2**32 - 1, 7]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 255, 255, 255, 255, 7, 0, 0, 0]


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_encode_decode_round_trip(values):
    assert (
        decode_values(*encode_values(np.array(values)), len(values)).tolist() == values
    )


def test_edge_case_rows_round_trip_in_order_across_multiple_files(spark, tmp_path):
    with force_large_table_plans(spark):
        stored_rows = collect_sorted_rows(
            write(spark, EDGE_CASE_ROWS, tmp_path / "tokens"),
            "start",
            "n_tokens",
            "doc_id",
            "ids",
        )
    assert sort_nulls_last(row[2:] for row in stored_rows) == sort_nulls_last(
        (doc_id, expected_token_ids(text).tobytes()) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [(row[2],) for row in stored_rows] == sort_nulls_last(
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [row[0] for row in stored_rows] == [
        0,
        *np.cumsum([len(row[3]) // 4 for row in stored_rows])[:-1],
    ]

    token_counts = Counter(
        np.concatenate(
            [expected_token_ids(text) for _, text in EDGE_CASE_ROWS]
        ).tolist()
    )
    manifest = json.loads((tmp_path / "tokens/_manifest.json").read_text())
    file_sizes = [path.stat().st_size for path in tmp_path.glob("tokens/*.tokens")]
    assert manifest["ids_by_rank"] == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert len(file_sizes) > 1 and sum(file_sizes) < 1.4 * token_counts.total()


def test_rolls_over_to_new_file_at_size_limit(spark, tmp_path):
    rows = [(doc_id, f"entry {doc_id} " * (1 + doc_id % 40)) for doc_id in range(400)]
    stored_rows = write(
        spark, rows[::-1], tmp_path / "tokens", file_bytes=1500
    ).collect()
    offsets = np.cumsum(
        [0, *(len(expected_token_ids(text)) for _, text in rows)]
    ).tolist()
    expected = [
        (doc_id, offsets[doc_id], expected_token_ids(text).tobytes())
        for doc_id, text in rows
    ]
    assert (
        sorted((row.doc_id, row.start, bytes(row.ids)) for row in stored_rows)
        == expected
    )
    file_sizes = [path.stat().st_size for path in tmp_path.glob("tokens/*.tokens")]
    assert len(file_sizes) > 8 and max(file_sizes) < 3 * 1500


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write(spark, [], tmp_path / "tokens").collect() == []


def test_truncated_file_raises(spark, tmp_path):
    stored_df = write(spark, EDGE_CASE_ROWS[4:5], tmp_path / "tokens")
    (path,) = tmp_path.glob("tokens/*.tokens")
    # Deliberately corrupt the file by dropping its last byte.
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut short"):
        stored_df.collect()


def test_export_query_round_trips_sample(spark, data_dir):
    expected, offset = [], 0
    for doc in read_sample_table(data_dir, "documents").sort_by("doc_id").to_pylist():
        token_ids = expected_token_ids(doc["text"])
        expected.append((doc["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert collect_sorted_rows(queries.export_tokens(spark, data_dir)) == expected
