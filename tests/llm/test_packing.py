"""Tests for packing plans and the lossless round trip of tokens through packed sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placegauge.llm import queries
from placegauge.llm.packing import (
    build_sequences,
    split_into_pieces,
    pack_pieces,
    shortest_pack_first,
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


def check_sequence_lengths(packed_df, capacity):
    """Assert that sequence IDs and offsets are contiguous and within capacity, and return each token count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert (
        list(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return list(end_offsets.values())


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*reference_token_ids(queries.PACKING_TOKENIZER, text), 2], "<u4"
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


def test_pieces_are_assigned_to_shortest_sequences_first():
    patterns = shortest_pack_first({7: 2, 6: 3, 3: 4, 1: 1}, 10)
    assert {pattern.contents: pattern.count for pattern in patterns} == {
        ((7, 1), (3, 1)): 1,
        ((7, 1), (1, 1)): 1,
        ((6, 1), (3, 1)): 3,
    }


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20) | st.integers(1, 10**12)))
def test_plan_packs_each_piece_once_with_bounded_pattern_count(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    num_sequences = 0
    for pattern in sorted(patterns, key=lambda pattern: pattern.first):
        assert (
            pattern.first == num_sequences
            and pattern.used == sum(a * b for a, b in pattern.contents) <= 32
        )
        packed_counts.update(
            {length: copies * pattern.count for length, copies in pattern.contents}
        )
        num_sequences += pattern.count
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)
    assert sum(pattern.count for pattern in patterns if pattern.used <= 16) <= 1


def test_assignments_match_sequential_packing(spark):
    lengths, sequences = np.random.default_rng(0).integers(1, 41, 400).tolist(), []
    for length, remaining in sorted(Counter(lengths).items(), reverse=True):
        while (
            remaining
            and sequences
            and sum(shortest := min(sequences, key=sum)) + length <= 40
        ):
            shortest.append(length)
            remaining -= 1
        sequences += [
            [length] * min(40 // length, unassigned)
            for unassigned in range(remaining, 0, -(40 // length))
        ]
    expected = [
        (seq_id, sum(seq[:i]), seq[i])
        for seq_id, seq in enumerate(sequences)
        for i in range(len(seq))
    ]
    packed_df = pack_pieces(spark.createDataFrame(zip(lengths), "length long"), 40)
    assert collect_sorted_rows(packed_df, "sequence_id", "offset", "length") == expected


def test_edge_case_rows_round_trip_through_sequences(spark):
    pieces = split_into_pieces(
        documents(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        2,
        256,
    )
    packed_df = pack_pieces(pieces, 256)
    expected = sort_nulls_last(expected_pieces(EDGE_CASE_ROWS, 256))
    assert (
        collect_sorted_rows(packed_df, "doc_id", "start", "doc_tokens", "ids")
        == expected
    )
    unpacked = []
    for _, ids, doc_ids, lengths in build_sequences(packed_df, 9, 256).collect():
        *parts, padding = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        assert padding.tolist() == [9] * (256 - sum(lengths))
        unpacked += zip(doc_ids, map(bytes, parts))
    assert sort_nulls_last(unpacked) == sort_nulls_last(
        (piece[0], piece[3]) for piece in expected
    )


def test_skewed_lengths_pack_densely_regardless_of_partitioning(spark):
    pieces = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id % 100 + 1, 10) AS length", "'old' AS offset"
    )
    with force_large_table_plans(spark):
        packed_df = pack_pieces(pieces, 100)
        assert np.mean(check_sequence_lengths(packed_df, 100)) > 95
        assert collect_sorted_rows(packed_df) == collect_sorted_rows(
            pack_pieces(pieces.repartition(5), 100)
        )
    assert packed_df.columns == ["id", "length", "sequence_id", "offset"]


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    packed_df = pack_pieces(
        split_into_pieces(
            documents(spark, []), resolve_tokenizer_path(queries.PACKING_TOKENIZER), 2
        )
    )
    assert packed_df.count() == build_sequences(packed_df, 0).count() == 0
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(spark.sql("SELECT 9 AS length"), 8)


def test_pack_documents_matches_reference_with_little_padding(spark, larger_data_dir):
    packed_df = queries.pack_documents(spark, larger_data_dir)
    docs = read_sample_table(larger_data_dir, "documents")
    pieces = expected_pieces(
        zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()), 4096
    )
    expected = sort_nulls_last((*piece[:3], zlib.crc32(piece[3])) for piece in pieces)
    assert (
        collect_sorted_rows(packed_df, "doc_id", "start", "doc_tokens", "ids_crc32")
        == expected
    )
    assert np.mean(check_sequence_lengths(packed_df, 4096)) > 0.985 * 4096
