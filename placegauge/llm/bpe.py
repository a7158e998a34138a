"""Byte-level BPE encoding and decoding from a merge ranks file, matching the output of ``tiktoken``.

Both are a single scan with no shuffle. Each worker encodes a word once, in O(n log n) of its length, and caches it.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from placegauge.llm.texts import (
    limit_arrow_batch_size,
    apply_text_kernel,
    cache_per_worker,
)
from placegauge.llm.tokenizing import CHUNK_BYTES, WordCache

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNRANKED = 1 << 24

# Pieces of at least this length use typed arrays, which are slower than lists but need a quarter of the memory.
_LONG_PIECE_BYTES = 1024


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair (leftmost on ties) until no merge applies, and return the token ids.

    Each part is identified by the position of its first byte. Its segment tree leaf holds ``rank * size + position``
    for the pair it forms with the next remaining part, so the root gives the next merge. A merge updates three
    leaves: those of the pair's left part, its right part, and the preceding part.
    """
    size, get_rank = len(piece), ranks.get
    no_pair = _UNRANKED * size
    make_array = list if size < _LONG_PIECE_BYTES else partial(array, "q")
    tree = make_array([no_pair]) * (2 * size)
    for i in range(size - 1):
        tree[size + i] = get_rank(piece[i : i + 2], _UNRANKED) * size + i
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update_leaf(position: int, rank: int) -> None:
        node = size + position
        min_key = rank * size + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            if (sibling_key := tree[node ^ 1]) < min_key:
                min_key = sibling_key
            node >>= 1

    next_start = make_array(range(1, size + 1))
    prev_start = make_array(range(-1, size))
    while tree[1] < no_pair:
        start = tree[1] % size
        right_start = next_start[start]
        end = next_start[start] = next_start[right_start]
        prev_start[end] = start
        update_leaf(
            start,
            (
                get_rank(piece[start : next_start[end]], _UNRANKED)
                if end < size
                else _UNRANKED
            ),
        )
        update_leaf(right_start, _UNRANKED)
        if start:
            update_leaf(
                prev_start[start], get_rank(piece[prev_start[start] : end], _UNRANKED)
            )

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Read merge ranks from a file with a Base64-encoded token and its rank on each line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _UNRANKED
    ):
        raise ValueError(
            f"{path} must rank every single byte, and have ranks below {_UNRANKED:,}"
        )
    return ranks


class Codec:
    """BPE encoder and decoder for Arrow arrays, using a single vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = PATTERN) -> None:
        # Regex engines use different Unicode versions to classify letters. This engine matches ``tiktoken``.
        self._ranks = ranks
        self._splitter = Split(Regex(pattern), "removed", invert=True)
        self._cache = WordCache(lambda words: map(self._encode_word, words))
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for match, _ in self._splitter.pre_tokenize_str(word):
            piece = match.encode()
            ids += (
                [self._ranks[piece]]
                if piece in self._ranks
                else merge_bytes(piece, self._ranks)
            )
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        ids, offsets = self._cache.encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it is null or contains a null or unknown id."""
        ids = encoded.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = pc.subtract(encoded.offsets, encoded.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=encoded.is_null()), b""
        )


def _broadcast_codec(
    spark: SparkSession, ranks_path: str, pattern: str = PATTERN
) -> Callable[[], Codec]:
    return cache_per_worker(
        spark, lambda ranks: Codec(ranks, pattern), read_ranks(ranks_path)
    )


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = PATTERN, decode: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``. With ``decode``, also return the round-tripped ``decoded`` bytes.

    Each pattern match is merged independently, and there are no special tokens. Null and empty texts yield no ids,
    and long texts and words are not truncated. Rows with a null ``doc_id`` and duplicate rows are encoded normally,
    other columns are ignored, and empty input produces empty output.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path, pattern)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        columns = {"ids": get_codec().encode(texts)}
        if decode:
            columns["decoded"] = get_codec().decode(columns["ids"])
        return pa.record_batch(columns).to_struct_array()

    schema = "ids array<int>, decoded binary" if decode else "ids array<int>"
    encoded = apply_text_kernel(docs, encode_batch, schema, CHUNK_BYTES)
    return docs.select("doc_id", encoded.alias("coded")).select("doc_id", "coded.*")


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The result is valid UTF-8 if the ids encode a complete text, and null if any id is null or out of vocabulary.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, ranks_path)
    limit_arrow_batch_size(encoded_df.sparkSession)

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return encoded_df.withColumn("decoded", decode_udf("ids"))
