"""Text tokenization with a per-worker cache that avoids re-tokenizing words."""

from __future__ import annotations

import os
import string
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from placegauge.llm.texts import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    cache_per_worker,
    slices_by_size,
)

# Each chunk scans the whole word cache once, so chunks are larger here than elsewhere.
CHUNK_BYTES = 4 << 20
MAX_CACHE_BYTES = 64 << 20
_NEW_WORD_BYTES = 1 << 17

# Synthetic input that detects whether a tokenizer special-cases the start, end or middle of a text.
_PROBE_TEXT = (
    "It's  a probe, of New York:\n\n don't re-split snake_case x1 café. [a] <b> "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _build_letter_ending_table() -> np.ndarray:
    """Build a lookup table, indexed by a text's last two bytes, of whether the text ends in a letter.

    Only letters that remain letters after normalization and lowercasing are included.
    """
    table = np.zeros((256, 256), bool)
    for letter in map(chr, range(0x800)):
        if (
            unicodedata.ucd_3_2_0.category(letter) in ("Lu", "Ll")
            and letter.lower().isalpha()
        ):
            *lead_bytes, last_byte = letter.encode()
            table[lead_bytes or slice(None), last_byte] = True
    return table


class WordCache:
    """Encodes texts word by word, caching up to ``max_bytes`` of words and their token ids.

    Texts are split between a letter and an ASCII non-letter, and between ASCII punctuation or a digit and a space,
    so a word doesn't need a separate cache entry for each preceding punctuation mark. The pre-tokenizer patterns of
    byte-level and word-level BPE never match across these boundaries. If the probe text shows that an encoder does,
    the cache falls back to encoding whole texts.
    """

    def __init__(
        self,
        encode_batch: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._encode_all = encode_batch
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        self._ends_in_letter = _build_letter_ending_table()
        self._is_sign = np.isin(
            np.arange(256), list(f"{string.punctuation}{string.digits}".encode())
        )
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != list(
            *encode_batch([_PROBE_TEXT])
        ):
            self._ends_in_letter[:] = self._is_sign[:] = False

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = byte_view(texts)
        word_boundaries = self._cuts(data, text_offsets)
        dict_encoded = binary_array(data, word_boundaries).dictionary_encode()
        ids, word_offsets = byte_view(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        ids = ids.view("<u4")
        offsets = (
            word_offsets[np.searchsorted(word_boundaries, text_offsets)].astype(
                np.int64
            )
            // 4
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_letter = (data | 0x20) - ord("a") < 26
        candidates = np.flatnonzero((data < 0x80) & ~is_letter)
        is_boundary = np.zeros(len(data) + 1, bool)
        prev_bytes = data.take(candidates - 1, mode="clip")
        is_space_after_symbol = self._is_sign.take(prev_bytes) & (
            data.take(candidates) == ord(" ")
        )
        is_boundary[candidates] = (
            is_space_after_symbol
            | self._ends_in_letter[data.take(candidates - 2, mode="clip"), prev_bytes]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as binary values, tokenizing and caching any cache misses."""
        match_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        batches = slices_by_size(
            pc.binary_length(new_words).to_numpy(), _NEW_WORD_BYTES
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(self._tokenize(new_words[batch]) for batch in batches)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = words, ids
        # The allocator would otherwise retain the memory from the old copies of both arrays.
        pa.default_memory_pool().release_unused()
        return ids

    def _tokenize(self, words: pa.Array) -> pa.Array:
        encoded = list(
            self._encode_all(
                words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
        )
        return binary_array(
            np.fromiter(chain.from_iterable(encoded), "<u4"),
            lengths_to_offsets(list(map(len, encoded))),
        )


def cached_tokenizer(definition: str) -> WordCache:
    """Build a caching encoder from a ``tokenizers`` JSON definition. Special tokens are encoded as ordinary text."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordCache(
        lambda words: (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        )
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], WordCache]:
    """Return a getter for a per-worker ``cached_tokenizer``. The driver reads the file and broadcasts its contents."""
    return cache_per_worker(spark, cached_tokenizer, Path(path).read_text("utf-8"))


def get_max_token_id(path: str) -> int:
    """Return the largest token id in a ``tokenizers`` file."""
    return max(Tokenizer.from_file(path).get_vocab().values())
