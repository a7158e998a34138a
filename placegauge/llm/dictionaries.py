"""Train class-specific Zstandard dictionaries from discriminative byte n-grams.

Zstandard's built-in trainer fills a dictionary with a sample's most frequent strings. These are shared by all
classes in the same language, so incidental differences between two such dictionaries outweigh the few
discriminative words. This module uses the same greedy cover of frequent six-byte n-grams (Liao et al., 2016), but
weights each n-gram by how much more frequent it is in the target class than in the other class.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import zstandard

from placegauge.llm.texts import lengths_to_offsets

log = logging.getLogger(__name__)

MATCH_BYTES = 6
DICTIONARY_BYTES = 1 << 15

# Minimum lift over the other class and minimum log-likelihood ratio for an n-gram to count as discriminative.
MIN_LIFT = 6
MIN_STRENGTH = 9

# An n-gram is counted once per part of a text, which gives more evidence from small samples. It must also occur in
# at least MIN_TEXTS texts, or the topic of a single text would look discriminative.
PARTS = 3
MIN_TEXTS = 3

# A segment is extended by a byte if at least this fraction of its occurrences agree on that byte.
_MIN_AGREEMENT = 0.8
_PADDING_BYTE = b"\0"


def _byte_ngrams(text: bytes) -> np.ndarray:
    """Return the six-byte n-gram at each position, encoded as an integer."""
    count = max(len(text) - MATCH_BYTES + 1, 0)
    return (
        np.ndarray(count, "<i8", text + bytes(8), strides=1)
        & (1 << 8 * MATCH_BYTES) - 1
    )


def deduplicate_texts(texts: Iterable[bytes]) -> list[bytes]:
    """Drop texts that share a sampled shingle with an earlier text, since duplicates inflate n-gram frequencies."""
    seen_hashes, unique_texts = set(), []
    for text in texts:
        ngrams = _byte_ngrams(text)
        shingle_hashes = (
            ngrams[:-24] * 0x2545F4914F6CDD1D + ngrams[12:-12]
        ) * 0x5851F42D4C957F2D ^ ngrams[24:]
        min_hashes = np.sort(shingle_hashes)[:4].tolist()
        if seen_hashes.isdisjoint(min_hashes):
            unique_texts.append(text)
        seen_hashes.update(min_hashes)
    return unique_texts


def _split_into_parts(texts: Iterable[bytes]) -> list[bytes]:
    """Split each text at spaces into at most ``PARTS`` parts, then deduplicate the parts."""
    parts = []
    for text in texts:
        space_offsets = (
            text.find(b" ", len(text) * part // PARTS, -1) for part in range(1, PARTS)
        )
        boundaries = sorted({0, *space_offsets, len(text)} - {-1})
        parts += [text[start : end + 1] for start, end in pairwise(boundaries)]
    return deduplicate_texts(parts)


def _document_frequencies(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their document frequencies. Sorts in place to limit memory use."""
    ngrams = np.full(1 + sum(map(len, texts)), -1)
    offset = 1
    for text in texts:
        distinct = np.unique_counts(_byte_ngrams(text)).values
        ngrams[offset : offset + len(distinct)] = distinct
        offset += len(distinct)
    ngrams = ngrams[:offset]
    ngrams.sort()
    run_ends = np.flatnonzero(np.append(ngrams[:-1] != ngrams[1:], True))
    return ngrams[run_ends], np.diff(run_ends, prepend=-1)


def _frequent_ngrams(texts: Sequence[bytes]) -> np.ndarray:
    """Return the n-grams that occur in at least ``MIN_TEXTS`` texts."""
    ngrams, counts = _document_frequencies(texts)
    return ngrams[counts >= MIN_TEXTS]


def _find_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's index in a non-empty sorted array, or -1 if it is absent."""
    positions = np.searchsorted(sorted_values, values) % len(sorted_values)
    return np.where(sorted_values[positions] == values, positions, -1)


def _association_strength(
    target_counts: np.ndarray, other_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each n-gram's class counts against the prior, or 0 below ``MIN_LIFT``."""
    target_fraction = (
        target_counts / np.maximum(target_counts + other_counts, 1)
    ).clip(1e-9, 1 - 1e-9)
    llr = target_counts * np.log(target_fraction / prior) + other_counts * np.log(
        (1 - target_fraction) / (1 - prior)
    )
    return np.where(
        target_counts / prior >= MIN_LIFT * other_counts / (1 - prior), llr, 0
    )


def _extension_length(ngram_ids: np.ndarray, positions: np.ndarray, step: int) -> int:
    """Count the steps for which most occurrences at ``positions`` continue with the same discriminative n-gram."""
    length = 0
    min_votes = _MIN_AGREEMENT * len(positions)
    while True:
        next_ids = ngram_ids[positions + step * (length + 1)]
        votes = np.bincount(next_ids[next_ids >= 0], minlength=1)
        if votes.max() < min_votes:
            return length
        positions = positions[next_ids == votes.argmax()]
        length = length + 1


def train_dictionary(
    target_texts: Sequence[bytes],
    other_texts: Sequence[bytes],
    size: int = DICTIONARY_BYTES,
) -> bytes:
    """Build a dictionary of segments that distinguish ``target_texts`` from ``other_texts``.

    Each iteration extends the highest-scoring n-gram to its enclosing word or phrase and excludes the covered
    positions from later counts. The highest-scoring segments come last, where back-references are cheapest.
    If the segments exceed ``size`` bytes, the lowest-scoring ones are dropped with a warning. The dictionary is
    empty if either input is empty.
    """
    target_parts = _split_into_parts(target_texts)
    other_parts = _split_into_parts(other_texts)
    if not target_parts or not other_parts:
        return b""
    prior = len(target_parts) / (len(target_parts) + len(other_parts))
    frequent_ngrams = _frequent_ngrams(target_texts)
    ngrams, target_counts = _document_frequencies(target_parts)
    is_frequent = target_counts * -np.log(prior) >= MIN_STRENGTH
    is_frequent[is_frequent] = np.isin(ngrams[is_frequent], frequent_ngrams)
    ngrams, target_counts = ngrams[is_frequent], target_counts[is_frequent]
    other_ngrams, other_counts = _document_frequencies(other_parts)
    other_counts = np.append(other_counts, 0)[_find_in_sorted(ngrams, other_ngrams)]
    is_discriminative = (
        _association_strength(target_counts, other_counts, prior) >= MIN_STRENGTH
    )
    if not is_discriminative.any():
        return b""
    ngrams, other_counts = ngrams[is_discriminative], other_counts[is_discriminative]

    padded_parts = [_PADDING_BYTE + text + _PADDING_BYTE for text in target_parts]
    corpus = b"".join(padded_parts)
    offsets = lengths_to_offsets(list(map(len, padded_parts)))
    padding = _PADDING_BYTE * (MATCH_BYTES - 1)
    ngram_ids = np.concatenate(
        [
            _find_in_sorted(_byte_ngrams(text + padding), ngrams).astype(np.int32)
            for text in padded_parts
        ]
    )
    uncovered = np.flatnonzero(ngram_ids >= 0)
    ngram_part_keys = ngram_ids[uncovered].astype(np.int64) * len(
        offsets
    ) + np.searchsorted(offsets, uncovered)
    content = b""
    while len(content) <= size:
        support = np.bincount(
            np.unique_counts(ngram_part_keys).values // len(offsets),
            minlength=len(ngrams),
        )
        strength = _association_strength(support, other_counts, prior)
        if strength.max() < MIN_STRENGTH:
            return content
        positions = uncovered[ngram_ids[uncovered] == strength.argmax()]
        before, after = (
            _extension_length(ngram_ids, positions, -1),
            _extension_length(ngram_ids, positions, 1) + MATCH_BYTES,
        )
        variants = sorted(
            corpus[position - before : position + after] for position in positions
        )
        content = variants[len(variants) // 2] + _PADDING_BYTE + content
        is_uncovered = ~np.isin(
            uncovered, positions[:, None] + np.arange(1 - MATCH_BYTES - before, after)
        )
        uncovered = uncovered[is_uncovered]
        ngram_part_keys = ngram_part_keys[is_uncovered]
    log.warning(
        "a dictionary of %d bytes is full, and a larger one would hold more typical strings",
        size,
    )
    return content[-size:]


def make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    """Return a Zstandard compressor with dictionary ``content`` that finds all six-byte matches and emits magicless frames."""
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        min_match=MATCH_BYTES,
        window_log=max(len(content), DICTIONARY_BYTES).bit_length() + 1,
        hash_log=17,
        chain_log=16,
        search_log=5,
        write_content_size=False,
    )
    # Zstandard sizes its hash table from the dictionary. Pad it, or collisions in a small table would yield short matches.
    padded = content.rjust(DICTIONARY_BYTES, _PADDING_BYTE)
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
