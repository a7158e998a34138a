"""Order MinHash (Marçais et al., 2019) over the word k-mers of Arrow text arrays, and banded word alignment.

A text is treated as a sequence of lowercase words. The similarity of two texts is ``m / (a + b - m)``, where ``a``
and ``b`` are their word counts and ``m`` is the number of words matched by the best alignment. Overlapping word
k-mers are only used to find candidate pairs for alignment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from placegauge.llm.texts import (
    dense_ids,
    splitmix64_mix,
    lengths_to_offsets,
    run_positions,
    split_words,
)

_ALIGNED_ROWS = 128
_OVERLAP_COLUMNS = 4096
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold and the parameters for candidate generation.

    A ``similarity`` of 0.8 allows one word in nine to be replaced, or one in five to be deleted. Each k-mer spans
    ``words`` words, and a sketch holds the ``picks`` smallest k-mers under one hash function, in text order. A
    candidate pair shares at least one of its ``sketches``, meets ``least_overlap`` and has no gap above
    ``longest_gap``. With the defaults, the probability of sharing no sketch is 1 in 10,000 after scattered edits to
    5% of the words, and 1 in 12 after edits to 10%.
    """

    words: int = 5
    similarity: float = 0.8
    picks: int = 3
    sketches: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.words, self.picks, self.sketches) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "counts must be positive, and the similarity above 0 and at most 1"
            )

    @property
    def least_overlap(self) -> float:
        """The minimum fraction of a text's k-mers shared with a candidate, set just below what random edits leave."""
        return 0.9 * (2 * self.similarity / (1 + self.similarity)) ** self.words

    @property
    def longest_gap(self) -> float:
        """The longest allowed circular run of unshared k-mers, as a fraction of the text.

        Set above the fraction of the text that is allowed to differ.
        """
        return 1.15 - self.similarity

    def needed_matches(
        self, word_counts: np.ndarray, other_word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the minimum number of words an alignment must match for texts of these lengths."""
        return np.ceil(
            (word_counts + other_word_counts) * self.similarity / (1 + self.similarity)
            - _ROUNDING_TOLERANCE
        ).astype(np.int64)


def _hash_multipliers(count: int, seed: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(f"{seed} {i}") | 1 for i in range(count)], np.uint64
    )


@dataclass(frozen=True)
class Kmers:
    """The 64-bit k-mer hashes of several texts, stored as one flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, k: int) -> Kmers:
        """Hash each text's k-mers. A text with fewer than ``k`` words, or none at all, yields a single k-mer."""
        words, text_idx = split_words(pc.utf8_lower(texts))
        encoded = words.cast(pa.binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        # Separate texts with ``k`` zeros, which also pad the k-mer of a short text.
        padded = np.zeros(len(words) + k * len(texts), np.uint64)
        padded[np.arange(len(words)) + k * text_idx] = vocab_hashes[
            encoded.indices.to_numpy()
        ]
        window_hashes = sum(
            np.roll(padded, -shift) * multiplier
            for shift, multiplier in enumerate(_hash_multipliers(k, -1))
        )
        word_counts = np.bincount(text_idx, minlength=len(texts))
        offsets = lengths_to_offsets(np.maximum(word_counts - k + 1, 1))
        skipped = np.repeat(
            lengths_to_offsets(word_counts + k)[:-1] - offsets[:-1], np.diff(offsets)
        )
        return cls(window_hashes[np.arange(offsets[-1]) + skipped], offsets)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of k-mers in each text."""
        return np.diff(self.offsets)

    @property
    def owner(self) -> np.ndarray:
        """The index of the text that each k-mer belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def labelled(self) -> np.ndarray:
        """Hash each k-mer together with its occurrence number, making the hashes unique within each text."""
        kmer_ids = dense_ids(self.hashes + self.owner.astype(np.uint64))
        repeated = np.flatnonzero(np.bincount(kmer_ids)[kmer_ids] > 1)
        repeated = repeated[np.argsort(kmer_ids[repeated], kind="stable")]
        occurrence = np.zeros(len(kmer_ids), np.uint64)
        occurrence[repeated] = run_positions(kmer_ids[repeated])
        return splitmix64_mix(self.hashes + occurrence)


def compute_sketches(kmers: Kmers, config: SimilarityConfig) -> np.ndarray:
    """Return a matrix with one row of hashed Order MinHash sketches per text."""
    labelled = kmers.labelled()
    starts = kmers.offsets[:-1]
    positions = (np.arange(len(labelled)) - starts[kmers.owner]).astype(np.uint64)
    sentinel, sketches = np.iinfo(np.uint64).max, []
    for multiplier in _hash_multipliers(config.sketches, config.seed):
        # The upper 32 bits of a key order the k-mers, and the lower 32 bits give the position of the minimum.
        keys = labelled * multiplier & 0xFFFFFFFF00000000 | positions
        selected = []
        for _ in range(config.picks):
            min_keys = np.minimum.reduceat(keys, starts)
            selected.append(
                starts
                + np.where(min_keys == sentinel, 0, min_keys & 0xFFFFFFFF).astype(
                    np.int64
                )
            )
            keys[selected[-1]] = sentinel
        digest = np.full(len(starts), multiplier)
        for kmer_idx in np.sort(selected, axis=0):
            digest = splitmix64_mix(digest + labelled[kmer_idx])
        sketches.append(digest)
    return np.stack(sketches, axis=1).view(np.int64)


def _longest_circular_run(flags: np.ndarray) -> int:
    """Return the length of the longest run of true flags, wrapping around at the end."""
    breaks = np.flatnonzero(~flags)
    return (
        int(np.diff(breaks, append=breaks[0] + len(flags)).max()) - 1
        if len(breaks)
        else len(flags)
    )


def drop_frequent_kmers(
    kmers: Kmers, frequent_kmers: pa.Array, config: SimilarityConfig
) -> pa.StructArray:
    """Drop ``frequent_kmers`` from each text, in the given order, up to the text's drop budget.

    Returns the remaining labelled ``kmers`` and the unused budget as ``spare``. The budget is one fewer than the
    number of k-mers the text must share with a candidate. A text can also drop all its frequent k-mers if it has a
    run without them that exceeds ``longest_gap``.
    """
    labelled = kmers.labelled().view(np.int64)
    text_idx = kmers.owner
    ranks = (
        pc.index_in(labelled, value_set=frequent_kmers)
        .fill_null(len(frequent_kmers))
        .to_numpy()
    )
    order = np.lexsort((ranks, text_idx))
    is_rare = ranks == len(frequent_kmers)
    drop_budget = np.ceil(kmers.lengths * config.least_overlap).astype(np.int64) - 1
    num_frequent = np.bincount(text_idx[~is_rare], minlength=len(drop_budget))
    for i in np.flatnonzero(num_frequent > drop_budget):
        rare_flags = is_rare[kmers.offsets[i] : kmers.offsets[i + 1]]
        if _longest_circular_run(rare_flags) > config.longest_gap * len(rare_flags):
            drop_budget[i] = num_frequent[i]
    is_dropped = ~is_rare[order] & (run_positions(text_idx) < drop_budget[text_idx])
    num_dropped = np.bincount(text_idx[is_dropped], minlength=len(drop_budget))
    remaining = pa.ListArray.from_arrays(
        lengths_to_offsets(kmers.lengths - num_dropped), labelled[order][~is_dropped]
    )
    return pa.StructArray.from_arrays(
        [remaining, drop_budget - num_dropped], ["kmers", "spare"]
    )


def count_banded_matches(
    rows: np.ndarray, columns: np.ndarray, band_margin: int
) -> int:
    """Return the length of the longest common subsequence within ``band_margin`` of the corner-to-corner diagonals.

    Bit-parallel (Hyyrö, 2004): each row of the band is one integer, whose zero bits mark where the match count
    increases. The band advances one block of rows at a time, so it is somewhat wider than requested.
    """
    left_margin = band_margin + max(len(rows) - len(columns), 0)
    right_margin = band_margin + max(len(columns) - len(rows), 0)
    num_matches = row_bits = left = right = 0
    for top in range(0, len(rows), _ALIGNED_ROWS):
        block = rows[top : top + _ALIGNED_ROWS]
        shift = max(top - left_margin, 0) - left
        end = min(top + len(block) + right_margin, len(columns))
        num_matches += shift - (row_bits & (1 << shift) - 1).bit_count()
        row_bits = (row_bits | (1 << end - right) - 1 << right - left) >> shift
        left, right = left + shift, end
        for match_mask in np.packbits(
            block[:, None] == columns[left:right], axis=1, bitorder="little"
        ):
            match_bits = row_bits & int.from_bytes(match_mask, "little")
            row_bits = row_bits + match_bits | row_bits - match_bits
        row_bits &= (1 << right - left) - 1
    return num_matches + right - left - row_bits.bit_count()


def has_alignment(rows: np.ndarray, columns: np.ndarray, min_matches: int) -> bool:
    """Return whether an alignment matches at least ``min_matches`` symbols, widening the band only as needed."""
    max_margin = min(len(rows), len(columns)) - min_matches
    band_margin = 32
    while max_margin >= 0:
        if (
            count_banded_matches(rows, columns, min(band_margin, max_margin))
            >= min_matches
        ):
            return True
        if band_margin >= max_margin:
            break
        band_margin *= 8
    return False


def _count_shared_kmers(kmers: Kmers) -> np.ndarray:
    """Count the labelled k-mers shared by each pair of different texts, an upper bound on their alignment matches."""
    kmer_ids = dense_ids(kmers.hashes)
    text_idx = kmers.owner
    shared = np.flatnonzero(np.bincount(kmer_ids)[kmer_ids] > 1)
    shared = shared[np.argsort(kmer_ids[shared])]
    kmer_ids = dense_ids(kmer_ids[shared])
    text_idx = text_idx[shared]
    counts = np.zeros((len(kmers.lengths),) * 2)
    num_columns = kmer_ids.max(initial=-1) + 1
    for start in range(0, num_columns, _OVERLAP_COLUMNS):
        chunk = slice(*np.searchsorted(kmer_ids, [start, start + _OVERLAP_COLUMNS]))
        incidence = np.zeros(
            (len(counts), min(_OVERLAP_COLUMNS, num_columns - start)), np.float32
        )
        incidence[text_idx[chunk], kmer_ids[chunk] - start] = 1
        counts += incidence @ incidence.T
    return counts


def link_near_duplicates(
    texts: pa.Array,
    sketches: np.ndarray,
    cluster_ids: np.ndarray,
    config: SimilarityConfig,
) -> set[tuple[int, int]]:
    """Return edges from each cluster id to the smallest id reachable through near duplicates among ``texts``.

    A candidate pair is aligned only if it shares enough words and its clusters aren't already connected, so a group
    of near duplicates needs about one alignment per text.
    """
    words = Kmers.of(texts, 1)
    kmers = Kmers.of(texts, config.words)
    labelled = Kmers(kmers.labelled(), kmers.offsets)
    min_matches = config.needed_matches(words.lengths[:, None], words.lengths)
    is_candidate = _count_shared_kmers(
        labelled
    ) >= config.least_overlap * np.maximum.outer(kmers.lengths, kmers.lengths)
    is_candidate &= (sketches[:, None] == sketches).any(axis=2)
    if np.count_nonzero(np.tril(is_candidate, -1)) > len(texts):
        is_candidate &= (
            _count_shared_kmers(Kmers(words.labelled(), words.offsets)) >= min_matches
        )

    def is_near_duplicate(i: int, j: int) -> bool:
        shared_masks = (
            np.isin(labelled[a], labelled[b], assume_unique=True)
            for a, b in ((i, j), (j, i))
        )
        within_gap_limit = (
            _longest_circular_run(~is_shared) <= config.longest_gap * len(is_shared)
            for is_shared in shared_masks
        )
        return has_alignment(words[i], words[j], int(min_matches[i, j])) and all(
            within_gap_limit
        )

    merged_ids = cluster_ids.copy()
    for i in range(len(cluster_ids)):
        for j in np.flatnonzero(
            is_candidate[i, :i] & (merged_ids[:i] != merged_ids[i])
        ):
            if merged_ids[i] != merged_ids[j] and is_near_duplicate(i, j):
                low, high = sorted(merged_ids[[i, j]])
                merged_ids[merged_ids == high] = low
    return {
        (cluster_id, root_id)
        for cluster_id, root_id in zip(
            cluster_ids.tolist(), merged_ids.tolist(), strict=True
        )
        if cluster_id != root_id
    }
