"""Word-level suffixes and suffix subtrees for Arrow string arrays.

Storing the words of each suffix would copy the corpus once per word in a window. Instead, a suffix stores
fingerprints of its prefixes at a few depths, up to one word past the window. The tree branches only at those
depths, so it is exact at the two that determine repeats: ``window`` and ``window + 1``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from placegauge.llm.texts import (
    splitmix64_mix,
    lengths_to_offsets,
    run_positions,
    split_words,
)

# Sentinel for the word before the start of a text, and for a prefix that extends past its end. Like the
# terminators of a generalized suffix tree, it never matches anything, including itself.
EDGE = 0

_POSITION_MASK = 0xFFFFFFFF


def prefix_depths(window: int) -> list[int]:
    """Return the prefix lengths, in words, that can identify a subtree. Each is about three times the previous one."""
    return [*prefix_depths(window // 3), window] if window >= 3 else [window]


def label(depth: int) -> str:
    """Return the name of the column holding the fingerprint of a suffix's first ``depth`` words."""
    return f"first_{depth}"


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two shorter, possibly overlapping windows."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class WordHashes:
    """Concatenated 64-bit word hashes for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordHashes:
        """Split texts on ASCII whitespace and hash each word without normalization."""
        words, text_idx = split_words(texts)
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, dict_encoded.dictionary.to_numpy(False)),
            np.uint64,
        )
        return cls(
            vocab_hashes[dict_encoded.indices.to_numpy()],
            lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
        )

    def fingerprints(self, width: int) -> np.ndarray:
        """Hash the ``width`` words starting at each position, ignoring text boundaries."""
        return _sliding_reduce(
            self.hashes,
            width,
            lambda left, right: splitmix64_mix(left * 0x9E3779B97F4A7C15 + right),
        )


def compute_anchor_runs(words: WordHashes, window: int) -> pa.ListArray:
    """Group each text's windows into ``anchor, start, count`` runs that share a minimizer (Roberts et al., 2004).

    A window's anchor is its minimum half-window hash, with ties going to the leftmost. Identical windows have their
    anchor at the same offset, so a window can be a duplicate only if its anchor appears in at least two runs.
    """
    width = (window + 1) // 2
    half_window_hashes = words.fingerprints(width)
    keys = half_window_hashes & ~np.uint64(_POSITION_MASK) | np.arange(
        len(half_window_hashes), dtype=np.uint64
    )
    min_keys = _sliding_reduce(keys, window - width + 1, np.minimum)

    window_counts = (np.diff(words.offsets) - window + 1).clip(0)
    text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = run_positions(text_idx)
    anchor_pos = (min_keys[words.offsets[text_idx] + starts] & _POSITION_MASK).astype(
        np.int64
    )
    run_starts = np.flatnonzero(np.diff(anchor_pos, prepend=-1))
    runs = [
        half_window_hashes[anchor_pos[run_starts]].view(np.int64),
        *np.int32([starts[run_starts], np.diff(run_starts, append=len(anchor_pos))]),
    ]
    run_offsets = lengths_to_offsets(
        np.bincount(text_idx[run_starts], minlength=len(window_counts))
    )
    return pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(runs, ["anchor", "start", "count"])
    )


def suffixes(
    words: WordHashes, runs: pa.ListArray, window: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Expand ``runs`` into suffixes, returning their text indices and ``start``, ``before`` and fingerprint columns."""
    starts, counts = (
        runs.flatten().field(name).to_numpy() for name in ("start", "count")
    )
    run_idx = np.repeat(np.arange(len(counts)), counts)
    text_idx = runs.value_parent_indices().to_numpy()[run_idx]
    start = starts[run_idx] + run_positions(run_idx)
    position = words.offsets[text_idx] + start
    columns = {"before": np.where(start > 0, words.hashes[position - 1], EDGE)}
    for depth in (*prefix_depths(window), window + 1):
        in_bounds = position + depth <= words.offsets[text_idx + 1]
        columns[label(depth)] = np.full(len(position), EDGE, np.uint64)
        columns[label(depth)][in_bounds] = words.fingerprints(depth)[
            position[in_bounds]
        ]
    return text_idx, {"start": start.astype(np.int32)} | {
        name: hashes.view(np.int64) for name, hashes in columns.items()
    }


@dataclass(frozen=True)
class Subtrees:
    """Suffix subtrees for a set of prefixes, stored as an enhanced suffix array (Abouelhoda et al., 2004).

    ``leaves`` lists the suffixes in sorted order. ``forks`` is the longest common prefix (LCP) array: the depth of
    the lowest common ancestor of each leaf and its predecessor. An internal node is therefore a maximal run of
    leaves whose common prefix is at least as long as the node's depth.
    """

    leaves: np.ndarray
    forks: np.ndarray

    @classmethod
    def of(cls, fingerprints_by_depth: dict[int, np.ndarray]) -> Subtrees:
        """Build subtrees from the suffixes' prefix fingerprints, which must be ordered by increasing depth."""
        leaves = np.lexsort([*fingerprints_by_depth.values()][::-1])
        lcp = np.zeros(len(leaves), np.int64)
        matches_previous = np.arange(len(leaves)) > 0
        for depth, fingerprints in fingerprints_by_depth.items():
            ordered = fingerprints[leaves]
            matches_previous &= (ordered == np.roll(ordered, 1)) & (ordered != EDGE)
            lcp[matches_previous] = depth
        return cls(leaves, lcp)

    @property
    def parent_depths(self) -> np.ndarray:
        """The depth of each leaf's parent node, i.e. the length of its longest repeated prefix."""
        return np.maximum(self.forks, np.roll(self.forks, -1))

    def branches(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor at least ``depth`` deep, or a unique id if it has none."""
        return np.cumsum(self.forks < depth)


def find_repeat_boundaries(
    trees: Subtrees, preceding_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes that start the first and the last window of each maximal repeat of ``window`` words or more.

    A leaf under a node at least ``window`` deep is repeated. The repeat is left-maximal if no other leaf of that node
    has the same preceding word, and right-maximal if the leaf diverges from all others at exactly that depth. Most
    repeated leaves fall between these boundaries and are not returned.
    """
    depths = trees.parent_depths
    node_ids = trees.branches(window)
    preceding_hashes = preceding_hashes[trees.leaves]
    order = np.lexsort((preceding_hashes, node_ids))
    same_left_context = (
        (np.diff(node_ids[order]) == 0)
        & (preceding_hashes[order][1:] == preceding_hashes[order][:-1])
        & (preceding_hashes[order][1:] != EDGE)
    )
    extends_left = np.zeros(len(order), bool)
    extends_left[order[1:][same_left_context]] = extends_left[
        order[:-1][same_left_context]
    ] = True
    return (
        trees.leaves[(depths >= window) & ~extends_left],
        trees.leaves[depths == window],
    )
