"""Exact Shapley values for a tree's features (TreeSHAP), vectorized over a batch of rows.

In the game defined by Lundberg et al. (2020), a split on a known feature follows the row's value, and a split on an
unknown feature averages its branches by cover. A leaf then contributes its value times one factor per feature on its
path: the indicator ``follows`` (0 or 1) if the feature is known, and the cover ``fraction`` otherwise. If each feature
is known with probability t, the factors become ``t * follows + (1 - t) * fraction``, and a feature's Shapley value is
the integral over t of its marginal contribution to the product (Owen 1972).

The integrand is a polynomial of degree less than the tree depth, so Gauss-Legendre quadrature is exact with only a few
points. Products are built top-down and summed bottom-up, which visits every node once, as in the linear-time algorithm
of Yu et al. (2022).

The products above a node depend only on a row's *decision pattern*, its left/right decisions at the splits on the path
to that node, so they are stored per pattern rather than per row. Results below the node depend only on that pattern
and on the decisions within the subtree. The smaller the subtree, the more rows share both, so rows are repeatedly
deduplicated during the traversal and each distinct combination is evaluated once.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from placegauge.functions.arrow import factorize_keys
from placegauge.models.trees import Tree

# A row has one of three statuses at a branch: it left the path at an earlier split on the same feature (0), leaves it
# here (1), or still follows it (2). These arrays give that feature's ``follows`` before and after the branch.
_FOLLOWS_BEFORE = np.array([0.0, 1.0, 1.0])
_FOLLOWS_AFTER = np.array([0.0, 0.0, 1.0])

# Rows are deduplicated on entering a subtree whose split count is at or below each of these thresholds. The decision
# bits of the largest such subtree must fit in one integer together with the pattern ID.
_SUBTREE_SIZE_THRESHOLDS = (8, 32)

# Per-row attributions, indexed by feature.
_Attributions = np.ndarray | dict[int, np.ndarray]


class _TraversalState(NamedTuple):
    """The state of a batch of rows during tree traversal.

    ``way`` is each row's decision pattern ID. ``follows`` is indexed by player and pattern, and ``product`` by
    quadrature point and pattern. Once rows are deduplicated, ``turns`` is a bitmask with one decision per split in
    the subtree, in preorder from the lowest bit.
    """

    way: np.ndarray
    follows: np.ndarray
    product: np.ndarray
    turns: np.ndarray | None = None


class TreeShapExplainer:
    """SHAP explainer for one tree. Row-independent terms are precomputed by node, quadrature point and status."""

    def __init__(self, tree: Tree) -> None:
        self.tree = tree
        self.feature = tree.feature.tolist()
        cover = tree.cover.tolist()
        child_pairs = zip(tree.left.tolist(), tree.right.tolist(), strict=True)
        self.children = [
            () if left == right else (left, right) for left, right in child_pairs
        ]
        # A split's player is the index of its feature among the distinct features on its path. ``before`` and
        # ``after`` are that feature's cover fraction before and after the branch leading to a node.
        self.player, self.splits, before, after = (
            [initial] * len(cover) for initial in (0, 0, 1.0, 1.0)
        )
        paths = [(tree.root, {})]
        for node, fractions in paths:
            for child in self.children[node]:
                before[child] = fractions.get(self.feature[node], 1.0)
                after[child] = (
                    before[child] * cover[child] / cover[node]
                    if cover[node]
                    else np.nan
                )
                paths.append((child, {**fractions, self.feature[node]: after[child]}))
                self.player[node] = list(paths[-1][1]).index(self.feature[node])
        for node, _ in reversed(paths):
            if self.children[node]:
                self.splits[node] = 1 + sum(
                    self.splits[child] for child in self.children[node]
                )
        self.size_class = np.searchsorted(
            _SUBTREE_SIZE_THRESHOLDS, self.splits
        ).tolist()
        self.players = max(self.player) + 1

        before, after = np.array([before, after])[:, :, None, None]
        points, weights = np.polynomial.legendre.leggauss((self.players + 1) // 2)
        t = (points[:, None] + 1) / 2
        weights = weights[:, None] / 2
        old_factor = t * _FOLLOWS_BEFORE + (1 - t) * before
        new_factor = t * _FOLLOWS_AFTER + (1 - t) * after
        # A branch replaces its feature's factor and subtracts the contribution of any earlier branch on that feature.
        self.factor = (
            new_factor
            / old_factor
            * np.where(tree.is_leaf, tree.leaf_value, 1.0)[:, None, None]
        )
        contrib = weights * (
            (_FOLLOWS_AFTER - after) / new_factor
            - (_FOLLOWS_BEFORE - before) / old_factor
        )
        # A row that left the path earlier contributes 0, so only the other two statuses are stored, each by point.
        self.credit = contrib[:, :, 1:].transpose(0, 2, 1).copy()
        # A twig (a split with two leaves) is evaluated in one step, as the left branch's status determines the right's.
        self.twig_factor, self.twig_credit = (
            table[tree.left] + table[tree.right][:, :, [0, 2, 1]]
            for table in (self.factor, self.factor * contrib)
        )

    def add_to(self, attributions: np.ndarray, values: np.ndarray) -> None:
        """Add this tree's Shapley values for ``values`` to ``attributions`` in place. Both are (features, rows)."""
        follows = np.ones((self.players, 1), bool)
        product = np.ones((self.factor.shape[1], 1))
        state = _TraversalState(np.zeros(values.shape[1], np.int64), follows, product)
        self._descend(
            self.tree.root, len(_SUBTREE_SIZE_THRESHOLDS), values, state, attributions
        )

    def _goes_left(self, node: int, values: np.ndarray) -> np.ndarray:
        value = values[self.feature[node]]
        threshold = self.tree.threshold[node]
        return ~(value > threshold) if self.tree.null_left[node] else value <= threshold

    def _add_turns(self, node: int, values: np.ndarray, decisions: np.ndarray) -> None:
        if self.children[node]:
            for child in reversed(self.children[node]):
                self._add_turns(child, values, decisions)
            decisions += decisions
            decisions += self._goes_left(node, values)

    def _descend(
        self,
        node: int,
        parent_class: int,
        values: np.ndarray,
        state: _TraversalState,
        shap: _Attributions,
    ) -> np.ndarray:
        """Return the weighted sum of a subtree's leaves by point and row, and add its splits' attributions to ``shap``.

        ``parent_class`` is the size class of the parent subtree.
        """
        if not (num_splits := self.splits[node]):
            return state.product.take(state.way, axis=1)
        if self.size_class[node] == parent_class:
            return self._split(node, values, state, shap)

        if (decisions := state.turns) is None:
            self._add_turns(
                node, values, decisions := np.zeros(len(state.way), np.uint32)
            )
        keys = state.way << num_splits | decisions & (1 << num_splits) - 1
        keys, inverse = factorize_keys(keys, state.product.shape[1] << num_splits)
        unique_shap = defaultdict(float)
        leaf_sum = self._split(
            node,
            values,
            _TraversalState(keys >> num_splits, state.follows, state.product, keys),
            unique_shap,
        )
        for feature, contrib in unique_shap.items():
            shap[feature] += contrib.take(inverse)
        return leaf_sum.take(inverse, axis=1)

    def _split(
        self, node: int, values: np.ndarray, state: _TraversalState, shap: _Attributions
    ) -> np.ndarray:
        decisions, player = state.turns, self.player[node]
        goes_left = (
            self._goes_left(node, values)
            if decisions is None
            else (decisions & 1).astype(bool)
        )
        if self.splits[node] == 1:
            followed = state.follows[player].take(state.way)
            status = np.add(followed, followed & goes_left, dtype=np.intp)
            shap[self.feature[node]] += (state.product.T @ self.twig_credit[node]).take(
                3 * state.way + status
            )
            return state.product.take(state.way, axis=1) * self.twig_factor[node].take(
                status, axis=1
            )

        patterns, pattern_ids = factorize_keys(
            state.way + state.way + goes_left, 2 * state.product.shape[1]
        )
        parent_ids = patterns >> 1
        left_mask = (patterns & 1).astype(bool)
        follows = state.follows.take(parent_ids, axis=1)
        product = state.product.take(parent_ids, axis=1)
        followed = follows[player].copy()
        bit_offset = 1
        leaf_sums = []
        child_contribs = []
        for child, child_mask in zip(
            self.children[node], (left_mask, ~left_mask), strict=True
        ):
            follows[player] = followed & child_mask
            factor = self.factor[child].take(
                np.add(followed, follows[player], dtype=np.intp), axis=1
            )
            factor *= product
            child_decisions = (
                decisions >> bit_offset
                if decisions is not None and self.splits[child]
                else None
            )
            leaf_sum = self._descend(
                child,
                self.size_class[node],
                values,
                _TraversalState(pattern_ids, follows, factor, child_decisions),
                shap,
            )
            leaf_sums.append(leaf_sum)
            child_contribs.append(self.credit[child] @ leaf_sum)
            bit_offset += self.splits[child]
        contrib = np.where(
            goes_left,
            child_contribs[0][1] + child_contribs[1][0],
            child_contribs[0][0] + child_contribs[1][1],
        )
        shap[self.feature[node]] += (
            contrib if followed.all() else contrib * followed.take(pattern_ids)
        )
        return np.add(*leaf_sums, out=leaf_sums[0])
