"""Inference for tree ensembles stored as node tables. A prediction is the sum of one leaf value per tree."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from placegauge.functions.arrow import list_array_to_matrix
from placegauge.functions.templates import quoted
from placegauge.schemas import KEYS
from placegauge.storage.scratch import checkpoint
from placegauge.storage.tables import collect_small_table

# Trees are sent to every task in groups of at most this many nodes (about 100 MB).
MAX_NODES = 2_000_000
MAX_TREES = 1_000_000

# In node tables built by this package, a node ID stores its tree number from this bit upwards.
TREE_BITS = 32

# The array column that holds each row's feature values in an Arrow batch.
VALUES_COLUMN = "_values"

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Tree:
    """A tree stored as per-node arrays. ``feature`` indexes the ensemble's features; a leaf is its own child."""

    root: int
    feature: np.ndarray
    threshold: np.ndarray
    null_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> Tree:
        """Build a tree from its node rows, which must be sorted by ``node_id`` and have integer feature indices."""
        node_ids = nodes["node_id"].to_numpy()
        left, right = (
            np.searchsorted(node_ids, nodes[side].to_numpy())
            for side in ("left_id", "right_id")
        )
        is_split = left != right
        roots = np.setdiff1d(
            np.arange(len(node_ids)), [left[is_split], right[is_split]]
        )
        if len(roots) != 1:
            raise ValueError(f"tree {nodes['tree_no'][0]} has {len(roots)} roots")
        fields = ("feature", "threshold", "null_left", "leaf_value", "cover")
        return cls(
            int(roots[0]),
            left=left,
            right=right,
            **{name: nodes[name].to_numpy() for name in fields},
        )

    @property
    def is_leaf(self) -> np.ndarray:
        """Whether each node is a leaf."""
        return self.left == self.right

    @property
    def mean_value(self) -> float:
        """The mean prediction over the training rows."""
        return float(np.average(self.leaf_value, weights=self.cover * self.is_leaf))

    def goes_left(self, node: np.ndarray | int, value: np.ndarray) -> np.ndarray:
        """Return whether each value takes the left branch. NaN represents null."""
        return (value <= self.threshold.take(node)) | (
            np.isnan(value) & self.null_left.take(node)
        )

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the leaf each row reaches, given a matrix of shape (features, rows)."""
        rows = np.arange(values.shape[1])
        is_leaf = self.is_leaf
        flat_values = values.ravel()
        offsets = self.feature.astype(np.intp) * len(rows)
        children = np.column_stack([self.right, self.left]).ravel()
        node = np.full(len(rows), self.root)
        while not is_leaf.take(node).all():
            node = children.take(
                node
                + node
                + self.goes_left(node, flat_values.take(offsets.take(node) + rows))
            )
        return node

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the value of the leaf each row reaches."""
        return self.leaf_value.take(self.leaves(values))


@dataclass(frozen=True)
class Ensemble:
    """A model's trees and the names of the features they split on."""

    features: Sequence[str]
    trees: Sequence[Tree]

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> Ensemble:
        """Build an ensemble from a node table whose rows may be in any order."""
        if not nodes.num_rows:
            raise ValueError("the model is missing or has no trees")
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_id", "ascending")])
        features = pc.unique(nodes.filter(~pc.field("is_leaf"))["feature"]).sort()
        feature_indices = pc.index_in(nodes["feature"], features).fill_null(0)
        nodes = nodes.drop_columns("feature").append_column("feature", feature_indices)
        _, offsets, sizes = np.unique(
            nodes["tree_no"].to_numpy(), return_index=True, return_counts=True
        )
        trees = [
            Tree.from_nodes(nodes.slice(offset, size))
            for offset, size in zip(offsets, sizes, strict=True)
        ]
        return cls(features.to_pylist(), trees)

    @property
    def base_value(self) -> float:
        """The SHAP base value: the expected prediction when no feature is known."""
        return sum(tree.mean_value for tree in self.trees)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return predictions for a matrix of this ensemble's features, of shape (features, rows)."""
        return sum(tree.predict(values) for tree in self.trees)


def _split_tree_groups(nodes: DataFrame) -> list[DataFrame]:
    """Split a node table into groups of consecutive whole trees with at most ``MAX_NODES`` nodes per group."""
    sizes = collect_small_table(
        nodes.groupBy("tree_no").count(), MAX_TREES, "the list of trees"
    ).sort_by("tree_no")
    groups, capacity = [], 0
    for tree_no, size in zip(*sizes.to_pydict().values(), strict=True):
        if size > capacity:
            groups.append([])
            capacity = MAX_NODES
        groups[-1].append(tree_no)
        capacity -= size
    return [
        nodes.filter(nodes["tree_no"].between(group[0], group[-1])) for group in groups
    ] or [nodes]


def load_ensembles(node_tables: Mapping[str, DataFrame]) -> dict[str, Ensemble] | None:
    """Collect node tables to the driver as ensembles, or return None if they exceed ``MAX_NODES`` nodes in total."""
    ensembles, capacity = {}, MAX_NODES
    for name, nodes in node_tables.items():
        arrow_nodes = nodes.limit(capacity + 1).toArrow()
        if (capacity := capacity - arrow_nodes.num_rows) < 0:
            return None
        ensembles[name] = Ensemble.from_nodes(arrow_nodes)
    return ensembles


def sum_over_trees(
    df: DataFrame,
    nodes: DataFrame,
    apply_fn: Callable[..., DataFrame],
    keep: Sequence[str] = KEYS,
) -> DataFrame:
    """Apply a model of any size using ``apply_fn(df, ensemble, keep=...)``, whose outputs must be additive over trees.

    One group of trees is loaded at a time. Between groups, the rows are checkpointed with their running sums.
    """
    groups, input_cols, sum_cols = _split_tree_groups(nodes), df.columns, {}
    for group in groups:
        keep_cols = keep if group is groups[-1] else input_cols
        df = apply_fn(
            df,
            Ensemble.from_nodes(collect_small_table(group, MAX_NODES, "a tree")),
            keep=[*keep_cols, *sum_cols],
        )
        output_cols = df.drop(*keep_cols, *sum_cols).columns
        df = df.withColumns(
            {
                name: F.expr(f"{quoted(name)} + {sum_col}")
                for sum_col, name in sum_cols.items()
            }
        )
        df, sum_cols = df.drop(*sum_cols), {
            f"_sum{index}": name for index, name in enumerate(output_cols)
        }
        if group is not groups[-1]:
            df = checkpoint(df.toDF(*keep_cols, *sum_cols))
    return df


def map_value_batches(
    df: DataFrame,
    values: Column,
    batch_fn: BatchFunction,
    keep: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Map Arrow batches of ``keep`` and ``values`` (a double array, as ``VALUES_COLUMN``) to ``keep`` and outputs."""
    output_fields = [
        StructField(name, DoubleType(), nullable=False) for name in output_cols
    ]
    input_df = df.select(*map(quoted, dict.fromkeys(keep)), values.alias(VALUES_COLUMN))
    return input_df.mapInArrow(
        batch_fn, StructType([*(df.schema[name] for name in keep), *output_fields])
    )


def map_feature_batches(
    df: DataFrame,
    features: Sequence[str],
    batch_fn: BatchFunction,
    keep: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Run ``map_value_batches`` on a model's features. They are matched by name; unused ones never leave the JVM.

    The features are packed into one array because serializing rows to Python has a per-column overhead.
    """
    if missing := sorted(set(features) - set(df.columns)):
        raise ValueError(
            f"the model needs features that the table lacks: {', '.join(missing)}"
        )
    values_sql = ", ".join(f"double({quoted(name)})" for name in features)
    return map_value_batches(
        df,
        F.expr(f"CAST(array({values_sql}) AS array<double>)"),
        batch_fn,
        keep,
        output_cols,
    )


def predict_ensembles(
    df: DataFrame, ensembles: Mapping[str, Ensemble], keep: Sequence[str] = KEYS
) -> DataFrame:
    """Return the ``keep`` columns and one prediction column named after each ensemble, computed in a single pass.

    As a single SQL expression, even a small ensemble exceeds the JVM's method size limit for compilation, so tree
    traversal is vectorized over batches of rows instead.
    """
    features = sorted(
        {name for ensemble in ensembles.values() for name in ensemble.features}
    )
    feature_indices = {
        name: [*map(features.index, ensemble.features)]
        for name, ensemble in ensembles.items()
    }

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = list_array_to_matrix(batch[VALUES_COLUMN], len(features))
            scores = [
                ensemble.predict(values[feature_indices[name]])
                for name, ensemble in ensembles.items()
            ]
            yield pa.record_batch(
                [*batch.select(keep).columns, *scores], names=[*keep, *ensembles]
            )

    return map_feature_batches(df, features, predict_batches, keep, list(ensembles))


def predict_scores(
    features: DataFrame, ensemble: Ensemble, keep: Sequence[str] = KEYS
) -> DataFrame:
    """Return the ``keep`` columns and ``predicted_score`` for every row."""
    return predict_ensembles(features, {"predicted_score": ensemble}, keep)
