"""Distributed connected components using randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegauge.operators.lookups import skew_safe_join
from placegauge.storage.scratch import materialize, materialized


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if any. High-degree nodes are salted in the join."""
    joined = skew_safe_join(df, mapping.toDF(column, "moved_to"), [column])
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(*df.columns)


def compose_components(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two ``node, component`` mappings, where ``later`` merges components of ``earlier`` or new nodes."""
    new_nodes = later.join(earlier, "node", "left_anti")
    return materialize(
        _relabel_nodes(earlier, "component", later).unionByName(new_nodes)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the graph with edges ``node, other``. A component's id is one of its nodes.

    Each iteration contracts every node into the node with the smallest hash among itself and its neighbours, using
    a new seed. This removes a constant fraction of the nodes regardless of topology, so even a path graph needs only
    a logarithmic number of iterations. Each iteration is materialized in the shared scratch directory.
    """
    mappings = []
    with ExitStack() as stack:
        edges = stack.enter_context(
            materialized(edges.select("node", "other").filter("node != other"))
        )
        while not mappings or not edges.isEmpty():
            symmetric_edges = edges.union(edges.select("other", "node"))
            candidates = symmetric_edges.select(
                "node", F.explode(F.array("node", "other")).alias("choice")
            )
            representative = F.min_by(
                "choice", F.xxhash64(F.lit(len(mappings)), "choice")
            ).alias("component")
            mappings.append(
                mapping := stack.enter_context(
                    materialized(candidates.groupBy("node").agg(representative))
                )
            )
            merged = _relabel_nodes(
                _relabel_nodes(edges, "node", mapping), "other", mapping
            ).filter("node != other")
            merged = merged.select(
                F.greatest("node", "other").alias("node"),
                F.least("node", "other").alias("other"),
            )
            edges = stack.enter_context(materialized(merged.distinct()))
        # Later mappings are smaller, so compose them in reverse order.
        components = mappings.pop()
        while mappings:
            components = stack.enter_context(
                materialized(_relabel_nodes(mappings.pop(), "component", components))
            )
        return materialize(components)
