"""Connected components of the near-duplicate graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.operators.joins import skew_aware_join
from starprofile.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, given edges ``(node, parent)`` with ``parent < node``.

    The root is the smallest node in a component and has no row of its own. Large-star and
    small-star steps alternate until every component is a star (Kiveris et al., 2014). Each step
    needs only each node's smallest neighbour, so no task holds all edges of a large component.
    """
    while True:
        edges = materialize(edges.select("node", "parent").distinct(), "links")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _small_star(materialize(_large_star(edges), "links"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "smallest")
    joined_df = skew_aware_join(edges, min_parents, ["parent"], "node", "left")
    return joined_df.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    return skew_aware_join(edges, min_parents, ["node"], "parent").selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").count() == 0


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges in place to a task-local union-find forest.

    ``roots[i]`` is the smallest index in the component that contains ``i``.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
