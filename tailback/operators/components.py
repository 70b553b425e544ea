"""Compute connected components by iterative, partition-local graph contraction."""

import math
from functools import partial

from pyspark.sql import DataFrame

from tailback.functions.sql import aliased_columns
from tailback.operators.kernels import local_roots
from tailback.workspace import checkpoint_dataframe

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by a member node.

    Each task merges its partition's edges, at most about ``edges_per_task`` at a time. Nodes shared between
    tasks link their local roots, and these edges form a much smaller graph for the next iteration. The ``near``
    column is a partitioning hint that co-locates edges likely to be connected; it does not affect correctness.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    merge_locally = partial(local_roots, max_edges=edges_per_task)
    edges = edges.hint("rebalance", "near").select("a", "b")
    levels = []
    while True:
        roots = checkpoint_dataframe(
            edges.mapInArrow(merge_locally, f"node {node_type}, root {node_type}")
        )
        levels.append(
            roots.groupBy("node").agg(
                *aliased_columns(component="min(root)", sightings="count(*)")
            )
        )
        root_edges = roots.join(levels[-1].filter("sightings > 1"), "node").filter(
            "root <> component"
        )
        edges = checkpoint_dataframe(
            root_edges.selectExpr("root AS a", "component AS b").distinct()
        )
        num_edges = edges.count()
        if not num_edges:
            break
        edges = edges.repartitionByRange(
            math.ceil(num_edges / edges_per_task), "a", "b"
        )

    labels = levels.pop().select("node", "component")
    for level in reversed(levels):
        component_mapping = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = level.join(component_mapping, "component", "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels
