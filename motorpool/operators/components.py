"""Connected components using randomised graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.operators.joins import join_summary, union_by_name
from motorpool.scratch import materialize
from motorpool.session import task_rows


def connected_components(links: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Label each node with its ``component``, connecting nodes that share a ``value_col`` value.

    Connections are transitive. Each value is *owned* by its lowest node, and its other nodes are
    linked to that owner, which gives one edge per row instead of one per pair. Summing
    ``n_owned`` over a component gives its number of distinct values. ``links`` is read several
    times, so pass a materialized table.
    """
    owners = links.groupBy(value_col).agg(F.min(node_col).alias("owner"))
    edges = join_summary(links, owners, value_col).selectExpr(
        f"{node_col} AS a", "owner AS b"
    )
    node_rows = union_by_name(
        [
            links.select(node_col),
            owners.selectExpr(f"owner AS {node_col}", "1 AS owned"),
        ]
    )
    nodes = node_rows.groupBy(node_col).agg(F.count("owned").alias("n_owned"))
    labelled = nodes.join(
        label_nodes(edges).toDF(node_col, "component"), node_col, "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))


def label_nodes(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list with columns ``a`` and ``b``.

    Every node merges into the node with the lowest hash among itself and its neighbours. This
    shrinks the graph by a constant factor regardless of its shape, so even a long chain needs only
    a logarithmic number of rounds before the remaining graph fits in one task.
    """
    edges = edges.where("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    edges = materialize(edges.distinct())
    if edges.count() <= task_rows(edges.sparkSession):
        node_type = dict(edges.dtypes)["a"]
        return edges.groupBy().applyInArrow(
            union_find, f"node {node_type}, component {node_type}"
        )

    candidates = edges.selectExpr("stack(4, a, a, a, b, b, b, b, a) AS (node, target)")
    min_hash_target = F.expr(
        f"min(struct(xxhash64({depth}, target), target)).target"
    ).alias("target")
    merge_targets = materialize(candidates.groupBy("node").agg(min_hash_target))
    contracted = (
        edges.join(merge_targets.toDF("a", "new_a"), "a")
        .join(merge_targets.toDF("b", "new_b"), "b")
        .selectExpr("new_a AS a", "new_b AS b")
    )
    contracted_labels = label_nodes(contracted, depth + 1).toDF("target", "component")
    labels = merge_targets.join(contracted_labels, "target", "left")
    return materialize(
        labels.selectExpr("node", "coalesce(component, target) AS component")
    )


def union_find(edges: pa.Table) -> pa.Table:
    """Label a small graph by linking higher roots to lower ones until adjacent nodes share a root.

    Each component is labelled with its lowest node, so results are deterministic on task retries.
    """
    endpoints = pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
    nodes = endpoints.unique().sort()
    endpoint_indices = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    parent = np.arange(len(nodes))
    while not np.array_equal(*(roots := parent[endpoint_indices])):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return pa.table({"node": nodes, "component": nodes.take(parent)})
