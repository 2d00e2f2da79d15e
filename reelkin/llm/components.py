"""Connected components of a document graph, computed by graph contraction."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.text_arrays import mix64
from reelkin.operators.skew import prepare_for_skew_join
from reelkin.scratch import materialize, self_cleaning

EDGES_PER_TASK = 500_000


@self_cleaning
def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK, step: int = 0
) -> DataFrame:
    """Map each ``doc_id`` in columns ``a`` and ``b`` to ``component_id``, the smallest id in its component.

    Edges are partitioned evenly regardless of node degree. Each task picks a representative for every local
    component by hash, and nodes are contracted into their representatives. This shrinks even a path graph by a
    constant factor, and the contracted graph is processed recursively.
    """
    links = materialize(links)
    num_tasks = math.ceil(links.count() / links_per_task)
    if num_tasks <= 1:
        return _local_representatives(links, 1, None).selectExpr(
            "doc_id", "leader AS component_id"
        )
    representative_col = F.min_by("leader", "priority").alias("leader")
    representatives = materialize(
        _local_representatives(links, num_tasks, step)
        .groupBy("doc_id")
        .agg(representative_col)
    )
    contracted = (
        links.join(representatives.toDF("a", "leader_a"), "a")
        .join(representatives.toDF("b", "leader_b"), "b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .filter("a <> b")
        .distinct()
    )
    parent_labels = connected_components(contracted, links_per_task, step + 1).toDF(
        "leader", "label"
    )
    labels = representatives.join(parent_labels, "leader", "left").selectExpr(
        "doc_id", "coalesce(label, leader) AS label"
    )
    component_ids = labels.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labels.join(prepare_for_skew_join(component_ids), "label").select(
        "doc_id", "component_id"
    )


def _local_representatives(
    links: DataFrame, num_tasks: int, step: int | None
) -> DataFrame:
    """Map each node to its task-local component's minimum-priority node: by hash, or by id if ``step`` is None."""

    def select_representatives(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        priorities = (
            endpoints
            if step is None
            else mix64(mix64(endpoints.view(np.uint64)) + np.uint64(step)).view(
                np.int64
            )
        )
        priorities, first_idx, node_idx = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = label_components(len(priorities), *np.split(node_idx, 2))
        return pa.table(
            {"doc_id": nodes, "leader": nodes[roots], "priority": priorities[roots]}
        )

    bucketed = links.select(
        "a", "b", F.pmod(F.xxhash64("a", "b"), F.lit(num_tasks)).alias("task")
    )
    return bucketed.groupBy("task").applyInArrow(
        select_representatives, "doc_id bigint, leader bigint, priority bigint"
    )


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, using union-find with path compression."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
