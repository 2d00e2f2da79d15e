"""Detect communities in the movie similarity graph with the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. The communities are then
contracted into the nodes of a smaller graph, and this repeats until modularity stops improving. Modularity
discounts the edges expected from a node's degree alone, so a popular movie that is similar to everything
does not merge other communities. It does absorb niche movies that are similar to nothing else.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.scores import round_to_decimals
from reelkin.operators.graph import (
    LINK,
    contract_graph,
    resolve_final_labels,
    assign_group_ids,
)
from reelkin.operators.pairing import symmetrize_pairs
from reelkin.operators.skew import prepare_for_skew_join
from reelkin.scratch import IterationState, materialize, self_cleaning


@self_cleaning
def find_communities(
    pairs: DataFrame, resolution: float = 1.0, sweeps: int = 2, min_gain: float = 0.01
) -> DataFrame:
    """Assign every movie in the similar ``pairs`` to one community.

    ``community_id`` is the community's lowest movie id, and ``inside_share`` is the fraction of the movie's
    total edge weight within it. A higher ``resolution`` gives smaller communities. Each level runs ``sweeps``
    sweeps over all nodes, and iteration stops after the first level whose modularity gain is below ``min_gain``.
    """
    edges = graph = materialize(
        symmetrize_pairs(pairs).selectExpr(*LINK, "score AS weight")
    )
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1.0
    labels_by_level: list[DataFrame] = []
    best_modularity = float("-inf")
    graph_state = IterationState()
    for level in count():
        labels = _move_nodes(
            graph,
            _init_singleton_communities(graph),
            resolution / total_weight,
            sweeps,
            seed=level,
        )
        graph = graph_state.advance(
            contract_graph(graph, labels)
            .groupBy(*LINK)
            .agg(F.expr("sum(weight) AS weight"))
        )
        modularity = _modularity(graph, total_weight, resolution)
        if modularity > best_modularity:
            labels_by_level.append(labels.select("movie_id", "label"))
        if modularity < best_modularity + min_gain:
            break
        best_modularity = modularity

    # After the first level movies only move in groups, so run a final refinement sweep over individual movies.
    merged = materialize(
        _init_singleton_communities(edges)
        .drop("label")
        .join(resolve_final_labels(labels_by_level), "movie_id")
    )
    refined = _move_nodes(edges, merged, resolution / total_weight, sweeps=1, seed=0)
    assignments = materialize(
        assign_group_ids(refined).toDF("movie_id", "community_id", "community_size")
    )
    return (
        edges.join(assignments, "movie_id")
        .join(
            assignments.selectExpr(
                "movie_id AS neighbour_id", "community_id AS other_id"
            ),
            "neighbour_id",
        )
        .groupBy(*assignments.columns)
        .agg(
            F.expr(
                "try_divide(sum(if(other_id = community_id, weight, 0)), sum(weight)) AS inside_share"
            )
        )
    )


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    """Assign each node to its own community and compute its weighted ``degree``."""
    return materialize(
        graph.groupBy("movie_id").agg(
            F.expr("sum(weight) AS degree"), F.expr("movie_id AS label")
        )
    )


def _move_nodes(
    graph: DataFrame, nodes: DataFrame, null_model_factor: float, sweeps: int, seed: int
) -> DataFrame:
    """Assign each node to its current or neighbouring community with the best modularity gain, ``sweeps`` times."""
    non_loop_edges = graph.filter("movie_id <> neighbour_id")
    degree_excluding_node = "community_degree - if(option = label, degree, 0)"
    gain = round_to_decimals(
        f"weight - {null_model_factor}D * degree * ({degree_excluding_node})", 9
    )
    best_label = F.max(F.struct(gain, F.expr("option = label"), "option")).option.alias(
        "label"
    )
    state = IterationState()
    for step in range(2 * sweeps):
        # Update a random half of the nodes per step, because neighbours that move simultaneously just swap communities.
        active_edges = non_loop_edges.filter(
            f"pmod(hash(movie_id, {seed}, {step // 2}), 2) = {step % 2}"
        )
        self_loops = nodes.selectExpr(
            "movie_id", "movie_id AS neighbour_id", "0D AS weight"
        )
        community_degrees = nodes.groupBy(F.expr("label AS option")).agg(
            F.expr("sum(degree) AS community_degree")
        )
        nodes = state.advance(
            active_edges.unionByName(self_loops)
            .join(
                nodes.selectExpr("movie_id AS neighbour_id", "label AS option"),
                "neighbour_id",
            )
            .groupBy("movie_id", "option")
            .agg(F.expr("sum(weight) AS weight"))
            .join(prepare_for_skew_join(community_degrees), "option")
            .join(nodes, "movie_id")
            .groupBy("movie_id", "degree")
            .agg(best_label)
        )
    return nodes


def _modularity(
    contracted_graph: DataFrame, total_weight: float, resolution: float
) -> float:
    """Compute the modularity of a contracted graph, where each self-loop holds a community's internal weight."""
    weight_fractions = contracted_graph.groupBy("movie_id").agg(
        (F.expr("sum(if(movie_id = neighbour_id, weight, 0))") / total_weight).alias(
            "inside"
        ),
        (F.sum("weight") / total_weight).alias("touching"),
    )
    return (
        weight_fractions.selectExpr(
            f"sum(inside - {resolution}D * touching * touching)"
        ).first()[0]
        or 0.0
    )
