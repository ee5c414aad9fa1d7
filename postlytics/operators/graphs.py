"""Iterative graph algorithms on edge DataFrames.

Every step is a salted join or an aggregation, so a node's neighbours are never collected in a single task. Each
step is checkpointed to shared scratch space, so losing an executor recomputes at most that step. Intermediate
checkpoints are deleted at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from postlytics.operators.skew import HotKeys, salted_join
from postlytics.sources.scratch import ScratchSpace

_SWEEPS_PER_CYCLE = 3


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node, which gets no row of its own.

    ``edges`` must have ``low`` and ``high``, with ``low < high``. Alternating large-star and small-star steps
    (Kiveris et al., 2014) converge in a logarithmic number of iterations, even on long chains.
    """
    with ScratchSpace(edges.sparkSession) as checkpoints:
        edges = checkpoints.keep(edges.select("high", "low").distinct())
        while not _is_star_forest(edges):
            edges = checkpoints.keep(
                _small_star(_large_star(edges), HotKeys(edges, ["high"]))
            )
        return scratch.keep(edges.toDF("node", "component"))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    relinked_node = when(col("low") == col("smallest"), col("high")).otherwise(
        col("low")
    )
    return (
        hot_keys.join(edges, _smallest_neighbours(edges))
        .select(relinked_node, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_leaf) AND count(*) > 1 AS is_tangled")
    )
    return nodes.where("is_tangled").isEmpty()


def tree_roots(
    edges: DataFrame, keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Return the ``root`` and ``depth`` of every ``node`` that has a ``parent``, in forests identified by ``keys``.

    Uses pointer jumping: each iteration replaces a node's known ancestor with that ancestor's own, doubling the
    distance covered.
    """
    paths = edges.selectExpr(
        *keys, "node", "parent AS root", "1 AS depth", "false AS is_done"
    )
    with ScratchSpace(edges.sparkSession) as checkpoints:
        while not paths.where("NOT is_done").isEmpty():
            next_hops = paths.selectExpr(
                *keys, "node AS root", "struct(root, depth, is_done) AS onward"
            )
            extended_paths = salted_join(
                paths.where("NOT is_done"), next_hops, [*keys, "root"], "left"
            ).selectExpr(
                *keys,
                "node",
                "coalesce(onward.root, root) AS root",
                "depth + coalesce(onward.depth, 0) AS depth",
                "coalesce(onward.is_done, true) AS is_done",
            )
            paths = checkpoints.keep(extended_paths.unionByName(paths.where("is_done")))
        return scratch.keep(paths.drop("is_done"))


def page_rank(
    edges: DataFrame, scratch: ScratchSpace, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``rank`` and ``in_degree`` of every ``node``, given weighted edges from ``source`` to ``target``.

    A node's rank is its damped incoming contributions plus a uniform base rank. Ranks sum to 1, so the base rank
    is derived from the total contributions, which also redistributes the rank of dangling nodes.
    """
    with ScratchSpace(edges.sparkSession) as checkpoints:
        edges = checkpoints.keep(edges)
        nodes = checkpoints.keep(
            edges.selectExpr("stack(2, source, weight, target, NULL) AS (node, weight)")
            .groupBy("node")
            .agg(
                F.sum("weight").alias("out_weight"),
                count_if(isnull("weight")).alias("in_degree"),
            )
        )
        node_count = max(nodes.count(), 1)

        out_edges = edges.withColumnRenamed("source", "node")
        hot_keys = HotKeys(out_edges, ["node"])
        transitions = hot_keys.join(out_edges, nodes).selectExpr(
            "node", "target", "weight / out_weight AS share"
        )
        # Apply the base rank after aggregating, so every pass over the edges reuses the same generated code.
        sums = F.sum("share").alias("shares"), F.sum(
            zeroifnull("received") * col("share")
        ).alias("passed_on")
        contributions, base_rank = (
            nodes.selectExpr("node", "0D AS received").limit(0),
            1 / node_count,
        )
        with hot_keys.repeated_join(transitions) as join_edges:
            for _ in range(iterations):
                target_sums = checkpoints.keep(
                    join_edges(contributions).groupBy("target").agg(*sums)
                )
                incoming_rank = base_rank * col("shares") + damping * col("passed_on")
                contributions = target_sums.select("target", incoming_rank).toDF(
                    "node", "received"
                )
                base_rank = (
                    1 - damping * (contributions.agg(F.sum("received")).first()[0] or 0)
                ) / node_count
        rank = base_rank + damping * zeroifnull("received")
        return scratch.keep(
            nodes.join(contributions, "node", "left").select(
                "node", rank.alias("rank"), "in_degree"
            )
        )


def find_communities(
    edges: DataFrame, scratch: ScratchSpace, min_gain: float = 0.01
) -> DataFrame:
    """Assign a ``community`` to every ``node``, treating the materialized, weighted ``edges`` as undirected.

    Follows the Louvain method (Blondel et al., 2008). Nodes move between communities while modularity improves,
    then each community is contracted to a single node. This repeats until a level gains less than ``min_gain``.
    """
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)", "weight"
    )
    with ScratchSpace(edges.sparkSession) as checkpoints:
        members, gain = _move_nodes(adjacency, min_gain, checkpoints)
        labels = members
        while gain >= min_gain:
            hot_keys = HotKeys(adjacency, ["node"])
            for _ in ("node", "neighbour"):
                adjacency = hot_keys.join(adjacency, labels).selectExpr(
                    "neighbour AS node", "community AS neighbour", "weight"
                )
            adjacency = checkpoints.keep(
                adjacency.groupBy("node", "neighbour").agg(
                    F.sum("weight").alias("weight")
                )
            )
            labels, gain = _move_nodes(adjacency, min_gain, checkpoints)
            merged = salted_join(
                members, labels.toDF("community", "merged"), ["community"]
            )
            members = checkpoints.keep(merged.selectExpr("node", "merged AS community"))
        return scratch.keep(members)


def _move_nodes(
    adjacency: DataFrame, min_gain: float, scratch: ScratchSpace
) -> tuple[DataFrame, float]:
    """Return the best ``community`` found for each ``node`` and the modularity gain over singleton communities.

    In each sweep, all nodes move synchronously to the neighbouring community with the highest modularity gain
    (Barber and Clark, 2009). Unlike plain label propagation, this stops a hub's label from taking over the graph.
    To prevent oscillation between neighbours, a node may move to a smaller community only once per cycle of
    sweeps. Iteration stops when a full cycle gains less than ``min_gain``.
    """
    nodes = scratch.keep(
        adjacency.groupBy("node").agg(
            F.sum("weight").alias("degree"), count("*").alias("ties")
        )
    )
    total_degree = nodes.agg(F.sum("degree")).first()[0] or 1
    hot_keys = HotKeys(nodes, ["node"], F.sum("ties"))
    # Self-loops move with their node, so they get zero weight. They keep the current community among the candidates.
    candidate_edges = adjacency.where("node != neighbour").union(
        nodes.selectExpr("node", "node", "0")
    )
    labels = nodes.selectExpr("node", "degree", "node AS community")
    modularities, label_history = [], []
    with hot_keys.repeated_join(candidate_edges) as join_edges:
        while (
            len(label_history) <= _SWEEPS_PER_CYCLE
            or max(modularities) - max(modularities[:-_SWEEPS_PER_CYCLE]) >= min_gain
        ):
            volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
            labels_with_volume = salted_join(labels, volumes, ["community"])
            weights = (
                join_edges(labels_with_volume)
                .groupBy("neighbour", "community", "volume")
                .agg(F.sum("weight"))
            )
            candidates = hot_keys.join(
                weights.toDF("node", "option", "option_volume", "weight"),
                labels_with_volume,
            )
            allow_smaller = (
                bool(label_history) and len(label_history) % _SWEEPS_PER_CYCLE == 0
            )
            next_labels = scratch.keep(
                _best_candidate_communities(candidates, total_degree, allow_smaller)
            )
            modularities.append(
                (next_labels.agg(F.sum("surplus")).first()[0] or 0) / total_degree
            )
            label_history.append(labels.drop("degree"))
            labels = next_labels.drop("surplus")
    return (
        label_history[modularities.index(max(modularities))],
        max(modularities) - modularities[0],
    )


def _best_candidate_communities(
    candidates: DataFrame, total_degree: int, allow_smaller: bool
) -> DataFrame:
    """Select the candidate community (``option``) with the highest modularity gain for each node.

    ``surplus`` is the node's actual minus expected edge weight to its community before the move. Summed over all
    nodes and divided by ``total_degree``, it gives the modularity, excluding the constant self-loop term.
    """
    gain = expr(
        f"weight - degree / {total_degree} * (option_volume - if(option = community, degree, 0))"
    )
    modularity_term = expr(
        f"if(option = community, weight - degree / {total_degree} * volume, 0)"
    )
    is_at_least_as_large = expr(
        "option_volume > volume OR (option_volume = volume AND option >= community)"
    )
    return (
        candidates.where(is_at_least_as_large | lit(allow_smaller))
        .groupBy("node", "degree")
        .agg(
            F.max(struct(gain, "option")).option.alias("community"),
            F.sum(modularity_term).alias("surplus"),
        )
    )
