"""Connected components and shortest paths on undirected graphs, using joins and aggregates.

Both operators take ``edges_df``, a DataFrame whose two columns are the endpoints of an edge.
Duplicates, self-loops and null endpoints are allowed. A node's neighbours are only ever reduced by
an aggregate, so high-degree nodes cause no skew. Every pass is materialized to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from recoup.operators import union_all
from recoup.operators.joins import enrich, anti_join
from recoup.runtime.scratch import materialize

# Number of search passes after which it is worth contracting chains again.
_INITIAL_MAX_PASSES = 6


class _Wave(NamedTuple):
    """A search frontier: the nodes improved in one pass, with their min and max distance."""

    nodes: DataFrame
    nearest: int
    farthest: int


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one row per non-isolated ``node``, with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is assigned to the
    lowest-hashed of itself and its neighbours, and edges within each group are dropped. The graph
    shrinks by a constant fraction per pass, so even a long chain takes O(log n) passes.
    """
    edges = materialize(_canonicalize_edges(edges_df))
    mappings = []
    for step in count():
        # Reusing a seed for two passes collapses any star; changing it keeps chains shrinking.
        mappings.append(_pick_representatives(edges, seed=step // 2))
        for endpoint in ("a", "b"):
            edges = enrich(
                edges, mappings[-1].toDF(endpoint, f"merged_{endpoint}"), endpoint
            )
        edges = materialize(_canonicalize_edges(edges.select("merged_a", "merged_b")))
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = enrich(mapping, final_labels, "component").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def nearest_sources(edges_df: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    ``sources`` has a single column of nodes. Ties go to the smallest source. A plain
    breadth-first search needs one pass over the graph per hop. Here chains are first contracted
    in O(log n) passes, and distances are propagated only between *junctions*: the sources and
    the nodes of degree three or more.
    """
    edges = materialize(_canonicalize_edges(edges_df))
    weighted_edges = _symmetrize_edges(edges).withColumn(
        "length", lit(1).cast("bigint")
    )
    zero_distance = struct(
        lit(0).cast("bigint").alias("hops"), col("node").alias("source")
    )
    source_nodes = materialize(
        sources.toDF("node").dropna().distinct().withColumn("nearest", zero_distance)
    )
    distances = _compute_distances(
        weighted_edges, [_Wave(source_nodes, 0, 0)], _INITIAL_MAX_PASSES
    )
    return distances.select(
        "node", col("nearest.hops").cast("int").alias("hops"), "nearest.source"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges as ``a < b``, dropping self-loops and null endpoints."""
    src, dst = edges.columns
    valid_edges = edges.where(col(src) != col(dst))
    return (
        valid_edges.select(least(src, dst), greatest(src, dst))
        .toDF("a", "b")
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    endpoints = stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    return edges.select(endpoints, *extra_cols)


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("name")
        )

    representative = F.min(least(rank_by_hash("node"), rank_by_hash("neighbour")))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(representative["name"].alias("component"))
    )


def _compute_distances(
    edges: DataFrame, frontiers: list[_Wave], max_passes: int
) -> DataFrame:
    """Return each reachable ``node`` with its ``nearest`` (hops, source); ``edges`` is symmetric.

    Contracting chains into single edges also removes dead ends, which can turn junctions into new
    chains. So if the search has not converged after ``max_passes``, the unvisited part of the graph
    is contracted again, edges of settled nodes are dropped, and it resumes from ``frontiers``.
    """
    edge = struct("neighbour", "length")
    adjacency = edges.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.min(edge).alias("one_side"),
        F.max(edge).alias("other_side"),
    )
    chain_nodes = materialize(
        anti_join(
            adjacency.where(col("degree") <= 2), _union_frontiers(frontiers), "node"
        )
    )
    walks = _walk_to_chain_ends(chain_nodes)

    chains = walks.groupBy("node").agg(
        F.min("end").alias("a"),
        F.max("end").alias("b"),
        F.sum("length").alias("length"),
    )
    edges = edges.union(_symmetrize_edges(chains.where(col("a") != col("b")), "length"))
    settled_nodes = _union_frontiers(frontiers).where(
        col("nearest.hops") < frontiers[-1].nearest
    )
    pruned_nodes = chain_nodes.select("node").union(settled_nodes.select("node"))
    for endpoint in ("node", "neighbour"):
        edges = anti_join(edges, pruned_nodes.toDF(endpoint), endpoint)
    edges = materialize(
        edges.groupBy("node", "neighbour").agg(F.min("length").alias("length"))
    )
    if _expand_frontier(edges, frontiers, max_passes):
        junctions = (
            _union_frontiers(frontiers)
            .groupBy("node")
            .agg(F.min("nearest").alias("nearest"))
        )
    else:
        junctions = materialize(_compute_distances(edges, frontiers, 2 * max_passes))

    endpoint_distances = enrich(
        walks, junctions.withColumnRenamed("node", "end"), "end", "inner"
    )
    return junctions.union(
        endpoint_distances.groupBy("node").agg(F.min(_add_hops("length")))
    )


def _walk_to_chain_ends(chain_nodes: DataFrame) -> DataFrame:
    """For each chain node and direction, find the chain's ``end`` and the ``length`` to it.

    Uses pointer jumping: a walk is keyed by its node and first step, and stores its next step.
    Appending the walk that starts with that step doubles it. Walks on a cycle never terminate
    and are dropped once a pass completes no further walks.
    """
    incident_edges = array_distinct(array("one_side", "other_side"))
    first_steps = chain_nodes.select(
        "node", inline(incident_edges).alias("end", "length")
    )
    interior_nodes = chain_nodes.where(col("degree") == 2).withColumnRenamed(
        "node", "end"
    )
    neighbour_a = col("one_side.neighbour")
    neighbour_b = col("other_side.neighbour")
    next_step = when(neighbour_a == col("node"), neighbour_b).otherwise(neighbour_a)
    walks = materialize(
        enrich(first_steps, interior_nodes, "end").select(
            "node",
            col("end").alias("first_step"),
            "end",
            next_step.alias("next_step"),
            "length",
        )
    )
    is_active = col("next_step").isNotNull()
    previous_count = None
    while (active_count := walks.where(is_active).count()) not in (0, previous_count):
        continuations = walks.toDF(
            "end", "next_step", "new_end", "new_next_step", "added"
        )
        doubled = walks.where(is_active).join(continuations, ["end", "next_step"])
        doubled = doubled.select(
            "node",
            "first_step",
            "new_end",
            "new_next_step",
            col("length") + col("added"),
        )
        previous_count = active_count
        walks = materialize(walks.where(~is_active).union(doubled))
    return walks.where(~is_active).select("node", "end", "length")


def _expand_frontier(edges: DataFrame, frontiers: list[_Wave], max_passes: int) -> bool:
    """Advance one edge per pass, appending to ``frontiers``; return whether the search converged.

    A pass writes only the nodes it improves. It reads only the frontiers within the maximum edge
    length of the latest one, since no earlier node can be adjacent to that frontier.
    """
    max_length = edges.agg(F.max("length")).first()[0] or 0
    for _ in range(max_passes):
        candidates = enrich(edges, frontiers[-1].nodes, "node", "inner").groupBy(
            "neighbour"
        )
        candidates = candidates.agg(F.min(_add_hops("length"))).toDF("node", "nearest")
        visited = _union_frontiers(
            f for f in frontiers if f.farthest >= frontiers[-1].nearest - max_length
        )
        not_improved = (col("node") == col("known")) & (col("nearest") >= col("before"))
        improved = materialize(
            candidates.join(visited.toDF("known", "before"), not_improved, "left_anti")
        )
        min_hops, max_hops = improved.agg(
            F.min("nearest.hops"), F.max("nearest.hops")
        ).first()
        if min_hops is None:
            return True
        frontiers.append(_Wave(improved, min_hops, max_hops))
    return False


def _union_frontiers(frontiers: Iterable[_Wave]) -> DataFrame:
    return union_all(frontier.nodes for frontier in frontiers)


def _add_hops(length_col: str) -> Column:
    return struct(
        (col("nearest.hops") + col(length_col)).alias("hops"), "nearest.source"
    )
