"""Self-join each cell in tiles of bounded size and group the matches into connected components.

A similarity join partitions its *nodes* into cells so that every similar pair shares a cell. An
oversized cell is split into blocks, and each pair of blocks is a *tile* joined by one task. Tasks
emit match counts and a spanning forest of their edges, at most one row per node. The matching
pairs, which grow quadratically with the size of a near-duplicate cluster, never leave the task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from recoup.operators.graph import connected_components
from recoup.operators.joins import enrich
from recoup.runtime.scratch import materialize

# Takes two row slices of a tile and returns the indices of matching pairs, relative to each slice.
Matcher = Callable[[slice, slice], tuple[np.ndarray, np.ndarray]]

_STRIP_ROWS = 128


def join_cells(
    members: DataFrame, make_matcher: Callable[[pa.Table], Matcher], block_rows: int
) -> DataFrame:
    """Return each matched ``node`` per tile, with its degree (``partners``) and root (``leader``).

    ``members`` needs a ``cell``, a bigint ``node``, ``copies`` (its weight in neighbours' degrees)
    and any columns the matcher reads. Replicas, flagged as ``visitor``, never match each other.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, make_matcher)

    tiles = _replicate_to_tiles(members, block_rows).groupBy("cell", "low", "high")
    return tiles.applyInArrow(
        process_tile, "node bigint, partners bigint, leader bigint"
    )


def assign_component_ids(forest: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each matched ``node`` to its ``component`` and ``component_id`` (min ``first_id``)."""
    components = connected_components(forest.select("node", "leader"))
    component_nodes = materialize(
        components.join(nodes.select("node", "first_id"), "node")
    )
    min_ids = component_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return enrich(component_nodes, min_ids, "component").drop("first_id")


def _replicate_to_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Copy each member to all tiles (``low``, ``high``) of its ``block``, replica blocks last."""
    is_replica = col("visitor")
    block_counts = members.groupBy("cell").agg(
        greatest(ceil(count_if(~is_replica) / block_rows), lit(1)).alias("home_blocks"),
        ceil(count_if(is_replica) / block_rows).alias("visitor_blocks"),
    )
    oversized_cells = materialize(
        block_counts.where(greatest("home_blocks", "visitor_blocks") > 1)
    )
    n_primary_blocks = coalesce("home_blocks", lit(1))
    n_replica_blocks = coalesce("visitor_blocks", lit(0))
    node_hash = xxhash64("node")
    replica_block = when(
        is_replica & (n_replica_blocks > 0),
        n_primary_blocks + pmod(node_hash, n_replica_blocks),
    )
    paired_blocks = sequence(
        lit(0),
        when(is_replica, n_primary_blocks).otherwise(
            n_primary_blocks + n_replica_blocks
        )
        - 1,
    )
    replicated = enrich(members, oversized_cells, "cell").select(
        *members.columns,
        replica_block.otherwise(pmod(node_hash, n_primary_blocks)).alias("block"),
        explode(paired_blocks).alias("other"),
    )
    tile_columns = {"low": least("block", "other"), "high": greatest("block", "other")}
    return replicated.withColumns(tile_columns).drop("other")


def _join_tile(tile: pa.Table, make_matcher: Callable[[pa.Table], Matcher]) -> pa.Table:
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    is_right_only = tile["visitor"].to_numpy() | (tile["block"].to_numpy() != low)
    n_rows = len(is_right_only)
    n_left = np.count_nonzero(~is_right_only)
    if n_left < n_rows:
        tile = tile.take(np.argsort(is_right_only, kind="stable"))
    match = make_matcher(tile)
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(n_rows, np.int64)
    parents = np.arange(n_rows)
    for left_start in range(0, n_left, _STRIP_ROWS):
        right_start = left_start if low == high else n_left
        left, right = match(
            slice(left_start, min(left_start + _STRIP_ROWS, n_left)),
            slice(right_start, n_rows),
        )
        upper_triangle = left + left_start < right + right_start
        left = left[upper_triangle] + left_start
        right = right[upper_triangle] + right_start
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        _union_sets(parents, left, right)
    nodes = tile["node"].to_numpy()
    has_match = degrees > 0
    return pa.table(
        {
            "node": nodes[has_match],
            "partners": degrees[has_match],
            "leader": nodes[parents[has_match]],
        }
    )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each edge's endpoints in place, compressing paths so every entry points to its root."""
    while (disjoint := parents[left] != parents[right]).any():
        left = parents[left[disjoint]]
        right = parents[right[disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents
