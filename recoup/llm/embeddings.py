"""Group near-duplicate embeddings using an exact range join on the unit sphere.

For unit vectors, a cosine similarity of at least ``c`` means a distance of at most
``sqrt(2 - 2c)``. Each vector's primary cell is the Voronoi cell of its nearest pivot. A match in
another cell lies across the boundary between the two pivots, so by the triangle inequality only
vectors within that distance of the boundary need to be replicated to the other cell. Cells are
then joined independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
)

from recoup.llm.batches import limit_arrow_batch_size
from recoup.llm.cells import Matcher, join_cells, assign_component_ids
from recoup.operators.joins import enrich
from recoup.runtime.scratch import materialize

# Well above the rounding error of a dot product, so rounding never drops a required replica.
_TOLERANCE = 1e-9
_BATCH_ROWS = 512


@dataclass(frozen=True)
class PivotConfig:
    """Partitioning settings for the join. They never affect its result.

    One pivot is sampled per ``cell_rows`` vectors, up to ``max_pivots``, which bounds the data
    sent to each task. Cells with more than twice ``cell_rows`` rows are joined in tiles.
    """

    cell_rows: int = 2048
    max_pivots: int = 4096


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = "label",
    layout: PivotConfig = PivotConfig(),
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` into groups of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match if their vectors have the same dimension, their double-precision cosine
    similarity is at least ``min_cosine``, and the ``within`` column, if given, is equal and
    non-null. Vectors that are null, empty, zero or contain a null or non-finite element never
    match. Duplicate rows match each other. ``component_id`` is the minimum id in the row's
    connected component. ``kept`` is true if that is the row's own id, and false for a null id.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    hashed_vectors = _add_space_and_digest(limit_arrow_batch_size(vectors), within)
    valid_vectors = hashed_vectors.where(col("usable"))
    distinct_vectors = valid_vectors.groupBy("space", "digest").agg(
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    n_pivots = min(math.ceil(vectors.count() / layout.cell_rows), layout.max_pivots)
    cells = _assign_cells(
        _sample_pivots(valid_vectors, n_pivots), math.sqrt(2 - 2 * min_cosine)
    )
    nodes = materialize(
        distinct_vectors.withColumns(
            {"cells": cells, "node": monotonically_increasing_id()}
        )
    )
    forest = materialize(_link_within_cells(nodes, min_cosine, 2 * layout.cell_rows))
    degrees = forest.groupBy("node").agg(F.sum("partners").alias("partners"))
    node_results = nodes.join(degrees, "node", "left").join(
        assign_component_ids(forest, nodes), "node", "left"
    )
    node_results = node_results.select(
        lit(True).alias("usable"),
        "digest",
        (coalesce("partners", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id").cast("bigint")
    return enrich(hashed_vectors, node_results, ["digest", "usable"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _add_space_and_digest(vectors: DataFrame, within: str | None) -> DataFrame:
    """Add a blocking key (``space``) and a 128-bit ``digest`` shared by exact duplicates."""
    vector = col("embedding")
    group_key = col(within) if within else lit(0)
    space = concat_ws(":", size(vector), group_key.cast("string"))
    # NaN sorts above infinity, so the min and max are enough to detect non-finite elements.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = size(array_compact(vector)) == size(vector)
    is_valid = (
        group_key.isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    digest_halves = [
        xxhash64(lit(half), space, vector).alias(half) for half in ("high", "low")
    ]
    return vectors.select(
        "vec_id",
        vector.alias("vector"),
        space.alias("space"),
        struct(*digest_halves).alias("digest"),
        coalesce(is_valid, lit(False)).alias("usable"),
    )


def _sample_pivots(valid_vectors: DataFrame, n_pivots: int) -> dict[str, np.ndarray]:
    """Sample up to ``n_pivots`` unit vectors, keyed by space. A space with none is one cell."""
    sample = (
        valid_vectors.orderBy(xxhash64("vec_id", "digest"))
        .limit(n_pivots)
        .select("space", "vector")
    )
    table = sample.toArrow()
    return {
        space: np.unique(_l2_normalize(table["vector"].take(indices)), axis=0)
        for space, indices in _group_indices_by_value(table["space"])
    }


def _assign_cells(pivots: dict[str, np.ndarray], radius: float) -> Column:
    """Return the cells of each ``vector`` in its ``space``: primary first, then replica cells."""

    @arrow_udf("array<int>")
    def assign_cells_udf(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        assignments = [[0]] * len(spaces)
        for space, indices in _group_indices_by_value(spaces):
            if space not in pivots:
                continue
            for batch in np.array_split(indices, math.ceil(len(indices) / _BATCH_ROWS)):
                primary_cells, replica_masks = _assign_to_pivots(
                    _l2_normalize(vectors.take(batch)), pivots[space], radius
                )
                for index, primary_cell, replica_mask in zip(
                    batch, primary_cells.tolist(), replica_masks
                ):
                    assignments[index] = [
                        primary_cell,
                        *np.flatnonzero(replica_mask).tolist(),
                    ]
        return pa.array(assignments, pa.list_(pa.int32()))

    return assign_cells_udf("space", "vector")


def _assign_to_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's primary cell and a mask of the cells it is replicated to."""
    cosines = unit_vectors @ pivots.T
    primary_cells = cosines.argmax(axis=1)
    unique_cells, inverse = np.unique(primary_cells, return_inverse=True)
    pivot_distances = np.sqrt(2 - 2 * (pivots[unique_cells] @ pivots.T) + _TOLERANCE)[
        inverse
    ]
    boundary_distances = (
        cosines.max(axis=1, keepdims=True) - cosines - _TOLERANCE
    ) / pivot_distances
    # Both vectors of a match are near the boundary, so replicating in one direction is enough.
    # Choosing the direction by parity balances the load across cells.
    cell_offsets = np.arange(len(pivots)) - primary_cells[:, None]
    is_candidate = ((cell_offsets > 0) == (cell_offsets % 2 == 1)) & (cell_offsets != 0)
    return primary_cells, is_candidate & (boundary_distances <= radius)


def _link_within_cells(
    nodes: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    def make_matcher(tile: pa.Table) -> Matcher:
        unit_vectors = _l2_normalize(tile["vector"])
        return lambda left, right: np.nonzero(
            unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        )

    exploded = nodes.select("*", posexplode("cells").alias("stop", "pivot"))
    members = exploded.select(
        struct("space", "pivot").alias("cell"),
        (col("stop") > 0).alias("visitor"),
        "node",
        "copies",
        "vector",
    )
    return join_cells(members, make_matcher, block_rows)


def _group_indices_by_value(
    values: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[str, np.ndarray]]:
    indexed = pa.table({"value": values, "row": np.arange(len(values))})
    groups = indexed.group_by("value", use_threads=False).aggregate([("row", "list")])
    return zip(groups["value"].to_pylist(), groups["row_list"].to_numpy())


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension, rescaling first to avoid overflow and underflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
