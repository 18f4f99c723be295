"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the fingerprints' Hamming distance. Points within distance ``d`` differ along at
most ``d`` axes, so they share a cell in at least one of ``d + 1`` unit grids on disjoint axes.
Oversized cells are subdivided along the remaining axes. Within a cell, candidate pairs that pass
the bound are verified by exact Hamming distance, so there are no false negatives or positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from recoup.llm.batches import limit_arrow_batch_size
from recoup.llm.cells import Matcher, join_cells, assign_component_ids
from recoup.llm.rows import document_key, pack_columns, unpack_columns, text_or_empty
from recoup.operators import union_all
from recoup.operators.joins import enrich, anti_join, semi_join
from recoup.operators.picking import first_per_key, nulls_last
from recoup.runtime.scratch import materialize

_HASH_SEED = 42
_BITS = 64

# If another level would exceed this many grids, the remaining oversized cells are joined in tiles.
_MAX_GRIDS = 1024


@dataclass(frozen=True)
class SimHashConfig:
    """Matching criteria and tuning parameters for near-duplicate detection.

    ``segment_bits`` and ``cell_rows`` only affect performance. Narrower segments preserve more of
    the fingerprint and give a tighter bound. Cells with more than ``cell_rows`` rows are split.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    cell_rows: int = 8192

    def __post_init__(self) -> None:
        if self.segment_bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("segments must divide a fingerprint evenly")
        if (
            min(self.shingle_words, self.cell_rows) < 1
            or not 0 <= self.max_distance <= _BITS
        ):
            raise ValueError(f"impossible settings: {self}")


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` (bigint), ``component_id`` and ``group`` for
    each row. ``component_id`` is the smallest ID in the component, including the row's own, and is
    null only if all of those IDs are null. Only ASCII letters are lowercased, and a text shorter
    than a shingle is treated as one shingle. A text with no words has fingerprint zero and is
    matched like any other.
    """

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            fingerprint(text, config.shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(buffer, ">i8").astype(np.int64))

    fingerprints = limit_arrow_batch_size(docs).select(
        document_key().alias("key"),
        fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint"),
    )
    return link_fingerprints(
        materialize(fingerprints.select("key.*", "fingerprint")), config
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group of near duplicates.

    Null IDs sort last, and ties are broken by row content. Texts are shuffled once; only rows with
    a duplicate key may be shuffled again for deduplication.
    """
    groups = (
        find_near_duplicate_groups(docs, config)
        .groupBy("group", "doc_id", "text_hash")
        .count()
    )
    canonical = first_per_key(groups, "group", [*nulls_last("doc_id"), "text_hash"])
    keys = materialize(
        canonical.select(struct("doc_id", "text_hash").alias("key"), "count")
    )
    unique_keys = keys.where(col("count") == 1)
    duplicate_keys = keys.where(col("count") > 1)
    rows = pack_columns(docs, key=document_key())
    deduplicated = enrich(rows, unique_keys, "key", "left_semi")
    if not duplicate_keys.isEmpty():
        tiebreaker = to_json(col("row").dropFields("text"))
        duplicates = enrich(rows, duplicate_keys, "key", "left_semi")
        deduplicated = deduplicated.unionByName(
            first_per_key(duplicates, "key", [tiebreaker])
        )
    return unpack_columns(deduplicated)


def link_fingerprints(
    df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``component_id`` and ``group`` to rows with a ``doc_id`` and a bigint ``fingerprint``.

    ``group`` is a representative fingerprint, so it also identifies components with only null IDs.
    """
    by_fingerprint = df.groupBy(col("fingerprint").alias("node"))
    nodes = materialize(by_fingerprint.agg(F.min("doc_id").alias("first_id")))
    members = _assign_grid_cells(nodes, config).withColumns(
        {"copies": lit(1), "visitor": lit(False)}
    )

    def make_matcher(tile: pa.Table) -> Matcher:
        points, fingerprints = (
            tile[name].to_numpy().view(np.uint64) for name in ("point", "node")
        )

        def match(left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
            manhattan = np.bitwise_count(points[left, None] ^ points[right])
            candidates = np.flatnonzero(manhattan <= config.max_distance)
            left_idx, right_idx = np.divmod(candidates, max(manhattan.shape[1], 1))
            hamming = np.bitwise_count(
                fingerprints[left][left_idx] ^ fingerprints[right][right_idx]
            )
            return (
                left_idx[hamming <= config.max_distance],
                right_idx[hamming <= config.max_distance],
            )

        return match

    components = assign_component_ids(
        join_cells(members, make_matcher, config.cell_rows), nodes
    )
    groups = nodes.join(components, "node", "left").select(
        col("node").alias("fingerprint"),
        coalesce("component_id", "first_id").alias("component_id"),
        coalesce("component", "node").alias("group"),
    )
    return enrich(df, groups, "fingerprint").select(
        *df.columns, "component_id", "group"
    )


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute a big-endian SimHash from the bits set in over half of the XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()


def _embed_fingerprint(fingerprint: Column, segment_bits: int) -> Column:
    """Encode each segment's popcount in unary, so XOR and popcount give the Manhattan distance."""
    counts = []
    for offset in range(0, _BITS, segment_bits):
        segment = shiftrightunsigned(fingerprint, offset).bitwiseAND(
            (1 << segment_bits) - 1
        )
        unary = (
            call_function("shiftleft", lit(1).cast("bigint"), bit_count(segment)) - 1
        )
        counts.append(shiftleft(unary, offset))
    return reduce(lambda acc, count: acc.bitwiseOR(count), counts)


def _assign_grid_cells(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each ``node`` and its ``point`` once per assigned ``cell``, which is the join key."""
    fanout = config.max_distance + 1
    point = _embed_fingerprint(col("node"), config.segment_bits)
    members = nodes.select("node", point.alias("point"), lit(0).alias("grid"))
    masks, finalized = [0], []
    while True:
        masks = [
            child_mask for mask in masks for child_mask in _split_grid(mask, config)
        ]
        signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
        grids = sequence(col("grid") * fanout, col("grid") * fanout + fanout - 1)
        cell_coords = col("point").bitwiseAND(lit(signed_masks)[col("grid")])
        members = members.withColumn("grid", explode(grids)).withColumn(
            "cell", xxhash64(lit(len(finalized)), "grid", cell_coords)
        )
        if not len(masks) < len(masks) * fanout <= _MAX_GRIDS:
            break
        cell_sizes = members.groupBy("cell").count()
        oversized_cells = materialize(cell_sizes.where(col("count") > config.cell_rows))
        if oversized_cells.isEmpty():
            break
        finalized.append(anti_join(members, oversized_cells, "cell"))
        members = materialize(semi_join(members, oversized_cells, "cell"))
    return union_all([*finalized, members]).drop("grid")


def _split_grid(mask: int, config: SimHashConfig) -> list[int]:
    """Assign a grid's unused axes to its subgrids round-robin. Each grid is a bitmask of axes."""
    fanout = config.max_distance + 1
    width = config.segment_bits
    axes = (((1 << width) - 1) << offset for offset in range(0, _BITS, width))
    unused_axes = [axis for axis in axes if not axis & mask]
    return [mask | sum(unused_axes[i::fanout]) for i in range(fanout)]
