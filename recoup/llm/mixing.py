"""Sample sources according to target weights and distribute the mix across shuffled shards.

Each source's documents are hashed into *blocks* of roughly equal size, and its target becomes an
exact block quota: every block for each full epoch, plus enough to cover the remainder. A binary
tree over the shards splits the quotas at each node with a multivariate hypergeometric draw, which
matches the distribution of a global shuffle of all blocks. Each shard traverses the tree
independently, so tasks need no coordination, and takes its own range of a permutation of each
source's quota.

The number of blocks is bounded, which also bounds the block-to-shard index. That index is
broadcast, so document text is shuffled only once, directly into its shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    floor,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from recoup.llm.rows import (
    WORD,
    document_key,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from recoup.operators.joins import enrich
from recoup.operators.ordering import add_running_totals
from recoup.runtime.scratch import materialize

Source = str | None

# Weights by source, or a function that computes them from the sources (code point order, null last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Sources are meant to be weighted by hand. Exceeding this limit raises rather than truncates.
MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler requires a population of fewer than 10^9 blocks.
_MAX_SAMPLING_BLOCKS = 500_000_000

# Blocks per row of the shard index. Each block's shard id takes four bytes.
_PAGE_BLOCKS = 256


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling and sharding a mix.

    The mix targets ``total_share`` times the corpus word count and samples no document more than
    ``max_epochs`` times. Blocks and shards hold about ``block_words`` and ``shard_words`` words;
    both scale up proportionally if the block count would exceed ``max_blocks``.

    The result depends only on the rows, the weights and this config, not on input partitioning.
    ``broadcast_rows`` never affects it: documents excluded from the sources' last blocks are
    broadcast up to this row count, and use a regular join above it.
    """

    total_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1 << 15
    shard_words: int = 1 << 21
    seed: int = 0
    max_blocks: int = 1 << 24
    broadcast_rows: int = 1 << 20

    def __post_init__(self) -> None:
        counts = (self.max_epochs, self.block_words, self.shard_words, self.max_blocks)
        if (
            min(counts) < 1
            or self.total_share < 0
            or self.max_blocks > _MAX_SAMPLING_BLOCKS
        ):
            raise ValueError(f"impossible settings: {self}")


class _SamplingPlan(NamedTuple):
    """The distinct documents and the small lookup tables that map them to epochs and shards."""

    units: DataFrame
    sources: pa.Table
    surplus: DataFrame
    directory: DataFrame


def round_robin_weights(*weights: float) -> Weights:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row as many times as ``plan_mix`` samples it, with its ``shard`` and ``epoch``.

    Each shard is contained in a single partition, with its rows in random order.
    """
    sampled = _assign_epochs_and_shards(
        pack_columns(docs, key=_mix_key()),
        _build_sampling_plan(docs, weights, config),
        config.seed,
    )
    sampled = sampled.where(col("shard").isNotNull()).select(
        "row", "key", "epoch", "shard"
    )
    sampled = sampled.repartition("shard")
    shuffled = sampled.sortWithinPartitions(
        "shard", xxhash64("epoch", "key", lit(config.seed))
    )
    return unpack_columns(shuffled, shard=col("shard"), epoch=col("epoch"))


def plan_mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many times each document is sampled, and into which shards.

    Returns one row per ``key`` (``doc_id``, text hash and ``source``) with its input row count
    (``copies``), its word count (``size``), its source's ``source_size`` and ``target``, and its
    ``draws`` (epoch, shard). Documents are never split, and duplicates are sampled together. A
    source deviates from its target by at most half of one document, including its duplicates.

    Null is treated as a regular source. A source with no weight or no words contributes nothing;
    in other sources, a document with no words is sampled along with its block.
    """
    plan = _build_sampling_plan(docs, weights, config)
    assignments = _assign_epochs_and_shards(plan.units, plan, config.seed)
    draw = when(col("shard").isNotNull(), struct("epoch", "shard"))
    by_key = assignments.groupBy("key", "copies", "size", "source_size", "target")
    return by_key.agg(sort_array(collect_list(draw)).alias("draws"))


def compute_capped_targets(
    sizes: list[int], weights: list[float], config: MixConfig
) -> list[Fraction]:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch cap."""
    if any(not 0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    exact_weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(config.total_share) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [Fraction(0)] * len(sizes)
    nonzero_indices = (i for i, weight in enumerate(exact_weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: sizes[i] / exact_weights[i]):
        cap = Fraction(config.max_epochs * sizes[i])
        targets[i] = min(remaining_words * exact_weights[i] / remaining_weight, cap)
        remaining_words = remaining_words - targets[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return targets


def allocate_shard_draws(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's draw offset and count per source. Shard sizes differ by at most one block.

    Each tree node seeds its own RNG, so all shards under that node compute the same split.
    """
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    counts = quotas
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = (
            total_blocks * middle // n_shards - total_blocks * low // n_shards
        )
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def _mix_key() -> Column:
    return document_key().withField("source", col("source").cast("string"))


def _build_sampling_plan(
    docs: DataFrame, weights: Weights, config: MixConfig
) -> _SamplingPlan:
    """Compute source sizes, convert targets to block quotas and split the quotas across shards."""
    spark = docs.sparkSession
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    grouped_docs = docs.select(
        _mix_key().alias("key"), word_count.alias("size")
    ).groupBy("key", "size")
    distinct_docs = materialize(grouped_docs.agg(count("*").alias("copies")))
    sources, n_shards = _build_source_table(distinct_docs, weights, config)

    # Skip documents with no words: a block can hold any number of them, and they use no capacity.
    non_empty_docs = _assign_blocks(
        distinct_docs.where(col("size") > 0), sources, config.seed
    )
    non_empty_docs = non_empty_docs.withColumn("words", col("size") * col("copies"))
    boundary_blocks = _find_boundary_blocks(non_empty_docs)
    n_blocks = sources["n_blocks"].to_numpy()
    quotas = sources["epochs"].to_numpy() * n_blocks
    quotas[boundary_blocks["source_no"].to_numpy()] += (
        boundary_blocks["block"].to_numpy() + 1
    )
    sources = sources.append_column("quota", pa.array(quotas))
    sources = sources.append_column("first_slot", pa.array(np.cumsum(quotas) - quotas))

    boundary_docs = non_empty_docs.join(
        broadcast(spark.createDataFrame(boundary_blocks)), ["source_no", "block"]
    )
    boundary_docs = boundary_docs.select("source_no", "lot", "words", "room").groupBy(
        "source_no"
    )
    overflow_docs = materialize(
        boundary_docs.applyInArrow(_find_overflow_docs, "source_no bigint, lot bigint")
    )
    if overflow_docs.count() <= config.broadcast_rows:
        overflow_docs = broadcast(overflow_docs)
    shard_index = _build_shard_index(spark, quotas, n_shards, config.seed)
    return _SamplingPlan(distinct_docs, sources, overflow_docs, broadcast(shard_index))


def _assign_blocks(df: DataFrame, sources: pa.Table, seed: int) -> DataFrame:
    """Join each ``key`` to its source, and add its ``block`` and an identifying hash (``lot``)."""
    sources_df = broadcast(df.sparkSession.createDataFrame(sources))
    block = pmod(xxhash64(lit(seed), "key"), col("n_blocks"))
    df = df.join(sources_df, col("key.source").eqNullSafe(col("source")))
    return df.withColumns({"block": block, "lot": xxhash64("key")})


def _assign_epochs_and_shards(
    df: DataFrame, plan: _SamplingPlan, seed: int
) -> DataFrame:
    """Emit each row once per sampled ``epoch`` with its ``shard``; both are null if not sampled."""
    overflow_docs = plan.surplus.withColumn("left_out", lit(1))
    df = enrich(
        _assign_blocks(df, plan.sources, seed), overflow_docs, ["source_no", "lot"]
    )
    n_epochs = ceil((col("quota") - col("block")) / col("n_blocks")) - zeroifnull(
        "left_out"
    )
    epochs = when(n_epochs > 0, sequence(lit(0), n_epochs - 1))
    slot = col("first_slot") + col("epoch") * col("n_blocks") + col("block")
    df = df.withColumn("epoch", explode_outer(epochs))
    df = df.withColumn("page", floor(slot / _PAGE_BLOCKS))
    shard = col("shards")[(slot % _PAGE_BLOCKS).cast("int")].cast("bigint")
    return (
        df.join(plan.directory, "page", "left")
        .withColumn("shard", shard)
        .drop("shards")
    )


def _build_source_table(
    distinct_docs: DataFrame, weights: Weights, config: MixConfig
) -> tuple[pa.Table, int]:
    """Return a table with one row per source, and the number of shards.

    ``stop`` is the word offset, cumulative across sources, at which a source's last epoch ends.
    """
    totals = distinct_docs.groupBy("key.source").agg(F.sum(col("size") * col("copies")))
    source_rows = sorted(
        totals.take(MAX_SOURCES + 1), key=lambda row: (row[0] is None, row[0])
    )
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    names = [row[0] for row in source_rows]
    sizes = [row[1] for row in source_rows]
    source_weights = weights(names) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, [source_weights.get(name, 0) for name in names], config
    )
    epoch_splits = [
        divmod(round(target), max(size, 1)) for target, size in zip(targets, sizes)
    ]
    total_epoch_words = sum(
        (epochs + (remainder > 0)) * size
        for (epochs, remainder), size in zip(epoch_splits, sizes)
    )
    block_words = max(
        config.block_words, math.ceil(Fraction(total_epoch_words, config.max_blocks))
    )
    shard_words = config.shard_words * Fraction(block_words, config.block_words)
    int_columns = {
        "source_no": range(len(names)),
        "source_size": sizes,
        "n_blocks": [max(size // block_words, 1) for size in sizes],
        "epochs": [epochs for epochs, _ in epoch_splits],
        "stop": [
            start + remainder
            for start, (_, remainder) in zip(accumulate(sizes, initial=0), epoch_splits)
        ],
    }
    sources = pa.table(
        {
            "source": pa.array(names, pa.string()),
            "target": pa.array(map(float, targets), pa.float64()),
            **{
                name: pa.array(values, pa.int64())
                for name, values in int_columns.items()
            },
        }
    )
    return sources, math.ceil(sum(targets) / shard_words)


def _find_boundary_blocks(docs: DataFrame) -> pa.Table:
    """Find the ``block`` where each source's partial epoch ends, and its word budget (``room``)."""
    blocks = docs.groupBy("source_no", "block", "stop").agg(
        F.sum("words").alias("words")
    )
    running_totals = add_running_totals(
        blocks, ["source_no", "block"], {"reached": "words"}
    )
    boundary_blocks = running_totals.withColumn(
        "room", col("stop") - col("reached") + col("words")
    )
    boundary_blocks = boundary_blocks.where(col("room").between(1, col("words")))
    return boundary_blocks.select("source_no", "block", "room").toArrow()


def _find_overflow_docs(block: pa.Table) -> pa.Table:
    """Fill a boundary block's budget greedily, largest first, and return the excluded documents."""
    block = block.sort_by([("words", "descending"), ("lot", "ascending")])
    word_counts = block["words"].to_pylist()
    budget = block["room"][0].as_py()
    overflow_indices = []
    for index, size in enumerate(word_counts):
        if size <= budget:
            budget -= size
        else:
            overflow_indices.append(index)
    if overflow_indices and word_counts[overflow_indices[-1]] < 2 * budget:
        overflow_indices.pop()
    return block.select(["source_no", "lot"]).take(
        pa.array(overflow_indices, pa.int64())
    )


def _build_shard_index(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Build the slot-to-shard index, with one ``shards`` array per ``page``.

    A slot is one block in one epoch, numbered by source, epoch and block. There are at most
    ``max_blocks`` slots, plus one per epoch for each source that is smaller than a block.
    """
    # Blocks are already random samples, so an affine permutation shuffles them well enough.
    moduli = np.maximum(quotas, 1)
    rng = np.random.default_rng(seed)
    strides, shifts = rng.integers(moduli), rng.integers(moduli)
    while (not_coprime := np.gcd(strides, moduli) != 1).any():
        strides += not_coprime
    first_slots = np.cumsum(quotas) - quotas

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = allocate_shard_draws(quotas, n_shards, shard, seed)
            source = np.repeat(np.arange(len(quotas)), counts)
            draw_index = (
                np.arange(len(source)) + (offsets + counts - np.cumsum(counts))[source]
            )
            slot = (
                first_slots[source]
                + (draw_index * strides[source] + shifts[source]) % quotas[source]
            )
            yield pa.record_batch(
                {"slot": slot, "shard": np.full(len(slot), shard, np.int32)}
            )

    slots = spark.range(n_shards).mapInArrow(assign_slots, "slot bigint, shard int")
    pages = slots.groupBy(floor(col("slot") / _PAGE_BLOCKS).alias("page"))
    sorted_slots = sort_array(collect_list(struct("slot", "shard")))
    return pages.agg(sorted_slots["shard"].alias("shards"))
