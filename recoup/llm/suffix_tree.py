"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are tokenized into ASCII-lowercased words followed by an end token. The root holds the
smoothed unigram distribution of the corpus. Deeper states are frequent contexts whose next-token
distribution differs from that of their suffix. Each state stores its frequent successors and backs
off to its suffix to distribute the remaining probability mass.

The frequency threshold is an absolute count, so the tree grows with the corpus and is stored as a
distributed table keyed by space-separated token sequences. Tasks cache the most frequent entries
and look up the rest with a join. Bloom filters drop most non-matching sequences before a shuffle.
The rest are shuffled in packed blocks (see ``parcels``), where one sequence represents all those
ending at the same token. Neither optimization affects the result.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    inline,
    lit,
    ln,
    log10,
    pmod,
    rint,
    substring_index,
    when,
    xxhash64,
)

from recoup.llm import parcels
from recoup.llm.batches import limit_arrow_batch_size
from recoup.llm.digests import (
    MAX_FILTER_CELLS,
    build_bloom_filter,
    might_contain,
    token_digests,
)
from recoup.llm.rows import text_or_empty
from recoup.operators.joins import enrich, semi_join
from recoup.runtime.scratch import Materializer, materialize, working_tables

# Rare-sequence lookups run in this many passes to limit the shuffle files on disk at one time.
_WAVES = 2

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters and memory limits for fitting a suffix tree.

    A context or successor needs ``min_count`` occurrences. A context is retained if its count
    times its Kullback-Leibler divergence from its suffix is at least ``min_gain`` nats per stored
    successor. ``root_prior`` is the pseudocount added to every word, and each context is smoothed
    with ``prior`` pseudocounts drawn from its suffix's distribution.

    ``cached_words`` and ``cached_sequences`` limit the entries that tasks look up without a join,
    and ``filter_cells`` limits the 64-bit cells per Bloom filter. These three do not affect scores.
    """

    max_depth: int = 3
    min_count: int = 5
    min_gain: float = 2.0
    root_prior: float = 0.1
    prior: float = 20.0
    cached_words: int = 500_000
    cached_sequences: int = 250_000
    filter_cells: int = MAX_FILTER_CELLS


class SuffixTree(NamedTuple):
    """A fitted model: all ``entries``, the most frequent, and a Bloom filter of multi-token ones.

    Each entry has a ``sequence``, a ``word_count`` (0 unless it is a unigram) and a ``lift``, the
    amount each occurrence adds to a text's log10 probability relative to the root distribution.
    ``n_buckets`` is the number of buckets needed for each bucket's entries to fit in one task.
    """

    entries: DataFrame
    common: pa.Table
    longer: np.ndarray
    n_tokens: int
    n_words: int
    n_buckets: int
    settings: TreeSettings


class _EntryCache(NamedTuple):
    """Task-local cache of entries indexed by digest. Keeps only one entry on a hash collision."""

    entries: pa.Table
    digests: pd.Index

    @classmethod
    def of(cls, entries: pa.Table) -> _EntryCache:
        digests = pd.Index(_hash_sequences(entries["sequence"].combine_chunks()))
        is_first = ~digests.duplicated()
        return cls(entries.filter(is_first), digests[is_first])

    def find(self, sequences: pa.Array, digests: np.ndarray) -> np.ndarray:
        """Return the entry index for each sequence, or -1 on a cache miss."""
        entry_idx = self.digests.get_indexer(digests)
        candidates = self.entries["sequence"].take(
            pa.array(entry_idx, mask=entry_idx < 0)
        )
        return np.where(
            pc.equal(candidates, sequences).fill_null(False).to_numpy(), entry_idx, -1
        )


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit the model in one pass per depth. With no texts, all tokens score equally as unknown."""
    texts = limit_arrow_batch_size(docs).select(text_or_empty().alias("text"))
    with working_tables(docs.sparkSession) as store:
        return _build_tree(texts, settings, store)


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Compute the log probability and perplexity of each text.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``root_score``, ``score`` and ``perplexity``.
    ``score`` is the text's log10 probability, with each token predicted by the longest state that
    is a suffix of the preceding text; ``root_score`` uses only the root. ``n_known`` counts the
    tokens seen in training. A null or empty text consists of just the end token. IDs are passed
    through unchanged, so they may be null or duplicated.
    """
    cache = _EntryCache.of(tree.common)
    ngram_filter = tree.longer
    settings = tree.settings
    n_buckets = max(tree.n_buckets, parcels.estimate_bucket_count(docs))

    @arrow_udf(
        "n_tokens long, n_known long, log_counts double, lift double, rare array<int>,"
        f" batch binary, asked array<struct<{parcels.PARCEL_SCHEMA}>>"
    )
    def partial_score_udf(texts: pa.Array) -> pa.Array:
        return _score_batch(_tokenize(texts), cache, ngram_filter, n_buckets, settings)

    partial = partial_score_udf.asNondeterministic()(text_or_empty()).alias("part")
    with working_tables(docs.sparkSession) as store:
        partial_scores = store(
            limit_arrow_batch_size(docs)
            .select("doc_id", partial)
            .select("doc_id", "part.*")
        )
        lookup_table = store(_partition_by_anchor(tree.entries, cache, n_buckets))
        splits = [
            partial_scores.where(pmod(xxhash64("batch"), _WAVES) == n)
            for n in range(_WAVES)
        ]
        scored = [
            materialize(
                _add_rare_sequence_scores(df, lookup_table, settings.root_prior)
            )
            for df in splits
        ]
    totals = reduce(DataFrame.unionByName, scored)

    n_tokens = col("n_tokens")
    normalizer = tree.n_tokens + settings.root_prior * (tree.n_words + 1)
    root_score = col("log_counts") - n_tokens * math.log10(normalizer)
    score = root_score + col("lift")
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        root_score.alias("root_score"),
        score.alias("score"),
        F.pow(lit(10.0), -score / n_tokens).alias("perplexity"),
    )


def _build_tree(
    texts: DataFrame, settings: TreeSettings, store: Materializer
) -> SuffixTree:
    n_buckets = parcels.estimate_bucket_count(texts)

    def extract_unigrams(tokens: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
        return tokens.flatten(), token_digests(tokens.flatten())

    vocabulary = store(
        _count_sequences(texts, extract_unigrams, n_buckets, min_count=1)
    )
    n_words, n_tokens = vocabulary.agg(
        F.count("*"), coalesce(F.sum("count"), lit(0))
    ).first()

    count = col("count")
    normalizer = n_tokens + settings.root_prior * (n_words + 1)
    root = vocabulary.withColumn("chance", (count + settings.root_prior) / normalizer)
    levels = [root.where(count >= settings.min_count)]
    for depth in range(1, settings.max_depth + 1):
        levels.append(
            _build_next_level(texts, levels[-1], depth, n_buckets, settings, store)
        )

    terms = vocabulary.withColumn("lift", lit(0.0))
    if levels[1:]:
        deeper_levels = reduce(DataFrame.unionByName, levels[1:])
        terms = terms.unionByName(_compute_lifts(deeper_levels, settings, store))
    totals = terms.groupBy("sequence").agg(
        F.max(count).alias("count"), F.sum("lift").alias("lift")
    )
    is_unigram = ~col("sequence").contains(" ")
    entries = materialize(
        totals.withColumn("word_count", when(is_unigram, count).otherwise(0))
    )

    unigrams = entries.where(is_unigram)
    ngrams = entries.where(~is_unigram)
    cached_entries = _select_most_frequent(unigrams, settings.cached_words)
    cached_entries = cached_entries.unionByName(
        _select_most_frequent(ngrams, settings.cached_sequences)
    )
    return SuffixTree(
        entries.drop("count"),
        cached_entries.drop("count").toArrow().combine_chunks(),
        _build_sequence_filter(ngrams, settings.filter_cells),
        n_tokens,
        n_words,
        n_buckets,
        settings,
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercased words plus an empty-string end token, which no word can equal."""
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _count_sequences(
    texts: DataFrame,
    extract_sequences: Callable[[pa.ListArray], tuple[pa.Array, np.ndarray]],
    n_buckets: int,
    min_count: int,
) -> DataFrame:
    """Return each ``sequence`` whose corpus-wide ``count`` is at least ``min_count``.

    ``extract_sequences`` returns a batch's sequences and their digests. Counts are pre-aggregated
    map-side before the shuffle.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partitioned = parcels.partition_strings(
                *extract_sequences(_tokenize(batch["text"])), n_buckets
            )
            yield partitioned.carrying(counts=np.bincount(partitioned.places))

    partial_counts = texts.mapInArrow(
        count_batches, f"{parcels.PARCEL_SCHEMA}, counts array<bigint>"
    )
    return parcels.aggregate_counts(partial_counts, min_count).toDF("sequence", "count")


def _build_next_level(
    texts: DataFrame,
    prev_level: DataFrame,
    depth: int,
    n_buckets: int,
    settings: TreeSettings,
    store: Materializer,
) -> DataFrame:
    """Find each frequent ``sequence`` made of a ``depth``-word ``context`` and its ``successor``.

    ``seen`` is the context's count. ``chance`` is the successor's conditional probability, smoothed
    towards ``inherited``, its probability given the context's suffix.
    """
    frequent_filter = _build_sequence_filter(prev_level, settings.filter_cells)

    def extract_candidates(tokens: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
        flat_tokens = tokens.flatten()
        hashes = token_digests(flat_tokens)
        in_filter = might_contain(frequent_filter, _hash_windows(hashes, depth))
        starts = np.flatnonzero(
            in_filter
            & np.roll(in_filter, -1)
            & (_count_remaining_tokens(tokens) >= depth)
        )
        return (
            _build_ngrams(flat_tokens, starts, depth + 1),
            _hash_windows(hashes, depth + 1)[starts],
        )

    counts = store(
        _count_sequences(texts, extract_candidates, n_buckets, settings.min_count)
    )
    contexts = prev_level.select("sequence", "count").toDF("context", "seen")
    suffixes = prev_level.select("sequence", "chance").toDF("suffix", "inherited")

    # Split each sequence into the join key and the remaining word to avoid shuffling words twice.
    by_suffix = counts.select(
        substring_index("sequence", " ", 1).alias("first"),
        substring_index("sequence", " ", -depth).alias("suffix"),
        "count",
    )
    sequence = concat_ws(" ", "first", "suffix")
    by_context = enrich(by_suffix, suffixes, "suffix", "inner").select(
        substring_index(sequence, " ", depth).alias("context"),
        substring_index(sequence, " ", -1).alias("successor"),
        "count",
        "inherited",
    )
    # Join on context last so each context's rows are co-located and pre-aggregate before a shuffle.
    level = store(enrich(by_context, contexts, "context", "inner"))
    smoothed_count = col("count") + settings.prior * col("inherited")
    prob = smoothed_count / (col("seen") + settings.prior)
    return level.withColumns({"sequence": _whole_sequence(), "chance": prob})


def _whole_sequence() -> Column:
    return concat_ws(" ", "context", "successor")


def _compute_lifts(
    levels: DataFrame, settings: TreeSettings, store: Materializer
) -> DataFrame:
    """Retain the contexts that diverge from their suffix and compute their score contributions.

    A state contributes its log10 backoff weight, which applies to successors it does not store.
    A stored successor cancels that weight and adds its own log probability ratio. A sequence may
    have one row as a state and another as a context-successor pair.
    """
    prob = col("chance")
    suffix_prob = col("inherited")
    residual, suffix_residual = (
        greatest(1 - _deterministic_sum(p), lit(math.ulp(1.0)))
        for p in (prob, suffix_prob)
    )
    divergence = residual * ln(residual / suffix_residual) + _deterministic_sum(
        prob * ln(prob / suffix_prob)
    )
    contexts = store(
        levels.groupBy("context", "seen").agg(
            log10(residual / suffix_residual).alias("back_off"),
            (col("seen") * divergence >= settings.min_gain * F.count("*")).alias(
                "diverges"
            ),
        )
    )
    # Retain every suffix of a retained state, since backoff depends on them.
    suffixes = [
        substring_index("context", " ", -n) for n in range(1, settings.max_depth + 1)
    ]
    retained = contexts.where("diverges").select(
        explode(array(*suffixes)).alias("context")
    )
    states = store(semi_join(contexts, retained, "context"))

    log_ratio = log10(prob / suffix_prob).alias("factor")
    successors = levels.select("context", "successor", "count", log_ratio)
    transitions = enrich(
        successors, states.select("context", "back_off"), "context", "inner"
    )
    lift = (col("factor") - col("back_off")).alias("lift")
    backoffs = states.select("context", "seen", "back_off").toDF(
        "sequence", "count", "lift"
    )
    return transitions.select(
        _whole_sequence().alias("sequence"), "count", lift
    ).unionByName(backoffs)


def _deterministic_sum(values: Column) -> Column:
    """Sum in fixed point with 2^-62 precision, so the result is reproducible in any row order.

    Two 64-bit sums are enough for 2^32 values whose magnitudes total less than 2^31.
    """
    scaled = values * 2.0**31
    high = rint(scaled)
    parts = (high, rint((scaled - high) * 2.0**31))
    high_sum, low_sum = (F.sum(part.cast("bigint")) for part in parts)
    return (high_sum.cast("double") + low_sum.cast("double") / 2.0**31) / 2.0**31


def _select_most_frequent(entries: DataFrame, limit: int) -> DataFrame:
    """Filter by the lowest power-of-two ``count`` threshold that leaves at most ``limit`` rows."""
    histogram = entries.groupBy(F.length(F.bin("count"))).agg(F.count("*")).collect()
    threshold = 1
    while sum(size for bits, size in histogram if 1 << bits > threshold) > limit:
        threshold *= 2
    return entries.where(col("count") >= threshold)


def _build_sequence_filter(entries: DataFrame, max_cells: int) -> np.ndarray:
    """Build a Bloom filter containing every ``sequence`` in ``entries``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"digest": _hash_sequences(batch["sequence"]).view(np.int64)}
            )

    digests = entries.select("sequence").mapInArrow(hash_batches, "digest bigint")
    return build_bloom_filter(digests, entries.count(), max_cells)


def _hash_sequences(sequences: pa.Array) -> np.ndarray:
    """Hash space-separated sequences, matching ``_hash_windows`` for the same tokens."""
    tokens = pc.split_pattern(sequences, " ")
    powers = _ODD_MULTIPLIER ** _count_remaining_tokens(tokens).astype(np.uint64)
    return np.add.reduceat(
        token_digests(tokens.flatten()) * powers, tokens.offsets.to_numpy()[:-1]
    )


def _hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` tokens starting at each position."""
    digests = hashes
    for offset in range(1, length):
        digests = digests * _ODD_MULTIPLIER + np.roll(hashes, -offset)
    return digests


def _count_remaining_tokens(tokens: pa.ListArray) -> np.ndarray:
    """Count the tokens that follow each token in its text."""
    offsets = tokens.offsets.to_numpy()
    return np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
        offsets[-1], dtype=np.int32
    )


def _build_ngrams(tokens: pa.Array, starts: np.ndarray, length: int) -> pa.Array:
    return pc.binary_join_element_wise(
        *(tokens.take(starts + n) for n in range(length)), " "
    )


def _expand_suffixes(sequences: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sequences and all their suffixes, shortest first, with their parent indices."""
    tokens = pc.split_pattern(sequences, " ")
    flat_tokens = tokens.flatten()
    n_remaining = _count_remaining_tokens(tokens)
    starts = [
        np.flatnonzero(n_remaining == n) for n in range(n_remaining.max(initial=0) + 1)
    ]
    suffixes = [
        _build_ngrams(flat_tokens, idx, length) for length, idx in enumerate(starts, 1)
    ]
    parent_idx = pc.list_parent_indices(tokens).to_numpy()
    return pa.concat_arrays(suffixes), parent_idx[np.concatenate(starts)]


def _find_anchors(
    entry_idx: np.ndarray, end_idx: np.ndarray, n_ends: int
) -> np.ndarray:
    """Return the index of the first uncached sequence (the anchor) for each end position.

    Positions with no cache miss get ``len(entry_idx)``. Sequences must be ordered shortest first.
    All sequences ending in the same anchor share a bucket. They are few, because the anchor is too
    rare to be cached.
    """
    anchors = np.full(n_ends, len(entry_idx))
    cache_misses = np.flatnonzero(entry_idx < 0)
    np.minimum.at(anchors, end_idx[cache_misses], cache_misses)
    return anchors


def _find_longest_per_end(end_idx: np.ndarray, n_ends: int) -> np.ndarray:
    """Return the index of the last, and therefore longest, sequence for each end position."""
    longest = np.zeros(n_ends, np.intp)
    np.maximum.at(longest, end_idx, np.arange(len(end_idx)))
    return longest


def _score_batch(
    tokens: pa.ListArray,
    cache: _EntryCache,
    ngram_filter: np.ndarray,
    n_buckets: int,
    settings: TreeSettings,
) -> pa.StructArray:
    """Compute partial scores from ``cache`` and emit lookup requests for misses in ``asked``.

    Each token requests only the longest sequence ending at it, and the lookup sums over that
    sequence and its suffixes down to the anchor. The first row holds the packed requests for the
    whole ``batch``, and each row's ``rare`` lists the positions of its sequences within them.
    """
    flat_tokens = tokens.flatten()
    n_remaining = _count_remaining_tokens(tokens)
    hashes = token_digests(flat_tokens)
    text_idx = pc.list_parent_indices(tokens).to_numpy()
    starts = np.arange(len(flat_tokens))
    sequences = [flat_tokens]
    digests = [hashes]
    ends = [starts]
    for depth in range(1, settings.max_depth + 1):
        # Every suffix of an entry is also an entry, so only extend surviving candidates leftwards.
        starts = starts[n_remaining[starts - 1] > 0] - 1
        window_hashes = _hash_windows(hashes, depth + 1)
        starts = starts[might_contain(ngram_filter, window_hashes[starts])]
        sequences.append(_build_ngrams(flat_tokens, starts, depth + 1))
        digests.append(window_hashes[starts])
        ends.append(starts + depth)
    sequences = pa.concat_arrays(sequences)
    digests = np.concatenate(digests)
    end_idx = np.concatenate(ends)

    entry_idx = cache.find(sequences, digests)
    anchors = _find_anchors(entry_idx, end_idx, len(flat_tokens))
    entry_idx[np.arange(len(entry_idx)) >= anchors[end_idx]] = -1
    counts = np.append(cache.entries["word_count"].to_numpy(), 0)[
        entry_idx[: len(flat_tokens)]
    ]
    misses = np.flatnonzero(anchors < len(entry_idx))
    offsets = np.searchsorted(text_idx[misses], np.arange(len(tokens) + 1))
    longest = _find_longest_per_end(end_idx, len(flat_tokens))[misses]
    keys = digests[anchors[misses]]
    partitioned = parcels.partition_strings(
        sequences.take(longest), digests[longest], n_buckets, keys
    )
    requests = partitioned.parcels.to_struct_array()
    fields = {
        "n_tokens": np.bincount(text_idx),
        "n_known": np.bincount(text_idx[counts > 0], minlength=len(tokens)),
        "log_counts": np.bincount(text_idx, np.log10(counts + settings.root_prior)),
        "lift": np.bincount(
            text_idx[end_idx], np.append(cache.entries["lift"].to_numpy(), 0)[entry_idx]
        ),
        "rare": pa.ListArray.from_arrays(offsets, partitioned.places),
        "batch": pa.repeat(uuid.uuid4().bytes, len(tokens)),
        "asked": pa.ListArray.from_arrays(
            [0] + [len(requests)] * len(tokens), requests
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _partition_by_anchor(
    entries: DataFrame, cache: _EntryCache, n_buckets: int
) -> DataFrame:
    """Build the lookup table for cache misses, with entries bucketed by their anchor."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suffixes, parent_idx = _expand_suffixes(batch["sequence"])
            digests = _hash_sequences(suffixes)
            anchors = _find_anchors(
                cache.find(suffixes, digests), parent_idx, len(batch)
            )
            has_anchor = anchors < len(suffixes)
            rare, keys = batch.filter(has_anchor), digests[anchors[has_anchor]]
            if not len(rare):
                continue
            longest = _find_longest_per_end(parent_idx, len(batch))[has_anchor]
            partitioned = parcels.partition_strings(
                rare["sequence"], digests[longest], n_buckets, keys
            )
            order = np.argsort(partitioned.places)
            word_count, lift = (
                rare[name].to_numpy()[order] for name in ("word_count", "lift")
            )
            yield partitioned.carrying(word_count=word_count, lift=lift)

    schema = f"{parcels.PARCEL_SCHEMA}, word_count array<bigint>, lift array<double>"
    return entries.mapInArrow(partition_batches, schema)


def _add_rare_sequence_scores(
    partial_scores: DataFrame, lookup_table: DataFrame, root_prior: float
) -> DataFrame:
    """Add ``rare`` sequences to the partial scores, in an order that depends only on the text."""

    def merge_scores(texts: pa.Table, results: pa.Table) -> pa.Table:
        results = results.sort_by("bucket")
        rare = texts["rare"].combine_chunks()
        positions = rare.flatten().to_numpy()
        text_idx = pc.list_parent_indices(rare).to_numpy()
        counts = parcels.flatten_list_column(results, "word_count")[positions]
        terms = {
            "n_known": counts > 0,
            "log_counts": np.log10(counts / root_prior + 1),
            "lift": parcels.flatten_list_column(results, "lift")[positions],
        }
        totals = texts.select(["doc_id", "n_tokens"])
        for name, values in terms.items():
            partial = texts[name].to_numpy()
            increment = np.bincount(text_idx, values, len(texts)).astype(partial.dtype)
            totals = totals.append_column(name, pa.array(partial + increment))
        return totals

    lookup_results = parcels.look_up(
        partial_scores.select("batch", inline("asked")), lookup_table, _expand_suffixes
    )
    batches = (
        partial_scores.drop("asked")
        .groupBy("batch")
        .cogroup(lookup_results.groupBy("batch"))
    )
    return batches.applyInArrow(
        merge_scores, partial_scores.drop("rare", "batch", "asked").schema
    )
