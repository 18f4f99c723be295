"""Deduplicate passages across the corpus by hashing sliding spans of sentences.

A long passage may also start and end mid-sentence, so sliding windows of words are compared too.
A window's anchor is the minimum hash of its half-length subwindows, so identical windows have the
same anchor. Consecutive windows that share an anchor are merged into a region (the ``stretch``
column). If an anchor has the same region throughout the corpus, the region's hash represents all
of its windows; otherwise each window is hashed separately. This keeps the shuffle small without
missing any duplicate window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, count

from recoup.llm.batches import find_words, limit_arrow_batch_size, text_offsets
from recoup.llm.digests import build_bloom_filter, might_contain, hash_words
from recoup.llm.rows import pack_columns, unpack_columns, text_or_empty
from recoup.operators.joins import enrich
from recoup.runtime.scratch import materialize

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_COUNT_COLUMNS = ("n_sentences", "n_removed_sentences", "n_removed_words")


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a repeated span counts as a duplicate rather than a coincidence.

    A span needs either ``min_sentences`` sentences and ``min_words`` words, or ``enough_words``
    words. One that starts or ends mid-sentence must meet ``enough_words`` and ``passage_words``.
    """

    min_sentences: int = 2
    min_words: int = 20
    enough_words: int = 40
    passage_words: int = 51

    def __post_init__(self) -> None:
        if min(self.min_sentences, self.min_words, self.enough_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    @property
    def window_words(self) -> int:
        return max(self.enough_words, self.passage_words)


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every word of ``text`` in a span that occurred earlier, and count the removals.

    Adds ``n_sentences``, ``n_removed_sentences`` (fully removed only) and ``n_removed_words``. A
    sentence ends at a line break, or at whitespace after ``.``, ``!`` or ``?`` and an optional
    closing quote. Spans that start in the same sentence are not deduplicated against each other.

    "Earlier" means earlier in the same text or in a row with a smaller ``doc_id``. Rows that share
    an ID are not deduplicated against each other, and a row with a null ID is compared only with
    itself. Texts with nothing to remove, including nulls, are unchanged; fully removed texts become
    empty strings.

    The global join carries only span hashes and IDs, and each span's first document is found by
    aggregation, so even very common passages cause no task skew.
    """
    docs = limit_arrow_batch_size(docs)
    duplicate_spans = _find_duplicate_spans(docs, rule)

    @arrow_udf("text string, " + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS))
    def deduplicate_udf(texts: pa.Array, seen: pa.Array) -> pa.Array:
        return _deduplicate_batch(texts.fill_null(b"").to_pylist(), seen, rule)

    rows = enrich(pack_columns(docs, doc_id=col("doc_id")), duplicate_spans, "doc_id")
    rows = rows.select(
        "row", deduplicate_udf(col("row.text").cast("binary"), "seen").alias("cut")
    )
    counts = {name: col("cut")[name] for name in _COUNT_COLUMNS}
    return unpack_columns(rows, text=coalesce("cut.text", "row.text"), **counts)


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """For each ``doc_id``, collect in ``seen`` the span hashes also found under a smaller ID."""
    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    texts = texts.dropna()
    repeated_filter, ambiguous_filter = _build_anchor_filters(texts, rule)

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sentences = _segment_texts(batch["text"].to_pylist())
            windows, regions, anchors = _build_word_windows(words, rule.window_words)
            is_ambiguous = might_contain(ambiguous_filter, anchors)
            n_windows = regions.stop - regions.first - rule.window_words + 1
            spans = _concat_spans(
                _build_sentence_spans(sentences, rule),
                regions.where(might_contain(repeated_filter, anchors) & ~is_ambiguous),
                windows.where(np.repeat(is_ambiguous, n_windows)),
            )
            _, unique_idx = np.unique(
                _per_text_span_key(spans.owner, spans.digest), return_index=True
            )
            unique_idx.sort()
            doc_ids = batch["doc_id"].take(spans.owner[unique_idx])
            yield pa.record_batch({"doc_id": doc_ids, "span": spans.digest[unique_idx]})

    spans = materialize(texts.mapInArrow(hash_spans, "doc_id bigint, span bigint"))
    span_stats = spans.groupBy("span").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    shared = span_stats.where(col("n") > 1).drop("n")
    duplicates = enrich(spans, shared, "span", "inner").where(
        col("doc_id") > col("first")
    )
    return duplicates.groupBy("doc_id").agg(collect_set("span").alias("seen"))


def _build_anchor_filters(texts: DataFrame, rule: SpanRule) -> list[np.ndarray]:
    """Build Bloom filters of repeated anchors and of ambiguous ones, whose regions differ.

    False positives add rows to the shuffle but do not affect the result.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = _segment_texts(batch["text"].to_pylist())
            _, regions, anchors = _build_word_windows(words, rule.window_words)
            yield pa.record_batch({"digest": anchors, "stretch": regions.digest})

    regions = texts.mapInArrow(extract_anchors, "digest bigint, stretch bigint")
    is_ambiguous = (F.min("stretch") != F.max("stretch")).alias("differ")
    anchor_stats = regions.groupBy("digest").agg(is_ambiguous, count("*").alias("n"))
    repeated = materialize(anchor_stats.where(col("n") > 1).drop("n"))
    return [
        build_bloom_filter(df, df.count())
        for df in (repeated, repeated.where("differ"))
    ]


class _Words(NamedTuple):
    """The text index, byte range within that text and hash of each word in a batch, in order."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digest: np.ndarray


class _Sentences(NamedTuple):
    """The text index, word offsets and hash of each sentence in a batch, in order."""

    owner: np.ndarray
    borders: np.ndarray
    digest: np.ndarray


class _Spans(NamedTuple):
    """Word ranges ``[first, stop)`` in a batch. Identical spans are in order of occurrence."""

    owner: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    digest: np.ndarray

    def where(self, mask: np.ndarray) -> _Spans:
        return _Spans(*(field[mask] for field in self))


def _concat_spans(*spans: _Spans) -> _Spans:
    return _Spans(*map(np.concatenate, zip(*spans)))


def _segment_texts(texts: list[bytes]) -> tuple[_Words, _Sentences]:
    joined = b"\n".join(texts)
    buffer = np.frombuffer(joined, np.uint8)
    words = find_words(buffer)
    last_pos = words.ends - 1
    last_pos -= np.isin(buffer[last_pos], _CLOSING_PUNCTUATION) & (
        last_pos > words.starts
    )
    is_sentence_start = words.opens_line
    is_sentence_start[1:] |= np.isin(buffer[last_pos[:-1]], _SENTENCE_TERMINATORS)
    boundaries = np.append(np.flatnonzero(is_sentence_start), len(is_sentence_start))
    start = words.starts[boundaries[:-1]]
    end = words.ends[boundaries[1:] - 1]
    digests = [
        xxhash.xxh3_64_intdigest(joined[a:b])
        for a, b in zip(start.tolist(), end.tolist())
    ]
    offsets = text_offsets(texts)
    text_idx = np.searchsorted(offsets, words.starts, "right") - 1
    word_offsets = np.append(0, np.column_stack([words.starts, words.ends]))
    gaps_and_words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)],
    )
    hashes = hash_words(gaps_and_words.take(np.arange(1, len(gaps_and_words), 2)))
    return (
        _Words(
            text_idx,
            words.starts - offsets[text_idx],
            words.ends - offsets[text_idx],
            hashes,
        ),
        _Sentences(text_idx[boundaries[:-1]], boundaries, np.array(digests, np.uint64)),
    )


def _build_sentence_spans(sentences: _Sentences, rule: SpanRule) -> _Spans:
    """Build the shortest qualifying span starting at each sentence, and the shortest ending at it.

    Any longer span is fully covered by these minimal spans, so it does not need its own hash.
    """
    text_idx = sentences.owner
    n_sentences = len(sentences.owner)
    positions = np.arange(n_sentences + 1)
    offsets = sentences.borders
    min_stop = np.minimum(
        np.maximum(
            positions + rule.min_sentences,
            np.searchsorted(offsets, offsets + rule.min_words),
        ),
        np.searchsorted(offsets, offsets + rule.enough_words),
    )
    max_start = np.searchsorted(min_stop, positions, "right") - 1
    pairs = np.column_stack(
        [np.append(positions, max_start), np.append(min_stop, positions)]
    )
    keep_mask = np.append(
        min_stop <= n_sentences, (max_start >= 0) & (min_stop[max_start] != positions)
    )
    first, stop = pairs[keep_mask][np.argsort(pairs[keep_mask, 0], kind="stable")].T
    in_same_text = text_idx[first] == text_idx[stop - 1]
    first = first[in_same_text]
    stop = stop[in_same_text]
    digest = _make_rolling_hasher(sentences.digest)(first, stop)
    return _Spans(text_idx[first], offsets[first], offsets[stop], digest)


def _build_word_windows(words: _Words, size: int) -> tuple[_Spans, _Spans, np.ndarray]:
    """Return each text's ``size``-word sliding windows, their regions and the regions' anchors."""
    text_idx = words.owner
    hash_range = _make_rolling_hasher(words.digest)
    first = np.arange(len(text_idx) - size + 1)
    first = first[text_idx[first] == text_idx[first + size - 1]]
    windows = _Spans(
        text_idx[first], first, first + size, hash_range(first, first + size)
    )

    half_size = (size + 1) // 2
    positions = np.arange(len(text_idx) - half_size + 1)
    half_hashes = hash_range(positions, positions + half_size)
    rolling_min, width = half_hashes, 1
    while step := min(width, size - half_size + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    anchors = rolling_min[first]

    # A region also ends when its anchor leaves the window, even if the next has the same hash.
    is_region_start = np.diff(windows.owner, prepend=-1) != 0
    is_region_start[1:] |= (anchors[1:] != anchors[:-1]) | (
        half_hashes[first[:-1]] == anchors[:-1]
    )
    start = first[is_region_start]
    stop = windows.stop[np.roll(is_region_start, -1)]
    # Minimum hashes share their high bits, so mix them to avoid clustering in the Bloom filter.
    mixed_anchors = (anchors[is_region_start].view(np.uint64) * _ODD_MULTIPLIER).view(
        np.int64
    )
    return (
        windows,
        _Spans(text_idx[start], start, stop, hash_range(start, stop)),
        mixed_anchors,
    )


def _make_rolling_hasher(
    digests: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a polynomial hash function (mod 2^64) for ranges of ``digests``, using prefix sums."""
    powers = np.cumprod(np.full(len(digests), _ODD_MULTIPLIER, np.uint64))
    inverses = np.cumprod(
        np.full(len(digests), pow(_ODD_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    sums = np.append(np.uint64(0), np.cumsum(digests * powers))
    return lambda first, stop: ((sums[stop] - sums[first]) * inverses[first]).view(
        np.int64
    )


def _per_text_span_key(text_idx: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Return a deduplication key shared by identical spans within the same text."""
    return digest + text_idx


def _deduplicate_batch(
    texts: list[bytes], seen: pa.ListArray, rule: SpanRule
) -> pa.StructArray:
    """Return each deduplicated text (null if unchanged) with its sentence and removal counts."""
    words, sentences = _segment_texts(texts)
    lengths = np.diff(sentences.borders)
    sentence_idx = np.repeat(np.arange(len(lengths)), lengths)
    seen_keys = _per_text_span_key(
        pc.list_parent_indices(seen).to_numpy(), seen.flatten().to_numpy()
    )

    def find_duplicates(spans: _Spans) -> _Spans:
        keys = pa.array(
            np.append(seen_keys, _per_text_span_key(spans.owner, spans.digest))
        )
        start_sentence = np.append(
            np.full(len(seen_keys), -1), sentence_idx[spans.first]
        )
        first_occurrence = pc.index_in(keys[len(seen_keys) :], keys).to_numpy()
        return spans.where(
            start_sentence[first_occurrence] < start_sentence[len(seen_keys) :]
        )

    windows, regions, _ = _build_word_windows(words, rule.window_words)
    duplicates = _concat_spans(
        *map(
            find_duplicates, (_build_sentence_spans(sentences, rule), regions, windows)
        )
    )
    size = len(words.owner) + 1
    start_counts = np.bincount(duplicates.first, minlength=size)
    stop_counts = np.bincount(duplicates.stop, minlength=size)
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0

    is_fully_removed = (
        np.bincount(sentence_idx[is_removed], minlength=len(lengths)) == lengths
    )
    counts = [
        np.bincount(text_idx, minlength=len(texts))
        for text_idx in (
            sentences.owner,
            sentences.owner[is_fully_removed],
            words.owner[is_removed],
        )
    ]
    boundaries = np.searchsorted(words.owner, np.arange(len(texts) + 1))
    cleaned = [None] * len(texts)
    for i in np.flatnonzero(counts[2]):
        word_slice = slice(boundaries[i], boundaries[i + 1])
        cleaned[i] = _join_kept_segments(
            texts[i],
            words.start[word_slice],
            words.end[word_slice],
            is_removed[word_slice],
        )
    return pa.StructArray.from_arrays(
        [pa.array(cleaned, pa.string()), *counts], ["text", *_COUNT_COLUMNS]
    )


def _join_kept_segments(
    text: bytes, start: np.ndarray, end: np.ndarray, is_removed: np.ndarray
) -> str:
    """Join the remaining segments with a newline if the gap contained one, otherwise a space."""
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=True, append=True))
    parts, prev_stop = [], 0
    for begin, stop in zip(start[boundaries[0::2]], end[boundaries[1::2] - 1]):
        parts += [b"\n" if b"\n" in text[prev_stop:begin] else b" ", text[begin:stop]]
        prev_stop = stop
    return b"".join(parts[1:]).decode(errors="replace")
