"""Detect and mask PII with a conditional random field (CRF) over word shapes.

Regular expressions match the standard formats. The tagger adds what they miss, such as national
phone numbers, mistyped card numbers and email addresses with accents or spelt-out symbols.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from recoup.llm.batches import (
    find_words,
    limit_arrow_batch_size,
    build_shape_table,
    get_char_shapes,
    text_offsets,
)
from recoup.llm.crf import PackedSequences, Weights, fit, pack_sequences, viterbi
from recoup.llm.pii_patterns import KINDS, find_pattern_spans
from recoup.llm.rows import text_or_empty

# A word without surrounding punctuation; numbers keep a leading plus sign or parenthesis.
_WORD_CORE = re.compile(r"(?:[+(](?=9)|[aA9])(?:.*[aA9])?", re.DOTALL)
_REPEATED_CHARS = re.compile(r"(.)\1++")
_LETTER_RUN = re.compile(r"[aA]+")
_MAX_SHAPE_LENGTH = 24


class Span(NamedTuple):
    """The code point range ``[start, end)``; ``by_pattern`` is false if the tagger added it."""

    kind: str
    start: int
    end: int
    by_pattern: bool


class Tagger(NamedTuple):
    """A trained BIO tagger. Label 0 is O; 2k + 1 and 2k + 2 are B and I for ``kinds[k]``."""

    kinds: list[str]
    features: dict[str, int]
    weights: Weights
    shapes: np.ndarray


def train_tagger(labelled_df: DataFrame, max_rows: int = 5000) -> Tagger:
    """Train the tagger on short ``text`` rows labelled with ``spans`` (kind, start, end).

    At most ``max_rows`` rows are sampled by hash. Null ``spans`` are treated as empty.
    """
    examples = labelled_df.select(text_or_empty().alias("text"), "spans")
    rows = examples.orderBy(xxhash64("text", "spans")).limit(max_rows).collect()
    texts = [row.text for row in rows]
    shape_table = build_shape_table()
    words = _extract_word_shapes(texts, shape_table)
    if words is None:
        raise ValueError("the labelled table has no words to learn from")
    kinds = sorted({span.kind for row in rows for span in row.spans or ()})
    labels = np.zeros(len(words.start), np.intp)
    for row, offset in zip(rows, text_offsets(texts)):
        for span in row.spans or ():
            first = np.searchsorted(words.end, offset + span.start, "right")
            span_labels = labels[
                first : np.searchsorted(words.start, offset + span.end)
            ]
            span_labels[:] = 2 * kinds.index(span.kind) + 2
            span_labels[:1] -= 1
    names = sorted(
        {name for shape_features in words.features for name in shape_features}
    )
    feature_ids = {name: index for index, name in enumerate(names, start=1)}
    weights = fit(
        words.chains, _index_features(words, feature_ids), labels, 2 * len(kinds) + 1
    )
    return Tagger(kinds, feature_ids, weights, shape_table)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``, an array of ``Span`` structs sorted by start, kind and end.

    Includes every valid pattern match and every tagger span not fully covered by those matches.
    Each line is tagged as one sequence. A null or empty text has no spans.
    """
    fields = zip(Span._fields, (pa.string(), pa.int32(), pa.int32(), pa.bool_()))
    spans_type = pa.list_(pa.struct(fields))

    @arrow_udf("array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    def spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(detect_spans(texts.to_pylist(), tagger), spans_type)

    return limit_arrow_batch_size(docs).withColumn("spans", spans_udf(text_or_empty()))


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged and masked with the kind of the first.
    """

    @arrow_udf("string")
    def mask_udf(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        detected = detect_spans([text or "" for text in texts], tagger)
        return pa.array(
            [text and _mask_spans(text, spans) for text, spans in zip(texts, detected)],
            pa.utf8(),
        )

    return limit_arrow_batch_size(docs).withColumn("text", mask_udf("text"))


def detect_spans(texts: Sequence[str], tagger: Tagger) -> list[list[Span]]:
    """Combine pattern matches and tagger predictions for each text in a batch."""
    order = list(dict.fromkeys([*KINDS, *tagger.kinds]))
    results = []
    for text, predicted in zip(texts, predict_spans(texts, tagger)):
        spans = [Span(*match, by_pattern=True) for match in find_pattern_spans(text)]
        if spans and predicted:
            matched = np.zeros(len(text), bool)
            for span in spans:
                matched[span.start : span.end] = True
            predicted = [
                span for span in predicted if not matched[span.start : span.end].all()
            ]
        spans += predicted
        results.append(
            sorted(
                spans, key=lambda span: (span.start, order.index(span.kind), span.end)
            )
        )
    return results


def predict_spans(texts: Sequence[str], tagger: Tagger) -> list[list[Span]]:
    """Predict the spans of each text in a batch using only the tagger."""
    results = [[] for _ in texts]
    words = _extract_word_shapes(texts, tagger.shapes)
    if words is None:
        return results
    labels = viterbi(
        words.chains, _index_features(words, tagger.features), tagger.weights
    )
    tagged = np.flatnonzero(labels)
    kinds, is_inside = np.divmod(labels[tagged] - 1, 2)
    follows_same_kind = (np.diff(tagged, prepend=-2) == 1) & (
        np.diff(kinds, prepend=-1) == 0
    )
    span_starts = np.flatnonzero(
        ~follows_same_kind | (is_inside == 0) | words.opens_line[tagged]
    )
    offsets = text_offsets(texts)
    for first, stop in zip(span_starts, np.append(span_starts[1:], len(tagged))):
        start = words.start[tagged[first]]
        end = words.end[tagged[stop - 1]]
        text_index = np.searchsorted(offsets, start, "right") - 1
        start = int(start - offsets[text_index])
        end = int(end - offsets[text_index])
        results[text_index].append(
            Span(tagger.kinds[kinds[first]], start, end, by_pattern=False)
        )
    return results


class _WordShapes(NamedTuple):
    """The offsets of the word cores in a batch, and the features of each distinct shape."""

    start: np.ndarray
    end: np.ndarray
    opens_line: np.ndarray
    chains: PackedSequences
    features: list[list[str]]


def _extract_word_shapes(
    texts: Sequence[str], shape_table: np.ndarray
) -> _WordShapes | None:
    char_shapes = get_char_shapes("\n".join(texts), shape_table)
    words = find_words(char_shapes)
    if not len(words.starts):
        return None
    offsets = pa.py_buffer(np.append(words.starts, len(char_shapes)))
    buffers = [None, offsets, pa.py_buffer(char_shapes)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(words.starts), buffers
    ).dictionary_encode()
    shapes = [shape.rstrip().decode() for shape in encoded.dictionary.to_pylist()]
    cores = [
        core.span() if (core := _WORD_CORE.search(shape)) else (0, len(shape))
        for shape in shapes
    ]
    features = [_extract_features(shape, *core) for shape, core in zip(shapes, cores)]
    shape_ids = encoded.indices.to_numpy()
    start, end = (words.starts + bounds[shape_ids] for bounds in np.array(cores).T)
    sequences = pack_sequences(shape_ids, words.opens_line)
    return _WordShapes(
        start,
        end,
        words.opens_line,
        sequences,
        [*features, _extract_features("", 0, 0)],
    )


def _extract_features(shape: str, start: int, end: int) -> list[str]:
    core = _LETTER_RUN.sub("a", shape[start:end])
    short_shape = _REPEATED_CHARS.sub(r"\1", core)
    symbols = core.replace("a", "").replace("9", "")
    features = {
        "shape": core,
        "brief": short_shape,
        "signs": symbols,
        "holds": "".join(sorted(set(core))),
        "digits": str(min(core.count("9"), _MAX_SHAPE_LENGTH)),
        "before": shape[:start][-1:],
        "after": shape[end:][:1],
        "domain": str("." in symbols.partition("@")[2]),
    }
    return [
        f"{key} {value}" if len(value) <= _MAX_SHAPE_LENGTH else key
        for key, value in features.items()
    ]


def _index_features(words: _WordShapes, feature_ids: dict[str, int]) -> np.ndarray:
    """Map feature names to ids. Features unseen in training map to 0, which has no weight."""
    return np.array(
        [[feature_ids.get(name, 0) for name in names] for names in words.features]
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
