"""Tests for PII patterns, the CRF tagger and masking. All personal data here is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from recoup.llm import crf
from recoup.llm.pii import (
    find_personal_data,
    mask_personal_data,
    predict_spans,
    train_tagger,
)
from recoup.llm.pii_examples import generate_labelled_examples
from recoup.llm.pii_patterns import find_pattern_spans
from recoup.llm.queries import personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.comparing import index_by_key
from tests.support.tables import create_df, read_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            luhn = sum(
                sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)
            )
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_labelled_examples(spark))


def test_patterns_match_reference_regexes():
    rng = random.Random(3)
    parts = [*"..@@+- _(é", "a", "b.c", "1", "025", "256", "1.2", "4242", "+1"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(20_000)]
    assert {span[0] for text in texts for span in find_reference_spans(text)} == set(
        REFERENCE_PATTERNS
    )
    assert all(find_pattern_spans(text) == find_reference_spans(text) for text in texts)


def test_patterns_run_in_linear_time_on_long_inputs():
    assert find_pattern_spans("a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1") == []


def test_crf_decoding_and_gradient_match_brute_force():
    rng = np.random.default_rng(3)
    lengths = [3, 1, 5, 2, 5]
    token_types = rng.integers(4, size=sum(lengths))
    is_start = np.isin(np.arange(len(token_types)), np.cumsum([0, *lengths]))
    features = rng.integers(6, size=(5, 2))
    true_labels = rng.integers(3, size=len(token_types))
    weights = crf.Weights(rng.normal(size=(5, 3, 6)) / 3, rng.normal(size=(3, 3)))

    def score(sequence: np.ndarray, labels: tuple) -> float:
        total = sum(weights.transition[pair] for pair in zip(labels, labels[1:]))
        for (pos, label), (slot, offset) in product(
            enumerate(labels), enumerate(crf.OFFSETS)
        ):
            token_type = (
                sequence[pos + offset] if 0 <= pos + offset < len(sequence) else -1
            )
            total += weights.emission[slot, label, features[token_type]].sum()
        return total

    best_labels = []
    expected_loss = 0.0
    boundaries = np.cumsum(lengths)[:-1]
    for sequence, target in zip(
        np.split(token_types, boundaries), np.split(true_labels, boundaries)
    ):
        scores = {
            labels: score(sequence, labels)
            for labels in product(range(3), repeat=len(sequence))
        }
        best_labels += max(scores, key=scores.get)
        expected_loss += (
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(target)]
        )

    packed = crf.pack_sequences(token_types, is_start)
    assert crf.viterbi(packed, features, weights).tolist() == best_labels
    loss, gradient = crf.negative_log_likelihood(packed, features, true_labels, weights)
    deltas = [1e-6 * rng.normal(size=param.shape) for param in weights]
    perturbed_weights = crf.Weights(
        *(param + delta for param, delta in zip(weights, deltas))
    )
    loss_change = (
        crf.negative_log_likelihood(packed, features, true_labels, perturbed_weights)[0]
        - loss
    )
    assert loss == pytest.approx(expected_loss)
    assert loss_change == pytest.approx(
        sum((a * b).sum() for a, b in zip(gradient, deltas)), rel=1e-3
    )


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    rows = generate_labelled_examples(spark, seed=99).collect()
    expected = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    predictions = predict_spans([row.text for row in rows], tagger)
    actual = {(n, *span[:3]) for n, spans in enumerate(predictions) for span in spans}
    assert len(expected & actual) >= 0.96 * max(len(expected), len(actual))


def test_tagger_masks_pii_missed_by_patterns_and_preserves_other_numbers(spark, tagger):
    non_pii_text = (
        "Version 2.0.1 of 2021-03-04 cost $1,299.00, up 4.5% since 1998 (see [12])."
    )
    masked_by_text = {
        "😀 Call (212) 555-0142, or zoë.öz@example.org.": "😀 Call [PHONE], or [EMAIL].",
        "Paid by 1234 5678 9012 3456 from 192.0.2.7!\nThanks": "Paid by [CARD] from [IP]!\nThanks",
        "Mail kim [at] example [dot] com today": "Mail [EMAIL] today",
        non_pii_text: non_pii_text,
        "": "",
        None: None,
    }
    result = mask_personal_data(
        create_documents_df(spark, list(enumerate(masked_by_text))), tagger
    )
    assert index_by_key(result, "doc_id", "text") == dict(
        enumerate(masked_by_text.values())
    )


def test_edge_case_texts_have_no_spans_and_long_line_is_fully_scanned(spark, tagger):
    long_prefix = generate_text("long", 3000) + " "
    docs = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, f"{long_prefix}212-555-0142")]
    )
    actual = index_by_key(find_personal_data(docs, tagger), "doc_id", "spans")
    assert actual.pop(None) == [
        ("phone", len(long_prefix), len(long_prefix) + 12, False)
    ]
    assert list(actual.values()) == [[]] * len(EDGE_CASE_TEXTS)


def test_tagger_learns_custom_entity_types(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [
        ("Badge AB-1234 was lost", [("badge", 6, 13)]),
        ("Room 12 was shut", None),
        (None, []),
    ]
    custom_tagger = train_tagger(create_df(spark, schema, rows * 5))
    assert predict_spans(["I found XY-9876."], custom_tagger) == [
        [("badge", 8, 15, False)]
    ]
    with pytest.raises(ValueError, match="no words"):
        train_tagger(create_df(spark, schema, []))


def test_query_keeps_all_pattern_matches_and_ignores_plain_prose(spark, medium_dir):
    rows_by_id = {row.doc_id: row for row in personal_data(spark, medium_dir).collect()}
    for row in read_rows(medium_dir, "documents"):
        spans, actual = (
            sorted(find_reference_spans(row["text"]), key=lambda s: s[1]),
            rows_by_id[row["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            actual.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(actual[1:5]) == [
            [span[0] for span in spans].count(k) for k in REFERENCE_PATTERNS
        ]
        assert set(serialized_spans) <= set(actual.spans.split(","))
        assert not actual.spans or re.search(r"@|\d{16}|555-|\d\.\d+\.\d", row["text"])
