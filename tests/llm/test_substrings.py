"""Test that substring deduplication keeps only the first occurrence of a repeated passage."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from recoup.llm.substrings import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support.comparing import to_multiset, index_by_key


def deduplicate_by_brute_force(texts: list[str], rule: SpanRule) -> list[list[str]]:
    """Return the sentences kept in each text after checking every sentence span for duplicates."""
    seen, kept_sentences = set(), []
    for text in texts:
        sentences = [part for part in re.split(r"(?<=[.!?]) +|\n", text) if part]
        removed_positions = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:stop])
                n_words = len(split_words(" ".join(span)))
                meets_minimums = (
                    len(span) >= rule.min_sentences and n_words >= rule.min_words
                )
                if (meets_minimums or n_words >= rule.enough_words) and span in seen:
                    removed_positions.update(range(start, stop))
                seen.add(span)
        kept_sentences.append(
            [
                sentence
                for n, sentence in enumerate(sentences)
                if n not in removed_positions
            ]
        )
    return kept_sentences


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(3, 1, 1000), SpanRule(2, 9, 12)])
def test_matches_brute_force(spark, rule):
    rng = random.Random(1)
    sentence_pool = [
        generate_text(n, 1, n_words)
        for n, n_words in enumerate([1, 1, 2, 3, 5, 8, 13, 21, 45])
    ]
    texts = [
        "".join(
            rng.choice(sentence_pool) + rng.choice(" \n")
            for _ in range(rng.randrange(14))
        )
        for _ in range(60)
    ]
    result = remove_repeated_spans(
        create_documents_df(spark, list(enumerate(texts))[::-1]), rule
    )
    actual = index_by_key(
        result, "doc_id", "text", "n_sentences", "n_removed_sentences"
    )
    for doc_id, expected in enumerate(deduplicate_by_brute_force(texts, rule)):
        text, n_sentences, n_removed = actual[doc_id]
        assert (split_words(text), n_sentences - n_removed) == (
            split_words(" ".join(expected)),
            len(expected),
        )


def test_frequent_passage_is_kept_only_in_first_document(spark, either_plan):
    passage = generate_text("shared", 5)
    parts = {n: (generate_text((n, 1), 2), generate_text((n, 2), 2)) for n in range(90)}
    rows = [
        (n, (f" {passage}\n" if n % 3 == 1 else "\n").join(parts[n])) for n in parts
    ]
    result = remove_repeated_spans(create_documents_df(spark, rows))
    actual = index_by_key(result, "doc_id", "text", "n_removed_words")
    assert actual.pop(1) == (rows[1][1], 0)
    assert actual == {
        n: ("\n".join(parts[n]), 60 * (n % 3 == 1)) for n in parts if n != 1
    }


@pytest.mark.parametrize("lengths", [[51], [25, 26], [20, 5, 6, 20], [6, 39, 6]])
def test_removes_mid_sentence_duplicates_of_at_least_51_words(spark, lengths):
    passage = " ".join(
        generate_text(n, 1, n_words) for n, n_words in enumerate(lengths)
    ).rstrip(".")
    shorter_passage = passage.rpartition(" ")[0]
    rows = [
        (1, f"First {passage} one."),
        (2, f"Second {passage} two."),
        (3, f"Third {shorter_passage} 3."),
    ]
    result = remove_repeated_spans(create_documents_df(spark, rows))
    actual = index_by_key(result, "doc_id", "text", "n_removed_words")
    assert actual == {1: (rows[0][1], 0), 2: ("Second two.", 51), 3: (rows[2][1], 0)}


def test_removes_only_repeated_windows_from_overlapping_excerpts(spark):
    rng = random.Random(2)
    source_words = split_words(generate_text("source", 1, 9000))[:-1]
    starts = [rng.randrange(len(source_words)) for _ in range(120)]
    texts = [source_words[start : start + rng.randrange(30, 200)] for start in starts]
    texts += [["to", "and", "fro"] * 30, ["and", "fro", "to"] * 40]
    texts = [[f"open{n}", *words, f"close{n}"] for n, words in enumerate(texts)]
    seen, expected = set(), {}
    for doc_id, words in enumerate(texts):
        windows = [tuple(words[n : n + 51]) for n in range(len(words) - 50)]
        removed_positions = {
            n + k
            for n, window in enumerate(windows)
            if window in seen
            for k in range(51)
        }
        expected[doc_id] = " ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        seen.update(windows)
    result = remove_repeated_spans(
        create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    )
    assert index_by_key(result, "doc_id", "text") == expected


def test_edge_case_texts_are_unchanged(spark):
    result = remove_repeated_spans(
        create_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    )
    assert index_by_key(result, "doc_id", "text") == dict(enumerate(EDGE_CASE_TEXTS))


def test_rows_with_same_or_null_id_are_not_deduplicated_against_each_other(spark):
    text = generate_text(1)
    rows = [(1, text), (1, text), (2, text), (2, text), (None, f"{text} {text}")]
    result = remove_repeated_spans(create_documents_df(spark, rows))
    assert to_multiset(result, "doc_id", "text") == Counter(
        {(1, text): 2, (2, ""): 2, (None, text): 1}
    )


def test_removes_duplicate_at_end_of_long_text(spark):
    long_text = generate_text("long", 5000)
    passage = generate_text("tail", 5)
    result = remove_repeated_spans(
        create_documents_df(spark, [(1, passage), (2, f"{long_text} {passage}")])
    )
    assert index_by_key(result, "doc_id", "text") == {1: passage, 2: long_text}
