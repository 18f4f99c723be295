"""Test quality counts against a Python reference, and each rule against a text that violates it."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from recoup.llm.quality_rules import Rule, evaluate_rules, filter_by_rules
from recoup.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support.comparing import index_by_key
from tests.support.tables import read_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    parts = ["a", "A", "b#", "é", "😀", " ", " ", " ", "\n", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text("long", 8000) + " x y z q x y z",
    ]
    actual = index_by_key(
        evaluate_rules(create_documents_df(spark, list(enumerate(texts)))),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert actual == {n: compute_reference_counts(text) for n, text in enumerate(texts)}


def test_each_rule_rejects_text_that_violates_it(spark):
    # Synthetic texts, each corrupted to violate one rule.
    clean_text = generate_text(1)
    lines = clean_text.split(". ")
    invalid_texts = {
        "n_words": generate_text(1, 7, 7),
        "mean_word_length": " ".join(f"the {word * 6}" for word in clean_text.split()),
        "symbols_per_word": clean_text.replace(". ", "## "),
        "non_letter_share": " ".join(
            f"{word} {n:05}" for n, word in enumerate(clean_text.split())
        ),
        "capital_share": clean_text.upper(),
        "stop_word_share": clean_text.replace(" ", "x "),
        "repeat_word_share": f"{clean_text} {clean_text}",
        "duplicate_line_share": f"{clean_text}\nMenu\nMenu\nMenu",
        "bullet_line_share": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_share": "...\r\n".join(lines),
    }
    docs = create_documents_df(
        spark, list(enumerate([*invalid_texts.values(), generate_text(1, 5, 10)]))
    )
    actual = index_by_key(evaluate_rules(docs), "doc_id", "failed_rules", "kept")
    assert actual.pop(len(invalid_texts)) == ([], True)
    assert actual == {n: ([name], False) for n, name in enumerate(invalid_texts)}
    assert [row.doc_id for row in filter_by_rules(docs).collect()] == [
        len(invalid_texts)
    ]


def test_custom_rules_are_applied_and_validated(spark):
    docs = create_documents_df(
        spark, [(1, "two words"), (2, "now three words"), (3, None)]
    )
    assert {
        row.doc_id for row in filter_by_rules(docs, [Rule("n_words", high=2)]).collect()
    } == {1, 3}
    assert filter_by_rules(docs, []).count() == 3
    with pytest.raises(ValueError, match="unknown measures"):
        evaluate_rules(docs, [Rule("beauty", low=1)])


def test_query_matches_labels_without_udfs_or_shuffles(spark, large_dir, capsys):
    result = quality_verdicts(spark, large_dir)
    result.explain()
    assert not re.search("Python|Arrow|Exchange|Generate", capsys.readouterr().out)
    actual = index_by_key(result, "doc_id", "base_failed", "kept")
    confusion_matrix = Counter(
        (row["quality"], actual[row["doc_id"]][1])
        for row in read_rows(large_dir, "labels")
        if not actual[row["doc_id"]][0]
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
