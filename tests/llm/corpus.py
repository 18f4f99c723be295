"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words  ",
    "\n\nthree short\twords\n",
    "no\xa0break wide\x1cfile\x85next ÉCOLE İstanbul ΟΔΟΣ",
    "日本語の文。 😀 é \x00 end.",
    "again " * 3000,
    "x" * 50_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def generate_text(
    seed: object, n_sentences: int = 8, words_per_sentence: int = 12
) -> str:
    """Generate sentences of random words and stop words. Different seeds share no sentences."""
    rng = random.Random(str(seed))

    def generate_word(position: int) -> str:
        if position % 3 == 1:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices("abcdeghilmnoprstu", k=rng.randint(4, 8)))

    sentences = (
        " ".join(map(generate_word, range(words_per_sentence))).capitalize() + "."
        for _ in range(n_sentences)
    )
    return " ".join(sentences)


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (
            doc_id,
            text,
            "en",
            source[0] if source else "web",
            len(text) if text else None,
        )
        for doc_id, text, *source in rows
    ]
    return create_df(spark, SCHEMA, full_rows)


def get_component_ids(
    ids: Sequence[int], edges: Sequence[tuple[int, int]]
) -> list[int]:
    """Return the minimum ID in each node's connected component. ``edges`` index into ``ids``."""
    component_ids = list(ids)
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
