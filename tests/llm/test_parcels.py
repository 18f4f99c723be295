"""Test that counts and lookups of hash-partitioned strings are exact, even with collisions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from recoup.llm import parcels
from recoup.llm.digests import token_digests

WORDS = [
    "",
    "a",
    "a\0",
    "é🙂",
    *(f"{'x' * n}{end}x" for n in range(20) for end in "yz"),
]


def equal_digests(strings: pa.Array) -> np.ndarray:
    return np.zeros(len(strings), np.uint64)


def test_digest_depends_on_all_token_bytes_and_ignores_adjacent_tokens():
    digests = token_digests(pa.array(WORDS)).tolist()
    assert len(set(digests)) == len(WORDS)
    assert token_digests(pa.array(["lead", *WORDS[::-1]])[1:]).tolist() == digests[::-1]


def test_strings_with_equal_counts_are_adjacent_within_a_bucket():
    words = pa.array("a b c d e a c e c".split())
    partitioned = parcels.partition_strings(words, equal_digests(words), n_buckets=1)
    assert np.bincount(partitioned.places).tolist() == [1, 1, 2, 2, 3]


@pytest.mark.parametrize("digests_of", [token_digests, equal_digests])
def test_counts_and_lookups_are_exact(spark, digests_of):
    def partition_words(words: list[str]) -> parcels.PartitionedStrings:
        return parcels.partition_strings(
            pa.array(words), digests_of(pa.array(words)), n_buckets=3
        )

    words = WORDS[:30] + WORDS[:20:2]
    corpus = partition_words(words)
    queries = partition_words(WORDS * 2)
    counts_df = spark.createDataFrame(
        pa.table(corpus.carrying(counts=np.bincount(corpus.places)))
    )
    totals_df = parcels.aggregate_counts(counts_df.union(counts_df), min_count=3)
    assert dict(totals_df.collect()) == dict.fromkeys(WORDS[:20:2], 4)

    lookup_results = parcels.look_up(
        spark.createDataFrame(pa.table(queries.parcels)), counts_df
    ).toArrow()
    actual = parcels.flatten_list_column(lookup_results.sort_by("bucket"), "counts")[
        queries.places
    ]
    assert actual.tolist() == [Counter(words)[word] for word in WORDS * 2]
