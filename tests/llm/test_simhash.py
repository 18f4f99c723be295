"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from recoup.llm.queries import simhash_near_dedup
from recoup.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    split_lowercase_words,
    generate_text,
    get_component_ids,
)
from tests.support.comparing import to_multiset, index_by_key
from tests.support.tables import create_df, read_rows


def plain_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = (
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    )
    return int("0" + "".join(majority_bits), 2)


def find_reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    edges = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return get_component_ids(range(len(fingerprints)), edges.tolist())


def test_query_matches_brute_force(spark, medium_dir):
    rows = sorted(read_rows(medium_dir, "documents"), key=lambda row: row["doc_id"])
    fingerprints = [plain_fingerprint(row["text"]) for row in rows]
    expected = {
        row["doc_id"]: (f"{fingerprint:016x}", rows[root_index]["doc_id"])
        for row, fingerprint, root_index in zip(
            rows, fingerprints, find_reference_components(fingerprints, 4)
        )
    }
    result = simhash_near_dedup(spark, medium_dir)
    assert index_by_key(result, "doc_id", "fingerprint", "component_id") == expected


def test_edge_case_fingerprints_match_reference_and_blank_texts_are_grouped(spark):
    result = find_near_duplicate_groups(
        create_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    )
    actual = index_by_key(result, "doc_id", "fingerprint", "component_id")
    assert [actual[n][0] % 2**64 for n in sorted(actual)] == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )
    assert [actual[n] for n in range(3)] == [(0, 0)] * 3


@pytest.mark.parametrize(
    "method",
    [
        SimHashConfig(cell_rows=60),
        SimHashConfig(max_distance=11, segment_bits=16, cell_rows=150),
        SimHashConfig(max_distance=0, segment_bits=32, cell_rows=5),
    ],
    ids=["finer grids", "tiles", "equal only"],
)
def test_components_match_brute_force_for_chains_and_dense_clusters(spark, method):
    rng = random.Random(2)

    def flip_random_bits(fingerprint: int, n_bits: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    cluster_centre = rng.getrandbits(64)
    fingerprints = [
        flip_random_bits(cluster_centre, rng.randint(0, 7)) for _ in range(200)
    ]
    for _ in range(12):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(10):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], rng.choice([3, 4, 4, 5]))
            )
    rng.shuffle(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, "doc_id bigint, fingerprint bigint", list(enumerate(signed_fingerprints))
    )
    actual = index_by_key(
        link_fingerprints(fingerprints_df, method), "doc_id", "component_id"
    )
    assert actual == dict(
        enumerate(find_reference_components(fingerprints, method.max_distance))
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark, either_plan):
    a, b, c, d = (generate_text(name, 100) for name in "abcd")
    rows = [
        (3, a),
        (1, f"{a} More."),
        (None, a),
        (5, b, "y"),
        (5, b, "x"),
        (5, c),
        (None, d),
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows * 2))
    expected = [(1, f"{a} More.", "web"), (5, b, "x"), (5, c, "web"), (None, d, "web")]
    assert to_multiset(deduplicated_df, "doc_id", "text", "source") == Counter(expected)
