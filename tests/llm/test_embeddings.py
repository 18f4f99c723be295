"""Test the pivot-based similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from recoup.llm.embeddings import PivotConfig, find_near_duplicate_vectors
from tests.llm.corpus import get_component_ids
from tests.support.comparing import to_multiset, index_by_key
from tests.support.tables import create_df

SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "layout"),
    [
        (3, 0.99, PivotConfig(20)),
        (4, 0.93, PivotConfig(10, max_pivots=8)),
        (64, 0.93, PivotConfig(40)),
    ],
)
def test_matches_brute_force(spark, dimensions, min_cosine, layout):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(600, dimensions))
    vectors[:200] = vectors[0] + 0.27 * rng.normal(size=(200, dimensions))
    vectors[200:240] = vectors[1]
    vectors = rng.permutation(vectors).astype(np.float32)
    labels = rng.integers(2, size=600)

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    component_ids = get_component_ids(range(600), np.argwhere(adjacency).tolist())
    expected = {
        n: (adjacency[n].sum() - 1, min_id, min_id == n)
        for n, min_id in enumerate(component_ids)
    }

    vectors_df = create_df(
        spark, SCHEMA, list(zip(range(600), vectors.tolist(), labels.tolist()))
    )
    result_df = find_near_duplicate_vectors(vectors_df, min_cosine, layout=layout)
    assert (
        index_by_key(result_df, "vec_id", "n_links", "component_id", "kept") == expected
    )


def test_invalid_vectors_and_null_labels_have_no_matches(spark, either_plan):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 1.0], None)
    ] * 2
    singletons += [([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1)]
    rows = [(n, *row) for n, row in enumerate(singletons, start=10)]
    rows += [
        (2, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
        (1, [3e38, 3e38], 1),
        (None, [1e-44] * 2, 1),
    ]
    expected = Counter((n, 0, n, True) for n in range(10, 10 + len(singletons)))
    expected.update({(2, 3, 1, False): 2, (1, 3, 1, True): 1, (None, 3, 1, False): 1})
    assert (
        to_multiset(find_near_duplicate_vectors(create_df(spark, SCHEMA, rows)))
        == expected
    )


def test_labels_can_be_ignored_and_extra_columns_do_not_conflict(spark):
    rows = [(1, [1.0, 0.0], 1, "x", 0), (2, [1.0, 0.1], None, "y", 0)]
    vectors_df = create_df(spark, f"{SCHEMA}, vector string, kept int", rows)
    result_df = find_near_duplicate_vectors(vectors_df, within=None)
    assert to_multiset(result_df) == Counter([(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_df(spark, SCHEMA, [])).collect() == []
