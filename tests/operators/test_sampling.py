"""Test that stratified samples are exactly sized, unbiased and reproducible."""

from __future__ import annotations

import math

import pytest

from recoup.operators.sampling import stratified_sample
from tests.support.comparing import to_multiset
from tests.support.tables import create_df

STRATUM_SIZES = {"one": 1, "twenty": 20, "just over": 21, "large": 8000}
UNITS = [
    (stratum, f"{number:05d}")
    for stratum, size in STRATUM_SIZES.items()
    for number in range(size)
]


def sample(spark, units, seed):
    return to_multiset(
        stratified_sample(
            create_df(spark, "s string, u string", units), "s", "u", 20, seed
        )
    )


def test_sample_size_per_stratum_is_proportional_and_rounded_up(spark):
    sampled = sample(spark, UNITS, seed=0)
    assert set(sampled.values()) == {1}
    assert {row[:2] for row in sampled} <= set(UNITS)
    for stratum, size in STRATUM_SIZES.items():
        sample_size = math.ceil(size / 20)
        assert [row[2:] for row in sampled if row[0] == stratum] == [
            (size, sample_size)
        ] * sample_size
    lower_half_count = sum(
        stratum == "large" and unit < "04000" for stratum, unit, *_ in sampled
    )
    assert abs(lower_half_count - 200) <= 2.5 * math.sqrt(400)


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark):
    sampled = sample(spark, UNITS, seed=7)
    assert sample(spark, UNITS[::-1] + UNITS[:3000], seed=7) == sampled
    assert len(sample(spark, UNITS, seed=8) & sampled) < len(sampled) / 5


def test_rejects_invalid_sampling_rate(spark):
    with pytest.raises(ValueError):
        stratified_sample(create_df(spark, "s string, u string", []), "s", "u", 0, 0)
