"""Test first/last row selection, sorting, numbering and running totals against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

from pyspark.sql.functions import col, lit

from recoup.operators.ordering import (
    number_lines,
    add_running_totals,
    sequence_within_groups,
    sort_rows,
)
from recoup.operators.picking import last_per_key, first_per_key, nulls_last
from recoup.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.support.cluster import LARGE_SCALE_CONF, get_largest_partition_share
from tests.support.comparing import to_multiset, index_by_key
from tests.support.tables import create_df

_rng = random.Random(0)
ROWS = [
    (
        _rng.choice([None, None, 0, 0, 0, _rng.randrange(30)]),
        _rng.choice([None, *range(40)]),
    )
    for _ in range(200)
]
KEYS = {key for key, _ in ROWS}


def sort_nulls_last(values):
    """Return the values in ascending order with nulls last."""
    return sorted(values, key=lambda value: (value is None, value))


def test_selects_first_or_last_row_per_key(spark):
    df = create_df(spark, "k int, v int", ROWS)
    sorted_by_key = {
        key: sort_nulls_last(v for k, v in ROWS if k == key) for key in KEYS
    }
    first_values = index_by_key(first_per_key(df, "k", nulls_last("v")), "k", "v")
    last_values = index_by_key(last_per_key(df, "k", nulls_last("v")), "k", "v")
    assert first_values == {key: values[0] for key, values in sorted_by_key.items()}
    assert last_values == {key: values[-1] for key, values in sorted_by_key.items()}


def test_line_numbers_are_consecutive_and_sorted(spark, either_plan):
    numbered_df = number_lines(
        create_df(spark, "k int, v int", ROWS).select("v"), nulls_last("v"), "n"
    )
    assert list(map(tuple, numbered_df.collect())) == list(
        enumerate(sort_nulls_last(v for _, v in ROWS), 1)
    )


def test_running_totals_are_exact(spark, either_plan):
    amounts = [Decimal(10**15 + n) / 100 for n in range(50)]
    df = create_df(spark, "n int, amount decimal(28,2)", list(enumerate(amounts))[::-1])
    totals_df = add_running_totals(df, ["n"], {"so_far": "amount"})
    expected = {
        n: (running_total, sum(amounts))
        for n, running_total in enumerate(accumulate(amounts))
    }
    assert index_by_key(totals_df, "n", "so_far", "so_far_overall") == expected


def test_sequences_continue_across_block_boundaries(spark, either_plan):
    df = create_df(spark, "k int, v int", ROWS)
    for distinct, source_rows in ((False, ROWS), (True, set(ROWS))):
        expected = Counter()
        for key in KEYS:
            values = sort_nulls_last(v for k, v in source_rows if k == key)
            for position, (value, previous_value) in enumerate(
                zip(values, [None, *values]), 1
            ):
                expected[key, value, position, len(values), previous_value] += 1
        actual_df = sequence_within_groups(
            df, "k", nulls_last("v"), previous=["v"], distinct=distinct
        )
        assert (
            to_multiset(actual_df, "k", "v", "position", "group_size", "previous_v")
            == expected
        )


def test_sorting_and_numbering_identical_rows_avoids_partition_skew(spark, configure):
    configure(
        {
            **LARGE_SCALE_CONF,
            "spark.sql.shuffle.partitions": "12",
            MAX_GROUP_ROWS_SETTING: "500",
        }
    )
    duplicates_df = spark.range(0, 6000, 1, 12).select(
        (col("id") < 0).alias("k"), lit(1).alias("v")
    )
    assert get_largest_partition_share(sort_rows(duplicates_df, ["k"])) < 0.2
    numbered_df = sequence_within_groups(duplicates_df, "k", ["v"])
    assert get_largest_partition_share(numbered_df) < 0.35
    assert to_multiset(numbered_df, "position") == Counter((n,) for n in range(1, 6001))
