"""Tests for rollup subtotals and ordered list aggregation."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import count

from recoup.operators.aggregation import ordered_distinct_list, rollup_with_total
from tests.support.comparing import to_multiset, index_by_key
from tests.support.tables import create_df


def test_rollup_depth_distinguishes_null_group_from_subtotal(spark):
    df = create_df(spark, "k string", [("a",), ("a",), (None,)])
    totals_df = rollup_with_total(df, "k", {"n": count("*")})
    assert to_multiset(totals_df) == Counter([(0, None, 3), (1, None, 1), (1, "a", 2)])


def test_rollup_returns_grand_total_for_empty_input(spark):
    totals_df = rollup_with_total(
        create_df(spark, "k string", []), "k", {"n": count("*")}
    )
    assert to_multiset(totals_df) == Counter([(0, None, 0)])


def test_ordered_distinct_list_keeps_first_occurrence(spark, either_plan):
    values_by_key = {
        "repeats": ["B", "A", None, "B", "C", "A"],
        "stray comma": ["", "A"],
        "only empty": ["", None, ""],
        "only null": [None],
        "long": [str(number % 700) for number in range(2000)],
    }
    rows = [
        (key, v, n)
        for key, values in values_by_key.items()
        for n, v in enumerate(values)
    ]
    reversed_df = create_df(spark, "k string, v string, n int", rows[::-1])
    assert index_by_key(
        ordered_distinct_list(reversed_df, "k", "v", "n", "list"), "k", "list"
    ) == {
        "repeats": "B,A,C",
        "stray comma": ",A",
        "only empty": "",
        "only null": None,
        "long": ",".join(map(str, range(700))),
    }
