"""Test the fuzzy join against brute-force edit distances for all pairs."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import product

from recoup.operators.near_match import match_within_one_edit
from recoup.plans.quality.styles import find_near_matches
from recoup.runtime.scratch import materialize
from tests.support.cluster import get_executed_plan
from tests.support.comparing import to_multiset
from tests.support.tables import create_df


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one) + len(other)
    return min(
        distance(one[1:], other[1:]) + (one[0] != other[0]),
        distance(one[1:], other) + 1,
        distance(one, other[1:]) + 1,
    )


def test_matches_each_pair_within_one_edit_exactly_once(spark, either_plan):
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product("aAé🙂", repeat=length)
    ]
    left, right = texts[::3], texts[::2]
    expected = Counter(
        (left_text, right_text, edit_distance)
        for left_text, right_text in product(left, right)
        if (edit_distance := distance(left_text.upper(), right_text.upper())) <= 1
    )
    input_dfs = create_df(spark, "a string", list(zip(left))), create_df(
        spark, "b string", list(zip(right))
    )
    assert to_multiset(match_within_one_edit(*input_dfs)) == expected


def test_detects_edit_at_end_of_long_string(spark):
    prefix = "AB-" * 400
    left_df = create_df(spark, "a string", [(f"{prefix}XY",)])
    right_df = create_df(spark, "b string", [(f"{prefix}XZ",), (f"{prefix}YX",)])
    assert to_multiset(
        match_within_one_edit(left_df, right_df), "b", "distance"
    ) == Counter([(f"{prefix}XZ", 1)])


def test_styles_are_not_broadcast_despite_small_size_on_disk(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    ids_df = spark.range(3000, numPartitions=1)
    stocked_df, imported_df = (
        materialize(ids_df.selectExpr(f"concat('LD', id, '-S1{color}') AS stylecode"))
        for color in ("BLACC", "BLACK")
    )
    matches_df = find_near_matches(stocked_df, imported_df)
    assert "Broadcast" not in get_executed_plan(matches_df)
    assert to_multiset(matches_df) == Counter(
        (f"LD{n}-S1BLACC", f"LD{n}-S1BLACK", 1) for n in range(3000)
    )
