"""Test join results against nested-loop references, and skew handling for hot keys."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from recoup.operators import joins
from recoup.operators.skew import MAX_GROUP_ROWS_SETTING, find_skewed_keys
from tests.support.cluster import (
    LARGE_SCALE_CONF,
    get_executed_plan,
    get_largest_partition_share,
)
from tests.support.comparing import to_multiset
from tests.support.tables import create_df

_rng = random.Random(0)
LEFT_ROWS = [
    (_rng.choice([None, 0, 0, 0, *range(14)]), _rng.randrange(5)) for _ in range(60)
]
RIGHT_ROWS = [
    (_rng.choice([None, 0] * 3 + [*range(6, 20)]), _rng.randrange(4)) for _ in range(60)
]


@pytest.fixture
def sides(spark):
    return create_df(spark, "k int, a int", LEFT_ROWS), create_df(
        spark, "k int, b int", RIGHT_ROWS
    )


@pytest.fixture
def hot_rows(spark, configure):
    """Apply large-cluster settings and return 9,000 rows, a third of which have key 0."""
    configure(
        {
            **LARGE_SCALE_CONF,
            "spark.sql.shuffle.partitions": "16",
            MAX_GROUP_ROWS_SETTING: "500",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 9000, 1, 12).select(key.alias("k"), "id")


def test_left_join_keeps_all_matches_and_unmatched_rows(either_plan, sides):
    expected = Counter(
        (key, a, b)
        for key, a in LEFT_ROWS
        for b in [
            b for right_key, b in RIGHT_ROWS if key is not None and key == right_key
        ]
        or [None]
    )
    assert to_multiset(joins.left_join_many(*sides, "k")) == expected
    assert to_multiset(joins.left_join_many(*sides, "k", keep_copies=False)) == Counter(
        set(expected)
    )


def test_dropping_duplicates_avoids_join_explosion(hot_rows):
    joined_df = joins.left_join_many(
        hot_rows.select("k"), hot_rows, "k", keep_copies=False
    )
    assert joined_df.count() == hot_rows.count()


def test_existence_joins_do_not_duplicate_rows_or_match_null_keys(either_plan, sides):
    right_keys = {key for key, _ in RIGHT_ROWS} - {None}
    assert to_multiset(joins.semi_join(*sides, "k")) == Counter(
        r for r in LEFT_ROWS if r[0] in right_keys
    )
    assert to_multiset(joins.anti_join(*sides, "k")) == Counter(
        r for r in LEFT_ROWS if r[0] not in right_keys
    )
    assert to_multiset(joins.flag_matches(*sides, "k", "f")) == Counter(
        (*r, r[0] in right_keys) for r in LEFT_ROWS
    )


@pytest.mark.parametrize("listed", [[], [None], [0, None], [0, 0, 3]])
def test_not_in_matches_sql_semantics(spark, sides, listed):
    left_df = sides[0]
    values_df = create_df(spark, "v int", [(value,) for value in listed])
    expected_df = spark.sql(
        "SELECT * FROM {r} WHERE k NOT IN (SELECT v FROM {v})", r=left_df, v=values_df
    )
    assert to_multiset(joins.not_in(left_df, "k", values_df)) == to_multiset(
        expected_df
    )


def test_not_in_does_not_force_a_broadcast(hot_rows):
    assert "Broadcast" not in get_executed_plan(
        joins.not_in(hot_rows, "id", hot_rows.select("k"))
    )


def test_enrich_splits_hot_key_when_right_side_is_grouped_by_join_key(hot_rows):
    counts_df = hot_rows.groupBy("k").count()
    assert get_largest_partition_share(hot_rows.join(counts_df, "k", "left")) > 1 / 3
    assert get_largest_partition_share(joins.enrich(hot_rows, counts_df, "k")) < 0.1


def test_high_fanout_join_is_spread_across_partitions(spark, hot_rows):
    joined_df = joins.left_join_many(spark.range(9000).toDF("k"), hot_rows, "k")
    assert get_largest_partition_share(joined_df) < 0.1


def test_duplicate_matches_are_spread_across_partitions_despite_small_byte_size(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "16", MAX_GROUP_ROWS_SETTING: "500"})
    right_df = spark.range(0, 5000, 1, 1).select(
        (col("id") / 5000).cast("bigint").alias("k")
    )
    joined_df = joins.left_join_many(spark.range(3).toDF("k"), right_df, "k")
    assert get_largest_partition_share(joined_df) < 0.15
    assert re.search(
        r"monotonically_increasing_id.*\n.*Sort ", get_executed_plan(joined_df)
    )


def test_only_skewed_keys_are_reported(hot_rows):
    assert to_multiset(find_skewed_keys(hot_rows, "k")) == Counter([(0,)])
    assert find_skewed_keys(hot_rows, "id") is None
    null_skewed_df = hot_rows.select(nullif("k", lit(0)).alias("k"))
    assert to_multiset(find_skewed_keys(null_skewed_df, "k")) == Counter([(None,)])
    assert find_skewed_keys(null_skewed_df, "k", skip_nulls=True) is None
