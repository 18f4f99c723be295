"""Equi-joins and membership tests that spread skewed keys across many tasks.

No broadcast hints are used. Spark broadcasts a side when its measured size is under the session's
threshold and shuffles it otherwise, splitting oversized partitions at runtime. Null join keys
never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from recoup.operators import Keys, key_list
from recoup.operators.skew import find_skewed_keys, max_group_rows, split_by_skew
from recoup.runtime.scratch import materialize

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 16


def enrich(
    df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row, or a small bounded number, per key."""
    on = key_list(on)
    return df.join(_force_shuffle(lookup_df, on), on, how)


def enrich_table(table: DataFrame, lookup_df: DataFrame, on: Keys) -> DataFrame:
    """Like ``enrich``, but for a source table that may be bucketed by the join key.

    Adaptive execution can't split a bucket, so a bucketed table is joined without reshuffling it.
    """
    on = key_list(on)
    return (
        table.join(lookup_df, on, "left")
        if _is_partitioned_by(table, on)
        else enrich(table, lookup_df, on)
    )


def join_many(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Inner join in which either side may have any number of rows per key."""
    on = key_list(on)
    return _force_shuffle(left, on).join(_force_shuffle(right, on), on)


def left_join_many(
    left: DataFrame, right: DataFrame, on: Keys, *, keep_copies: bool = True
) -> DataFrame:
    """Left join in which a row may have any number of matches.

    Spark can split only the preserved side of an outer join, and it detects skew by byte size,
    which stays small for many similar rows. So skewed keys, which are known to match, are salted.
    With ``keep_copies=False`` the result is deduplicated and duplicates never multiply in the join.
    """

    def maybe_deduplicate(df: DataFrame) -> DataFrame:
        return df if keep_copies else df.distinct()

    skewed_keys = find_skewed_keys(right, on, skip_nulls=True)
    if skewed_keys is None:
        return maybe_deduplicate(enrich(left, maybe_deduplicate(right), on))
    regular_left, skewed_left = split_by_skew(materialize(left), skewed_keys)
    regular_right, skewed_right = split_by_skew(maybe_deduplicate(right), skewed_keys)
    salted_df = _salted_join(maybe_deduplicate(skewed_left), skewed_right, key_list(on))
    return maybe_deduplicate(
        enrich(regular_left, regular_right, on).unionByName(salted_df)
    )


def semi_join(df: DataFrame, lookup_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df``."""
    return enrich(df, _distinct_keys(lookup_df, on), on, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key does not exist in ``lookup_df``."""
    return enrich(df, _distinct_keys(lookup_df, on), on, "left_anti")


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key exists in ``lookup_df``."""
    flags = _distinct_keys(lookup_df, on).withColumn(flag_col, lit(True))
    return enrich(df, flags, on).withColumn(flag_col, col(flag_col).isNotNull())


def not_in(df: DataFrame, key: str, excluded_df: DataFrame) -> DataFrame:
    """Filter rows with SQL ``key NOT IN (excluded_df)`` semantics; ``excluded_df`` has one column.

    An empty list keeps every row and a list containing a null keeps none. Spark's own ``NOT IN``
    broadcasts the list regardless of size; this handles those two cases with one aggregate and
    otherwise runs a regular anti join.
    """
    excluded_df = excluded_df.toDF(key)
    has_null = excluded_df.agg(F.max(isnull(key))).first()[0]
    if has_null is None:
        return df
    if has_null:
        return df.where(lit(False))
    return anti_join(df.where(col(key).isNotNull()), excluded_df, key).select(
        *df.columns
    )


def _salted_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Join by salting ``right`` across all tasks and replicating ``left`` once per salt.

    The salt comes from the row position after a local sort, so it separates identical rows and is
    deterministic on task retry. A left row is replicated no more times than it has matches.
    """
    spark = left.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_salts = lit(min(_SALTS_PER_TASK * num_partitions, max_group_rows(spark))).cast(
        "bigint"
    )
    salted_right = right.sortWithinPartitions(*right.columns).withColumn(
        "_salt", pmod(xxhash64(monotonically_increasing_id()), num_salts)
    )
    replicated_left = left.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    join_keys = [*on, "_salt"]
    joined_df = replicated_left.repartition(num_partitions, *join_keys).join(
        salted_right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined_df.drop("_salt")


def _distinct_keys(df: DataFrame, on: Keys) -> DataFrame:
    return df.select(*key_list(on)).distinct()


def _is_partitioned_by(df: DataFrame, on: list[str]) -> bool:
    """Return whether Spark can group ``df`` by the key without a shuffle. Triggers no job."""
    plan = _distinct_keys(df, on)._jdf.queryExecution().executedPlan()
    return "Exchange" not in plan.toString()


def _force_shuffle(df: DataFrame, on: list[str]) -> DataFrame:
    """Force a shuffle on one side of a join by wrapping its keys in an identity expression.

    Adaptive execution splits a skewed join only when both sides come directly from a shuffle.
    A side that was just grouped by the join key would reuse that partitioning instead, and all
    rows of the other side's hottest key would be joined in a single task.
    """
    return df.withColumns({key: greatest(key, lit(None)) for key in on})
