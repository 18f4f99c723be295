"""Aggregations that Spark's built-in functions don't provide in a single step."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_count,
    col,
    collect_list,
    count,
    grouping_id,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from recoup.operators import Keys, key_list
from recoup.operators.skew import find_skewed_keys, split_by_skew


def rollup_with_total(
    df: DataFrame, keys: Keys, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute subtotals for every prefix of ``keys``; ``depth`` is the number of grouping keys.

    Spark's ``rollup`` returns no rows for empty input; this returns a grand total of zeros.
    """
    keys = key_list(keys)
    depth = (len(keys) - bit_count(grouping_id())).alias("depth")
    subtotals = df.rollup(*keys).agg(
        depth, *[m.alias(name) for name, m in measures.items()]
    )
    dtypes = dict(subtotals.dtypes)
    zeros = [lit(0).cast(dtypes[name]).alias(name) for name in ("depth", *measures)]
    padded_df = subtotals.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(*zeros), allowMissingColumns=True
    )
    return padded_df.groupBy("depth", *keys).agg(
        *[F.sum(name).cast(dtypes[name]).alias(name) for name in measures]
    )


def ordered_distinct_list(
    df: DataFrame,
    keys: Keys,
    value: str,
    order: str,
    name: str,
    *,
    separator: str = ",",
    greatest_of: Sequence[str] = (),
) -> DataFrame:
    """Concatenate the distinct non-null values per key, sorted by each value's minimum ``order``.

    The result is null when all values are null. Each column in ``greatest_of`` is aggregated to
    its maximum per key. Values of a skewed key are deduplicated, sorted and partially concatenated
    across many tasks, so the final task only has to combine the partial lists.
    """
    keys = key_list(keys)
    max_aggs = [F.max(column).alias(column) for column in greatest_of]
    min_order = F.min(order).alias(order)
    non_null_entry = when(col(value).isNotNull(), struct(order, value))
    sorted_values = sort_array(collect_list(non_null_entry))[value]

    def concat_values(values: Column) -> Column:
        return when(count(value) > 0, array_join(values, separator))

    skewed_keys = find_skewed_keys(df, keys)
    regular_df, skewed_df = (
        (df, None) if skewed_keys is None else split_by_skew(df, skewed_keys)
    )
    regular_lists = regular_df.groupBy(*keys).agg(
        concat_values(array_distinct(sorted_values)).alias(name), *max_aggs
    )
    if skewed_df is None:
        return regular_lists
    partial_lists = (
        skewed_df.groupBy(*keys, value)
        .agg(min_order, *max_aggs)
        .repartitionByRange(*keys, order)
        .withColumn("_piece", spark_partition_id())
        .groupBy(*keys, "_piece")
        .agg(concat_values(sorted_values).alias(value), min_order, *max_aggs)
    )
    return regular_lists.union(
        partial_lists.groupBy(*keys).agg(
            concat_values(sorted_values).alias(name), *max_aggs
        )
    )
