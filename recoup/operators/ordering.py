"""Sorting, row numbers and running totals over sequences too large for a single task.

Rows are range-partitioned into consecutive sorted *blocks*. Each block is numbered or summed
independently, then offset by the totals of preceding blocks, using one summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from recoup.operators import Keys, key_list
from recoup.operators.picking import Order
from recoup.operators.skew import find_skewed_keys, split_by_skew
from recoup.runtime.scratch import checkpoint

_BLOCK = "_block"
_INDEX = "_index"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def sort_rows(df: DataFrame, order: Order) -> DataFrame:
    """Sort like ``orderBy``, avoiding skew when many rows share a sort key.

    Spark sends all tied rows to one task. The input partition ID is used as a tiebreaker because,
    unlike a random number, it is deterministic on task retry.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.orderBy(*order, "_origin").drop("_origin")


def number_lines(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Sort globally and prepend a 1-based row number column; partitions stay in order."""
    blocks = _sort_into_blocks(df, order)
    offset = _totals_before_block(blocks, {output_col: count("*")})[output_col]
    return blocks.select((offset + col(_INDEX) + 1).alias(output_col), *df.columns)


def add_running_totals(
    df: DataFrame, order: Order, totals: Mapping[str, str]
) -> DataFrame:
    """Add a running total, including the current row, for each ``name: column`` in ``totals``.

    Also adds the grand total as ``<name>_overall``. The summed columns must not contain nulls.
    """
    blocks = _sort_into_blocks(df, order)
    sums = {name: F.sum(column) for name, column in totals.items()}
    offsets = _totals_before_block(blocks, sums)
    window = (
        Window.partitionBy(_BLOCK)
        .orderBy(_INDEX)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: offsets[name] + total.over(window) for name, total in sums.items()
    }
    return blocks.withColumns({**offsets, **running_totals}).drop(_BLOCK, _INDEX)


def sequence_within_groups(
    df: DataFrame,
    keys: Keys,
    order: Order,
    *,
    previous: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Number the rows of each key by ``order``, treating null as a regular key value.

    Adds ``position`` (1-based), ``group_size`` and, for each column in ``previous``, its lagged
    value as ``previous_<column>``. With ``distinct``, rows are deduplicated first.
    Regular keys need one shuffle and a window; only skewed keys are split into blocks.
    """
    keys = key_list(keys)
    skewed_keys = find_skewed_keys(df, keys)
    regular_df, skewed_df = (
        (df, None) if skewed_keys is None else split_by_skew(df, skewed_keys)
    )
    if distinct:
        regular_df = regular_df.repartition(*keys).distinct()
    sequenced_df = _sequence_with_window(regular_df, keys, order, previous)
    if skewed_df is None:
        return sequenced_df
    skewed_df = skewed_df.distinct() if distinct else skewed_df
    return sequenced_df.unionByName(
        _sequence_in_blocks(skewed_df, keys, order, previous)
    )


def _sequence_with_window(
    df: DataFrame, keys: list[str], order: Order, lag_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": row_number().over(window).cast("bigint"),
            "group_size": count("*").over(unbounded_window),
            **{f"previous_{name}": lag(name).over(window) for name in lag_cols},
        }
    )


def _sequence_in_blocks(
    df: DataFrame, keys: list[str], order: Order, lag_cols: Sequence[str]
) -> DataFrame:
    blocks = _sort_into_blocks(df, [*keys, *order])
    block_key = struct(*keys, _BLOCK)
    summaries = blocks.groupBy(*keys, _BLOCK).agg(
        count("*").alias("rows"), F.max(struct(_INDEX, *lag_cols)).alias("last")
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(_BLOCK)
    offsets = summaries.select(
        block_key.alias("_piece"),
        (F.sum("rows").over(ordered_window) - col("rows")).alias("_rows_before"),
        F.sum("rows").over(group_window).alias("_rows_overall"),
        lag("last").over(ordered_window).alias("_row_before"),
    )
    sequenced_blocks = _sequence_with_window(
        blocks, [*keys, _BLOCK], [_INDEX], lag_cols
    )
    is_first_in_block = col("position") == 1
    return sequenced_blocks.join(offsets, block_key == col("_piece")).select(
        *df.columns,
        (col("_rows_before") + col("position")).alias("position"),
        col("_rows_overall").alias("group_size"),
        *[
            when(is_first_in_block, col("_row_before")[name])
            .otherwise(col(f"previous_{name}"))
            .alias(f"previous_{name}")
            for name in lag_cols
        ],
    )


def _sort_into_blocks(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort the rows, adding each row's block ID and index within the block.

    The result is checkpointed because range boundaries are sampled and would shift if recomputed.
    """
    indexed_df = sort_rows(df, order).withColumns(
        {
            _BLOCK: spark_partition_id(),
            _INDEX: monotonically_increasing_id().bitwiseAND(_INDEX_MASK),
        }
    )
    return checkpoint(indexed_df)


def _totals_before_block(
    blocks: DataFrame, sums: Mapping[str, Column]
) -> dict[str, Column]:
    """Return each aggregate's total over preceding blocks and its ``<name>_overall`` grand total.

    Collects one row per block to the driver, which is at most the number of shuffle partitions.
    """
    summaries = blocks.groupBy(_BLOCK).agg(
        *[total.alias(name) for name, total in sums.items()]
    )
    by_block = {summary[_BLOCK]: summary for summary in summaries.collect()}
    block_ids = range(max(by_block, default=0) + 1)
    total_cols = {}
    for name in sums:
        data_type = summaries.schema[name].dataType
        block_totals = (
            by_block[block_id][name] if block_id in by_block else 0
            for block_id in block_ids
        )
        prefix_sums = list(accumulate(block_totals, initial=0))
        total_cols[name] = lit(prefix_sums)[col(_BLOCK)].cast(data_type)
        total_cols[f"{name}_overall"] = lit(prefix_sums[-1]).cast(data_type)
    return total_cols
