"""Cover a set of keys with a few range predicates to enable data skipping in file scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, lit

MAX_RANGES = 128

# Suffix lengths to ignore when grouping keys into ranges; the last puts all keys in one range.
_LOOSE_CHARACTERS = (2, 4, 1 << 30)


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter of at most ``MAX_RANGES`` ranges covering every non-null ``key`` in ``df``."""
    keys_df = df.select(key).dropna()
    key_str = col(key).cast("string")
    for suffix_length in _LOOSE_CHARACTERS:
        by_prefix = keys_df.groupBy(left(key_str, length(key_str) - suffix_length))
        ranges = by_prefix.agg(F.min(key), F.max(key)).take(MAX_RANGES + 1)
        if len(ranges) <= MAX_RANGES:
            break
    return _balanced_or(
        [col(key).between(low, high) for _, low, high in ranges] or [lit(False)]
    )


def _balanced_or(predicates: list[Column]) -> Column:
    """Combine predicates into a balanced OR tree, since the optimizer recurses once per level."""
    mid = len(predicates) // 2
    return (
        _balanced_or(predicates[:mid]) | _balanced_or(predicates[mid:])
        if mid
        else predicates[0]
    )
