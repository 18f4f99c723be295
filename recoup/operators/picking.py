"""Select one row per key with an aggregate instead of a ranking window.

A window sorts all rows of a key in one task. Partial aggregation keeps one candidate per key in
each input partition before the shuffle, so a skewed key costs no more than any other.

An *order* is a list of columns compared left to right, each ascending with nulls first. Negate
a numeric column to sort it descending, and use ``nulls_last`` to sort nulls last.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, max_by, min_by, struct

from recoup.functions import ColumnOrName
from recoup.operators import Keys, key_list

Order = Sequence[ColumnOrName]


def nulls_last(*columns: str) -> list[ColumnOrName]:
    """Return an order that sorts each of ``columns`` ascending with nulls last."""
    return [term for name in columns for term in (isnull(name), name)]


def first_per_key(df: DataFrame, keys: Keys, order: Order) -> DataFrame:
    """Return the first row per key by ``order``, which must break all ties between distinct rows."""
    return _pick_per_key(min_by, df, key_list(keys), order)


def last_per_key(df: DataFrame, keys: Keys, order: Order) -> DataFrame:
    """Return the last row per key by ``order``, which must break all ties between distinct rows."""
    return _pick_per_key(max_by, df, key_list(keys), order)


def _pick_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: list[str],
    order: Order,
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    selected_df = df.groupBy(*keys).agg(
        agg_func(values, struct(*order)).alias("picked")
    )
    return selected_df.select(*keys, "picked.*")
