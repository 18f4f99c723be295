"""Sums and ratios with consistent null handling across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from recoup.sources.schemas import MONEY_TOTAL


def sum_amounts(amount_col: str, where: Column | None = None) -> Column:
    """Sum the amounts in rows matching ``where``, returning 0 if there are none."""
    amount = col(amount_col) if where is None else when(where, col(amount_col))
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def sum_usd_amounts(amount_col: str) -> Column:
    """Sum USD-converted amounts without rounding, returning 0 if there are none."""
    return coalesce(F.sum(amount_col), lit(0.0))


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator isn't positive."""
    return col(numerator).cast("double") / when(
        col(denominator) > 0, col(denominator).cast("double")
    )
