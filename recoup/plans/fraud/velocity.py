"""Order velocity per shipping street, used to detect drop addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, unix_date, when

from recoup.functions.dates import SHIPPING_PLACEHOLDER
from recoup.operators.joins import enrich
from recoup.operators.skew import find_skewed_keys, split_by_skew
from recoup.plans.fraud.streets import street_keys
from recoup.runtime.scratch import materialize

RECENT_DAYS = 30

# Window partition keys -> {output column: column whose non-null values are counted}.
_COUNTS_BY_KEY = {
    ("ship_to",): {"any_card": "ship_to", "known_card": "paid_from"},
    ("ship_to", "paid_from"): {"own_card": "paid_from"},
}


def compute_order_velocity(order_headers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count other orders to each order's street in 30 days, overall and from other billing streets.

    ``other_card_orders`` is the difference of two rolling counts, which avoids a self-join.
    """
    order_streets = order_headers.select("transactionid", *street_keys())
    skewed_keys = find_skewed_keys(order_streets, "ship_to", skip_nulls=True)
    by_order = shipments.where(col("orderdate") >= SHIPPING_PLACEHOLDER).groupBy(
        "transactionid"
    )
    orders = order_streets.where(col("ship_to").isNotNull()).join(
        by_order.agg(F.min("orderdate").alias("orderdate")), "transactionid"
    )
    if skewed_keys is None:
        with_counts = _rolling_counts_by_order(orders)
    else:
        unskewed, skewed = split_by_skew(materialize(orders), skewed_keys)
        with_counts = _rolling_counts_by_order(unskewed).unionByName(
            _rolling_counts_by_day(skewed)
        )
    other_card_orders = when(
        isnotnull("paid_from"), col("known_card") - col("own_card")
    )
    return with_counts.select(
        "transactionid",
        "orderdate",
        (col("any_card") - 1).alias("recent_orders"),
        other_card_orders.otherwise(0).alias("other_card_orders"),
    )


def _rolling_counts_by_order(orders: DataFrame) -> DataFrame:
    """Compute rolling counts directly over the order rows, using a single shuffle."""
    return orders.withColumns(
        {
            name: count(column).over(_trailing_window(keys))
            for keys, counts in _COUNTS_BY_KEY.items()
            for name, column in counts.items()
        }
    )


def _rolling_counts_by_day(orders: DataFrame) -> DataFrame:
    """Compute rolling counts from daily totals to handle hot keys such as parcel forwarders."""
    with_counts = orders
    for keys, counts in _COUNTS_BY_KEY.items():
        count_exprs = [count(column).alias(name) for name, column in counts.items()]
        daily = orders.groupBy(*keys, "orderdate").agg(*count_exprs)
        rolling = daily.withColumns(
            {name: F.sum(name).over(_trailing_window(keys)) for name in counts}
        )
        with_counts = enrich(with_counts, rolling, [*keys, "orderdate"])
    return with_counts


def _trailing_window(keys: tuple[str, ...]) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(unix_date("orderdate"))
    return window.rangeBetween(1 - RECENT_DAYS, 0)
