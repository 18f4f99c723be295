"""Dispute development over time: vintage curves, chain-ladder forecasts and rolling rates.

Orders and notices are reduced to one row per invoice, then aggregated to monthly or daily counts.
All window functions run over those counts, so partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    map_from_entries,
    product,
    sequence,
    stack,
    struct,
    to_date,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from recoup.functions.amounts import safe_ratio
from recoup.functions.dates import month_start, months_between
from recoup.operators.picking import last_per_key, first_per_key, nulls_last
from recoup.periods import Period
from recoup.plans.disputes.notices import with_sale_key
from recoup.plans.orders.outcomes import is_shipped

TRAILING_DAYS = 30


def build_vintage_curve(
    order_reviews: DataFrame, chargebacks: DataFrame, period: Period
) -> DataFrame:
    """Compute the cumulative dispute rate by age in months for each order month in ``period``.

    Ages are contiguous through the period's last month; later disputes are not yet observed.
    """
    shipped = with_sale_key(
        order_reviews.where(is_shipped() & period.contains("orderdate"))
    )
    orders = shipped.groupBy("sale").agg(
        month_start(F.min("orderdate")).alias("order_month")
    )
    disputes = _get_first_dispute_dates(
        chargebacks.where(col("receivedate") < period.end)
    )
    lag_months = months_between("order_month", "dispute_day")
    age = when(lag_months < 0, 0).otherwise(lag_months).alias("age")
    counts = orders.join(disputes, "sale", "left").groupBy("order_month", age).count()

    entry = when(col("age").isNotNull(), struct("age", "count"))
    cohorts = counts.groupBy("order_month").agg(
        F.sum("count").alias("orders"),
        map_from_entries(collect_list(entry)).alias("by_age"),
    )
    ages = sequence(lit(0), months_between("order_month", lit(period.last_day)))
    cumulative_window = Window.partitionBy("order_month").orderBy("age")
    return (
        cohorts.select("order_month", explode(ages).alias("age"), "orders", "by_age")
        .withColumn("new_disputes", coalesce(try_element_at("by_age", "age"), lit(0)))
        .withColumn("disputes", F.sum("new_disputes").over(cumulative_window))
        .withColumn("rate", safe_ratio("disputes", "orders"))
        .drop("by_age")
    )


def forecast_chain_ladder(curve: DataFrame) -> DataFrame:
    """Forecast ultimate disputes per order month from the output of ``build_vintage_curve``.

    Each age-to-age development factor is estimated from the cohorts that have reached that age.
    A cohort's latest dispute count is then multiplied by the factors for all remaining ages.
    """
    prev_total = F.sum("disputes") - F.sum("new_disputes")
    growth = coalesce(try_divide(F.sum("disputes"), prev_total), lit(1.0)).alias(
        "growth"
    )
    earlier_ages = explode(sequence(lit(0), col("age") - 1))
    cumulative_factors = (
        curve.where(col("age") > 0)
        .groupBy("age")
        .agg(growth)
        .select(earlier_ages.alias("age"), "growth")
        .groupBy("age")
        .agg(product("growth").alias("factor"))
    )
    cohorts = last_per_key(curve, "order_month", ["age"]).join(
        cumulative_factors, "age", "left"
    )
    ultimate = col("disputes") * coalesce("factor", lit(1.0))
    return cohorts.withColumn("ultimate", ultimate).select(
        "order_month",
        "age",
        "orders",
        "disputes",
        "ultimate",
        safe_ratio("ultimate", "orders").alias("ultimate_rate"),
    )


def compute_rolling_dispute_rate(
    order_reviews: DataFrame, chargebacks: DataFrame
) -> DataFrame:
    """Compute each gateway's trailing 30-day dispute rate on days with orders or disputes."""
    shipped = with_sale_key(
        order_reviews.where(is_shipped() & col("orderdate").isNotNull())
    )
    orders = first_per_key(
        shipped.select("sale", "orderdate", "gateway"),
        "sale",
        nulls_last("orderdate", "gateway"),
    )
    event = stack(lit(2), "orderdate", lit(False), "dispute_day", lit(True))
    daily_counts = (
        orders.join(_get_first_dispute_dates(chargebacks), "sale", "left")
        .select("gateway", event.alias("report_date", "is_dispute"))
        .where(col("report_date").isNotNull())
        .groupBy("gateway", "report_date")
        .agg(
            count_if(~col("is_dispute")).alias("orders"),
            count_if("is_dispute").alias("disputes"),
        )
    )
    gateway_window = Window.partitionBy("gateway").orderBy(unix_date("report_date"))
    trailing_window = gateway_window.rangeBetween(1 - TRAILING_DAYS, 0)
    return daily_counts.select(
        "gateway",
        "report_date",
        F.sum("orders").over(trailing_window).alias("orders_30d"),
        F.sum("disputes").over(trailing_window).alias("disputes_30d"),
    ).withColumn("dispute_rate", safe_ratio("disputes_30d", "orders_30d"))


def _get_first_dispute_dates(chargebacks: DataFrame) -> DataFrame:
    notices_by_sale = with_sale_key(chargebacks).groupBy("sale")
    return notices_by_sale.agg(to_date(F.min("receivedate")).alias("dispute_day"))
