"""Order amounts and counts by segment, with target acceptance rates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, month, when, year

from recoup.functions.amounts import sum_amounts, safe_ratio
from recoup.functions.dates import month_start
from recoup.operators.joins import enrich
from recoup.plans.orders.facts import FIRST_ORDER_DATE
from recoup.plans.orders.outcomes import get_decided_orders, is_shipped, label_outcomes
from recoup.sources.catalog import Sources
from recoup.sources.schemas import MONEY_TOTAL

# Lookup code for the target rates used by chargeback reports.
CHARGEBACK_REPORT = "CB"

# Cancellation categories that result from a fraud check.
FRAUD_CANCELLATIONS = (
    "Cancelled Fraud",
    "Cancelled Auto after Held",
    "Cancelled by Customers after Held",
)

# Site R ("r") or any other site ("f"), split into domestic and international.
SEGMENTS = ("r_dom", "r_intl", "f_dom", "f_intl")

_OUTCOME_KEYS = (
    "site",
    "payment",
    "gateway",
    "region",
    "extrastatus",
    "shipped",
    "returned",
    "refunded",
    "customershipped",
    "recalled",
    "fraudshipped",
    "canceledbeforeshipment",
)
_VOLUME_KEYS = ("site", "region", "payment", "gateway")


def segment() -> Column:
    """Map a decided order's site and region to one of ``SEGMENTS``."""
    return concat(
        when(col("site") == "R", "r").otherwise("f"),
        when(col("region") == "US", "_dom").otherwise("_intl"),
    )


def get_segment_targets(sources: Sources, report: str = CHARGEBACK_REPORT) -> DataFrame:
    """Return the maximum ``target`` per ``pfraudrange`` and ``segment``."""
    max_exprs = [F.max(f"{name}_target").alias(name) for name in SEGMENTS]
    band_targets = _load_targets(sources, report).groupBy("pfraudrange").agg(*max_exprs)
    return band_targets.unpivot("pfraudrange", SEGMENTS, "segment", "target")


def acceptance_by_outcome(
    sources: Sources, since: date = FIRST_ORDER_DATE, report: str = CHARGEBACK_REPORT
) -> DataFrame:
    """Aggregate decided orders by month, segment, outcome and score band."""
    return _aggregate_monthly_totals(
        label_outcomes(sources, since), _load_targets(sources, report), _OUTCOME_KEYS
    )


def aggregate_order_volume(
    sources: Sources, since: date = FIRST_ORDER_DATE, report: str = CHARGEBACK_REPORT
) -> DataFrame:
    """Aggregate decided orders by month, segment and score band.

    Segment columns get an ``ar`` (acceptance rate) suffix to distinguish them from the cost mart's.
    """
    orders = get_decided_orders(sources["order_reviews"], since)
    totals = _aggregate_monthly_totals(
        orders, _load_targets(sources, report), _VOLUME_KEYS
    )
    return totals.withColumnsRenamed({key: f"{key}ar" for key in _VOLUME_KEYS})


def compare_acceptance_to_target(
    sources: Sources, since: date = FIRST_ORDER_DATE, report: str = CHARGEBACK_REPORT
) -> DataFrame:
    """Compare the shipped share of order value with its target by month, segment and score band."""
    totals = (
        get_decided_orders(sources["order_reviews"], since)
        .withColumns({"order_month": month_start("orderdate"), "segment": segment()})
        .groupBy("order_month", "segment", "pfraudrange")
        .agg(
            sum_amounts("amount").alias("amount"),
            sum_amounts("amount", is_shipped()).alias("shipped_amount"),
        )
    )
    # Using whole cents preserves the target's scale in the product, so the comparison is exact.
    is_below_target = _to_cents("shipped_amount") < col("target") * _to_cents("amount")
    return totals.join(
        get_segment_targets(sources, report), ["segment", "pfraudrange"]
    ).select(
        *totals.columns,
        safe_ratio("shipped_amount", "amount").alias("acceptance"),
        "target",
        when(col("amount") > 0, is_below_target).alias("below_target"),
    )


def _load_targets(sources: Sources, report: str) -> DataFrame:
    return sources.lookup("target").where(col("code") == report).drop("code")


def _to_cents(amount_col: str) -> Column:
    return (col(amount_col) * 100).cast("decimal(30,0)")


def _aggregate_monthly_totals(
    orders: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute both acceptance tables' measures. An order counts once per target row of its band.

    Orders are aggregated before the join to targets to avoid shuffling them by score band alone.
    """

    def sum_amount_if(condition: Column) -> Column:
        return F.sum(when(condition, col("amount")).otherwise(0)).cast(MONEY_TOTAL)

    def count_orders_if(condition: Column) -> Column:
        return count(when(condition, col("invoice")))

    is_fraud_cancellation = col("cancelcategory").isin(*FRAUD_CANCELLATIONS)
    group_cols = ["orderyr", "ordermon", *keys, "pfraudrange"]
    totals = (
        orders.withColumns(
            {"orderyr": year("orderdate"), "ordermon": month("orderdate")}
        )
        .withColumn("segment", segment())
        .groupBy(*group_cols)
        .agg(
            F.sum("amount").alias("amount"),
            count("invoice").alias("orders"),
            sum_amount_if(is_shipped()).alias("shippedamount"),
            count_orders_if(is_shipped()).alias("shippedorders"),
            sum_amount_if(is_fraud_cancellation).alias("cancelfraudamount"),
            count_orders_if(is_fraud_cancellation).alias("cancelfraudorders"),
            *[
                sum_amount_if(col("segment") == name).alias(f"{name}_amt")
                for name in SEGMENTS
            ],
        )
    )
    target_cols = [f"{name}_target" for name in SEGMENTS]
    band_targets = targets.groupBy("pfraudrange").agg(
        count("*").alias("listings"), *[F.max(name).alias(name) for name in target_cols]
    )
    measures = [
        (col(name) * col("listings")).cast(dtype).alias(name)
        for name, dtype in totals.drop(*group_cols).dtypes
    ]
    return enrich(totals, band_targets, "pfraudrange", "inner").select(
        *group_cols, *measures, *target_cols
    )
