"""Outcome labels for decided (non-pending) orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from recoup.functions.dates import SHIPPING_PLACEHOLDER
from recoup.functions.labels import region_from_country_code
from recoup.operators.joins import enrich_table
from recoup.plans.orders.facts import FIRST_ORDER_DATE, get_address_edited_orders
from recoup.sources.catalog import Sources

# Case-insensitive prefixes of a parcel's free-text status for fraud and account takeover (ATO).
FRAUD_STATUSES = ("Fraud", "ATO Fraud")

_ORDER_COLUMNS = (
    "transactionid",
    "invoice",
    "orderdate",
    "site",
    "payment",
    "gateway",
    "cancelcategory",
    "amount",
    "pfraudrange",
)


def is_shipped() -> Column:
    """Return whether an ``order_reviews`` row resulted in a shipment."""
    return col("cancelcategory") == "Shipped"


def get_decided_orders(
    order_reviews: DataFrame, since: date = FIRST_ORDER_DATE
) -> DataFrame:
    """Return non-pending orders placed on or after ``since``, with their ``region``."""
    decided = order_reviews.where(
        (col("orderdate") >= since) & (col("cancelcategory") != "Pending")
    )
    return decided.select(
        *_ORDER_COLUMNS, region_from_country_code("country").alias("region")
    )


def label_outcomes(sources: Sources, since: date = FIRST_ORDER_DATE) -> DataFrame:
    """Label decided orders with their shipment outcomes.

    A tracked shipment with an address edit, the typical account takeover pattern, is labelled
    'Fraud Shipped'. One without an edit is labelled 'Customer Shipped'.
    """
    sources.require("order_reviews", "shipments", "order_log")
    orders = get_decided_orders(sources["order_reviews"], since)
    is_returned = col("came_back")
    is_refunded = col("paid_back")
    is_tracked = is_shipped() & col("has_tracking")
    return enrich_table(
        orders, _aggregate_parcel_facts(sources, since), "transactionid"
    ).select(
        *orders.columns,
        coalesce("fraud_kind", lit("Others")).alias("extrastatus"),
        _outcome_label("Shipped", is_shipped()),
        _outcome_label("Returned", is_returned),
        _outcome_label("Refunded", is_refunded),
        _outcome_label("Recalled", is_shipped() & (is_returned | is_refunded)),
        _outcome_label("Customer Shipped", is_tracked & ~col("moved")),
        _outcome_label("Fraud Shipped", is_tracked & col("moved")),
        col("has_tracking")
        .eqNullSafe(False)
        .cast("int")
        .alias("canceledbeforeshipment"),
    )


def _aggregate_parcel_facts(sources: Sources, since: date) -> DataFrame:
    """Aggregate parcels per order in a single pass, without building the tracking number list.

    ``has_tracking`` is false if all non-null tracking numbers are empty, and null if all are null.
    """
    status = F.max("extrastatus")
    fraud_types = [
        when(status.ilike(f"{prefix}%"), prefix) for prefix in FRAUD_STATUSES
    ]
    by_order = sources["shipments"].groupBy("transactionid")
    facts = by_order.agg(
        coalesce(*fraud_types).alias("fraud_kind"),
        bool_or(col("returndate") > SHIPPING_PLACEHOLDER).alias("came_back"),
        bool_or(col("refunddate") > SHIPPING_PLACEHOLDER).alias("paid_back"),
        bool_or(col("trackingnumber") != "").alias("has_tracking"),
        bool_or(col("orderdate") >= since).alias("recent"),
    )
    edits = get_address_edited_orders(sources["order_log"]).withColumn(
        "edited", lit(True)
    )
    address_changed = (col("edited") & col("recent")).eqNullSafe(True)
    return facts.join(edits, "transactionid", "left").withColumn(
        "moved", address_changed
    )


def _outcome_label(label: str, condition: Column) -> Column:
    """Build a column named after ``label``: the label if ``condition`` is true, else 'Not ...'."""
    return (
        when(condition, label)
        .otherwise(f"Not {label}")
        .alias(label.lower().replace(" ", ""))
    )
