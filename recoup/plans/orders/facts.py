"""Order-level facts aggregated from parcels and order log entries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, when

from recoup.functions.labels import (
    payment_gateway,
    payment_method,
    score_bucket,
    streets_match,
    region_from_country_name,
)
from recoup.operators.aggregation import ordered_distinct_list

# Default start date for the order reports.
FIRST_ORDER_DATE = date(2019, 1, 1)

# The logged fields that make up a shipping address.
ADDRESS_FIELDS = (
    "shipping.street",
    "shipping.name",
    "shipping.street2",
    "shipping.city",
    "shipping.state",
    "shipping.zipCode",
)

SCORE_FEEDS = ("score_old", "score_new")


def is_address_edit() -> Column:
    """Return whether an ``order_log`` row records a shipping address edit."""
    return (col("feed") == "field") & col("fieldname").isin(*ADDRESS_FIELDS)


def is_score() -> Column:
    """Return whether an ``order_log`` row comes from either fraud score feed."""
    return col("feed").isin(*SCORE_FEEDS)


def get_address_edited_orders(order_log: DataFrame) -> DataFrame:
    """Return the distinct ``transactionid`` values whose shipping address was edited."""
    edits = order_log.where(is_address_edit())
    return edits.select(col("objectid").alias("transactionid")).distinct()


def get_address_edited_orders_since(
    order_log: DataFrame, shipments: DataFrame, since: date = FIRST_ORDER_DATE
) -> DataFrame:
    """Return orders with an address edit and a parcel ordered on or after ``since``."""
    recent_orders = (
        shipments.where(col("orderdate") >= since).select("transactionid").distinct()
    )
    return get_address_edited_orders(order_log).join(recent_orders, "transactionid")


def aggregate_parcels_by_order(shipments: DataFrame) -> DataFrame:
    """Return each order's tracking numbers sorted by shipment ID, and its max status and dates."""
    rollup = ordered_distinct_list(
        shipments.where(col("transactionid").isNotNull()),
        "transactionid",
        value="trackingnumber",
        order="shipmentid",
        name="trackingnumber_list",
        greatest_of=["extrastatus", "returndate", "refunddate"],
    )
    return rollup.select(
        "transactionid",
        "extrastatus",
        "trackingnumber_list",
        "returndate",
        "refunddate",
    )


def get_order_scores(order_log: DataFrame) -> DataFrame:
    """Return each order's maximum fraud score across both feeds, and that score's bucket."""
    scores = order_log.where(is_score() & col("objectid").isNotNull())
    max_score = F.max(when(~isnan("pfraud"), col("pfraud")))
    orders = scores.groupBy(col("objectid").alias("transactionid")).agg(
        max_score.alias("pfraud")
    )
    return orders.withColumn("pfraud_ceiling", score_bucket("pfraud"))


def payment_labels() -> list[Column]:
    """Derive ``gateway`` and ``payment`` from an order header, defaulting to 'Others'."""
    return [
        payment_gateway("cctype", "paymentgatewaytype").alias("gateway"),
        payment_method("cctype", "paymenttokenservice").alias("payment"),
    ]


def address_labels() -> list[Column]:
    """Derive ``region`` and ``billingshippingmatch``; 'INTL' and 'No' if the header is missing."""
    return [
        region_from_country_name("shippingcountry").alias("region"),
        streets_match("shippingstreet", "ccstreet").alias("billingshippingmatch"),
    ]
