"""Identify chargebacks that are recoverable from the guarantor or the customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from recoup.functions.dates import SHIPPING_PLACEHOLDER, days_between
from recoup.operators.joins import enrich
from recoup.plans.disputes.notices import LOST, WON

_NOTICE_COLUMNS = ("id", "invoice", "casenum", "status", "reasoncode", "receivedate")


def find_unclaimed_guarantees(disputes: DataFrame) -> DataFrame:
    """Return insured chargebacks that are neither won nor marked as covered.

    Reports count these as covered, but only marked chargebacks have been filed with the guarantor.
    """
    unclaimed = disputes.where(col("insured") & ~col("marked_covered") & _is_not_won())
    return unclaimed.select(*_case_columns()).distinct()


def find_refunded_disputes(disputes: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return open or lost disputes on refunded orders, with each order's earliest refund date.

    Lost disputes are labelled 'paid_twice'. Open ones are 'contestable', with the refund as
    evidence. ``days_after_refund`` is negative if the refund was issued after the notice arrived.
    """
    refunds = (
        shipments.where(col("refunddate") > SHIPPING_PLACEHOLDER)
        .groupBy("transactionid")
        .agg(F.min("refunddate").alias("refunddate"))
    )
    return enrich(
        disputes.where(_is_not_won()), refunds, "transactionid", "inner"
    ).select(
        *_case_columns(),
        "transactionid",
        "refunddate",
        days_between("refunddate", "receivedate").alias("days_after_refund"),
        when(col("status") == LOST, "paid_twice")
        .otherwise("contestable")
        .alias("finding"),
    )


def _case_columns() -> list[Column | str]:
    """Return the notice columns, original currency and amount, and USD amount (null if unpriced)."""
    return [
        *_NOTICE_COLUMNS,
        "currency",
        "source_amount",
        col("cb_received").alias("amount_usd"),
    ]


def _is_not_won() -> Column:
    return ~col("status").eqNullSafe(WON)
