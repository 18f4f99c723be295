"""Compute the retailer's remaining exposure on each current chargeback."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from recoup.functions.amounts import sum_usd_amounts
from recoup.functions.dates import month_start
from recoup.functions.labels import is_fraud_reason
from recoup.functions.text import normalize_text, yes_no
from recoup.operators.joins import flag_matches, left_join_many
from recoup.plans.disputes.notices import (
    FIRST_NOTICE_DATE,
    LOST,
    WON,
    current_chargebacks,
)
from recoup.plans.orders.facts import address_labels, payment_labels
from recoup.sources.catalog import Sources

# Order log action recording that the fraud guarantor has accepted liability for an order.
GUARANTEE_ACTION = "Riskified Approved"

EXPOSURE_TABLES = ("chargebacks", "order_headers", "order_log", "lookups")

EXPOSURE_COLUMNS = (
    "cb_received",
    "amount_dropped",
    "amount_chargedback",
    "approved",
    "cbcovered",
    "cb_at_risk",
)


def get_disputed_orders(
    sources: Sources, as_of: date, since: date = FIRST_NOTICE_DATE
) -> DataFrame:
    """Return the output of ``current_chargebacks`` joined to orders."""
    sources.require(*EXPOSURE_TABLES)
    return join_orders_with_exposure(
        current_chargebacks(sources, as_of, since), sources
    )


def join_orders_with_exposure(
    chargebacks: DataFrame, sources: Sources, guarantee_action: str = GUARANTEE_ACTION
) -> DataFrame:
    """Left join chargebacks to all orders with the same invoice and add ``EXPOSURE_COLUMNS``.

    The guarantor pays for fraud disputes on orders it approved. These are ``insured`` and have
    zero exposure regardless of ``marked_covered``. Won and lost disputes also have no exposure.
    Chargebacks with no matching order are kept and treated as not approved.
    """
    chargebacks = chargebacks.withColumnRenamed("amount", "cb_received")
    approvals = sources["order_log"].where(
        (col("feed") == "action") & (col("action_name") == guarantee_action)
    )
    sale_key = normalize_text("invoice").alias("sale")
    cases = flag_matches(
        chargebacks.select("*", sale_key),
        approvals.select(sale_key),
        "sale",
        "approved",
    )
    orders = sources["order_headers"].withColumn("sale", normalize_text("invoicenum"))

    disputed_amount = col("cb_received")
    is_won = col("status") == WON
    is_lost = col("status") == LOST
    is_approved = col("approved") & col("transactionid").isNotNull()
    is_insured = is_approved & is_fraud_reason("reasoncode")
    is_marked_covered = col("cbcovered").eqNullSafe("Yes")
    is_settled = disputed_amount.isNotNull() & (is_won | is_lost)
    return left_join_many(cases, orders, "sale").withColumns(
        {
            "amount_dropped": when(is_won, disputed_amount),
            "amount_chargedback": when(is_lost, disputed_amount),
            "approved": yes_no(is_approved),
            "insured": is_insured.eqNullSafe(True),
            "marked_covered": is_marked_covered,
            "cbcovered": yes_no(is_insured | is_marked_covered),
            "cb_at_risk": when(is_insured | is_settled, 0.0).otherwise(disputed_amount),
        }
    )


def aggregate_monthly_exposure(disputes: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_disputed_orders`` by receipt month, gateway and region.

    A chargeback with multiple orders in one group counts once. Its exposure depends only on its
    invoice, so those rows are exact duplicates.
    """
    group_keys = ["received_month", "gateway", "region"]
    month = month_start("receivedate").alias("received_month")
    labelled = disputes.select("*", month, *payment_labels(), *address_labels())
    cases = labelled.select(*group_keys, "id", *EXPOSURE_COLUMNS).distinct()
    return cases.groupBy(*group_keys).agg(
        count("*").alias("cases"),
        count_if(col("cbcovered") == "Yes").alias("covered_cases"),
        sum_usd_amounts("cb_received").alias("received"),
        sum_usd_amounts("amount_dropped").alias("dropped"),
        sum_usd_amounts("amount_chargedback").alias("chargedback"),
        sum_usd_amounts("cb_at_risk").alias("at_risk"),
    )
