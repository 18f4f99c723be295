"""Entry points for the order reports over a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from recoup.functions.dates import to_local_date
from recoup.periods import BUSINESS_ZONE
from recoup.plans.orders import acceptance, facts, outcomes, staff
from recoup.plans.orders.acceptance import CHARGEBACK_REPORT
from recoup.plans.orders.facts import FIRST_ORDER_DATE
from recoup.sources.catalog import Sources
from recoup.sources.stored import Warehouse


def acceptance_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = FIRST_ORDER_DATE,
    report: str = CHARGEBACK_REPORT,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild the table of orders by month, segment, outcome and score band, with targets."""
    totals = acceptance.acceptance_by_outcome(Sources(spark, data_dir), since, report)
    return Warehouse(spark, warehouse).rebuild("acceptance_rate", totals)


def monthly_order_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = FIRST_ORDER_DATE,
    report: str = CHARGEBACK_REPORT,
) -> DataFrame:
    """Aggregate decided orders by month, site, region, payment, gateway and score band."""
    return acceptance.aggregate_order_volume(Sources(spark, data_dir), since, report)


def acceptance_vs_target(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = FIRST_ORDER_DATE,
    report: str = CHARGEBACK_REPORT,
) -> DataFrame:
    """Compute acceptance rates by order value and flag those below target."""
    return acceptance.compare_acceptance_to_target(
        Sources(spark, data_dir), since, report
    )


def order_outcomes(
    spark: SparkSession, data_dir: str, *, since: date = FIRST_ORDER_DATE
) -> DataFrame:
    """Label decided orders as shipped, returned, refunded, recalled or sent to a new address."""
    return outcomes.label_outcomes(Sources(spark, data_dir), since)


def address_changed_orders(
    spark: SparkSession, data_dir: str, *, since: date = FIRST_ORDER_DATE
) -> DataFrame:
    """List the orders whose shipping address was edited."""
    sources = Sources(spark, data_dir)
    return facts.get_address_edited_orders_since(
        sources["order_log"], sources["shipments"], since
    )


def shipment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate parcels to one row per order, with tracking numbers sorted by shipment ID."""
    return facts.aggregate_parcels_by_order(Sources(spark, data_dir)["shipments"])


def order_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name of the staff member who verified each order."""
    sources = Sources(spark, data_dir)
    return staff.get_order_verifiers(sources["shipments"], sources.lookup("alias"))


def fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the two score feeds into one fraud score and bucket per order."""
    return facts.get_order_scores(Sources(spark, data_dir)["order_log"])


def order_payment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each order's free-text card type to a gateway and a payment method."""
    headers = Sources(spark, data_dir)["order_headers"]
    return headers.select("transactionid", *facts.payment_labels())


def order_address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order's region (US or INTL) and whether its shipping and billing streets match."""
    headers = Sources(spark, data_dir)["order_headers"]
    return headers.select("transactionid", *facts.address_labels())


def business_day_activity(
    spark: SparkSession, data_dir: str, *, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Count distinct log entries per feed and local date in ``zone`` (head office by default)."""
    order_log = Sources(spark, data_dir)["order_log"]
    return order_log.groupBy(
        to_local_date("logged_at", zone).alias("business_day"), "feed"
    ).agg(
        count_distinct("log_id").alias("entries"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )
