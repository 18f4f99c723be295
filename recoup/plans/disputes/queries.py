"""Chargeback jobs and reports that run against a directory of source tables.

The default as-of date is 1 May 2024. Jobs that persist tables write to the ``warehouse``
directory, which defaults to a new directory in the cluster's shared storage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recoup.operators import union_all
from recoup.operators.joins import not_in
from recoup.operators.ordering import sort_rows
from recoup.periods import Period
from recoup.plans.disputes import (
    accounting,
    calibration,
    currency,
    details,
    development,
    exposure,
    notices,
    recoveries,
    targets,
)
from recoup.sources.catalog import Sources
from recoup.sources.stored import Warehouse

AS_OF = date(2024, 5, 1)

# Notice dates on or after this cutoff are data entry errors.
FAR_FUTURE = date(2030, 1, 1)


def calibration_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild the acceptance, monthly cost and detail tables, and return a summary of each."""
    return calibration.run_calibration(
        Sources(spark, data_dir), Warehouse(spark, warehouse), as_of
    )


def monthly_chargeback_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    first_month: date = calibration.FIRST_COST_MONTH,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild the table of booked chargeback costs joined to order volume by month and segment."""
    coverage = calibration.Coverage(first_cost_month=first_month)
    df = calibration.cost_beside_volume(Sources(spark, data_dir), as_of, coverage)
    return Warehouse(spark, warehouse).rebuild("monthly_chargeback_rate", df)


def chargeback_details(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild the chargeback detail table (order, score, staff, exposure); return it in ID order."""
    df = details.describe_chargebacks(Sources(spark, data_dir), as_of)
    return sort_rows(
        Warehouse(spark, warehouse).rebuild("chargeback_details", df), ["id"]
    )


def latest_chargebacks(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each invoice's latest notice, converted to USD at the receipt date's rate."""
    return notices.current_chargebacks(Sources(spark, data_dir), as_of)


def chargeback_exposure(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the coverage status and amount at risk for each current chargeback."""
    disputes = exposure.get_disputed_orders(Sources(spark, data_dir), as_of)
    return disputes.select("id", "transactionid", *exposure.EXPOSURE_COLUMNS)


def exposure_by_gateway_month(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Sum the amounts received, dropped, lost and at risk by month, gateway and region."""
    return exposure.aggregate_monthly_exposure(
        exposure.get_disputed_orders(Sources(spark, data_dir), as_of)
    )


def guarantee_recoveries(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """List chargebacks that are recoverable from the fraud guarantor but not marked as covered."""
    return recoveries.find_unclaimed_guarantees(
        _get_priced_disputes(Sources(spark, data_dir), as_of)
    )


def refunded_chargebacks(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find disputed orders that were also refunded (actual or potential double refunds)."""
    sources = Sources(spark, data_dir)
    return recoveries.find_refunded_disputes(
        _get_priced_disputes(sources, as_of), sources["shipments"]
    )


def dispute_reserve(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the expected loss on open disputes per gateway and fraud flag."""
    return accounting.compute_loss_reserve(
        _get_priced_disputes(Sources(spark, data_dir), as_of)
    )


def dispute_rollforward(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the monthly open balance roll-forward from new, dropped and lost disputes."""
    return accounting.roll_forward(Sources(spark, data_dir), as_of)


def booked_cost_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    first_month: date = calibration.FIRST_COST_MONTH,
) -> DataFrame:
    """Reconcile booked chargeback costs against lost disputes by month and site."""
    return accounting.reconcile_costs(Sources(spark, data_dir), as_of, first_month)


def chargeback_fx_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each notice's amount to USD at the latest FX rate as of its receipt date."""
    sources = Sources(spark, data_dir)
    priced = currency.add_usd_amount_asof(sources["chargebacks"], sources.lookup("fx"))
    return priced.select(
        "id", "currency", "amount", "rate_date", "rate", "rate_age_days", "amount_usd"
    )


def chargeback_vintage_curve(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each order month's cumulative dispute rate by age in months."""
    sources = Sources(spark, data_dir)
    period = Period(notices.FIRST_NOTICE_DATE, as_of)
    return development.build_vintage_curve(
        sources["order_reviews"], sources["chargebacks"], period
    )


def chargeback_ultimate_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forecast the ultimate dispute count for each order month."""
    return development.forecast_chain_ladder(
        chargeback_vintage_curve(spark, data_dir, as_of=as_of)
    )


def gateway_rolling_dispute_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway's ratio of disputes to shipped orders over the trailing 30 days."""
    sources = Sources(spark, data_dir)
    return development.compute_rolling_dispute_rate(
        sources["order_reviews"], sources["chargebacks"]
    )


def acceptance_target_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    economics: targets.Economics = targets.Economics(),
) -> DataFrame:
    """Propose acceptance targets that balance lost sales against chargeback losses."""
    return targets.tune_targets(Sources(spark, data_dir), as_of, economics)


def null_aware_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the null-aware anti joins of orders against each of three disputed invoice lists.

    The lists are ``all`` (every notice), ``filled`` (non-null invoice) and ``future`` (dated on or
    after ``FAR_FUTURE``). As with SQL ``NOT IN``, a null invoice could match any order, so a list
    containing one yields no rows.
    """
    sources = Sources(spark, data_dir)
    orders = sources["order_headers"].select("transactionid", "invoicenum")
    chargebacks = sources["chargebacks"]
    exclusion_lists = {
        "all": chargebacks,
        "filled": chargebacks.where(col("invoice").isNotNull()),
        "future": chargebacks.where(col("receivedate") >= FAR_FUTURE),
    }
    return union_all(
        not_in(orders, "invoicenum", exclusions.select("invoice")).select(
            lit(name).alias("list_name"), "*"
        )
        for name, exclusions in exclusion_lists.items()
    )


def _get_priced_disputes(sources: Sources, as_of: date) -> DataFrame:
    sources.require(*exposure.EXPOSURE_TABLES)
    return exposure.join_orders_with_exposure(
        accounting.get_priced_chargebacks(sources, as_of), sources
    )
