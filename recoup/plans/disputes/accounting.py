"""Chargeback accounting: open balance roll-forward, loss reserves and cost reconciliation.

Amounts are converted to USD at the latest FX rate as of the notice's receipt date. Amounts with
no rate are *unpriced*: they are excluded from USD totals and reported separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    sort_array,
    to_date,
    try_divide,
    when,
)

from recoup.functions.amounts import sum_usd_amounts, sum_amounts
from recoup.functions.dates import first_of_month, month_start, placeholder_to_null
from recoup.functions.labels import is_fraud_reason
from recoup.operators.picking import last_per_key
from recoup.plans.disputes.currency import convert_at_asof_rate
from recoup.plans.disputes.notices import (
    FIRST_NOTICE_DATE,
    LOST,
    NOT_CHARGED_BACK_DATE,
    WON,
    get_current_notices,
)
from recoup.plans.orders.facts import payment_labels
from recoup.sources.catalog import Sources

# Number of resolved disputes at which a gateway's loss rate and the overall rate get equal weight.
CREDIBLE_CASES = 20

# An open dispute older than this many days is reported as aged.
AGED_DAYS = 90


def get_priced_chargebacks(sources: Sources, as_of: date) -> DataFrame:
    """Return each invoice's current notice with ``amount`` in USD (null if unpriced)."""
    return convert_at_asof_rate(
        get_current_notices(sources, as_of), sources.lookup("fx")
    )


def compute_loss_reserve(
    disputes: DataFrame, prior_weight: int = CREDIBLE_CASES
) -> DataFrame:
    """Compute the reserve (amount at risk times loss probability) per gateway and fraud flag.

    ``disputes`` is the output of ``get_priced_chargebacks`` joined to orders. A chargeback with
    multiple orders counts once, under the highest transaction ID. The loss probability is the
    share of resolved disputes that were lost, shrunk towards the all-gateway rate for the same
    fraud flag to stabilize estimates for low-volume gateways. It is null until a dispute with
    that flag is resolved.
    """
    is_fraud = is_fraud_reason("reasoncode").eqNullSafe(True).alias("fraud")
    has_no_exposure = col("insured") | col("status").isin(WON, LOST)
    labelled = disputes.select("*", is_fraud, *payment_labels()).withColumn(
        "source_amount", when(has_no_exposure, None).otherwise(col("source_amount"))
    )
    amount_columns = ["cb_at_risk", "source_amount", "currency", "converted"]
    cases = labelled.select(
        "id", "transactionid", "gateway", "fraud", "status", *amount_columns
    )
    totals = _totals(
        last_per_key(cases, "id", ["transactionid"]),
        ["gateway", "fraud"],
        cases=count("*"),
        won=count_if(col("status") == WON),
        lost=count_if(col("status") == LOST),
        at_risk=sum_usd_amounts("cb_at_risk"),
    )
    resolved_count = col("won") + col("lost")
    window = Window.partitionBy("fraud")
    prior = try_divide(F.sum("lost").over(window), F.sum(resolved_count).over(window))
    loss_prob = try_divide(
        col("lost") + prior_weight * prior, resolved_count + prior_weight
    )
    return totals.withColumn("loss_chance", loss_prob).withColumn(
        "reserve", col("at_risk") * col("loss_chance")
    )


def reconcile_costs(sources: Sources, as_of: date, first_month: date) -> DataFrame:
    """Reconcile booked chargeback costs against lost disputes by month and site.

    A lost dispute is assigned to the month of its chargeback date, falling back to its receipt
    date. ``gap`` is positive when the booked cost exceeds the lost amount.
    """
    booked_costs = sources.lookup("cost", "site").select(
        first_of_month("yr", "mo").alias("month"), "site", "cb_count", "cb_cost"
    )
    loss_date = coalesce(
        placeholder_to_null("chargebackdate", NOT_CHARGED_BACK_DATE), "receivedate"
    )
    lost_disputes = get_priced_chargebacks(sources, as_of).where(col("status") == LOST)
    lost_disputes = lost_disputes.withColumn("month", month_start(loss_date))
    entries = booked_costs.unionByName(lost_disputes, allowMissingColumns=True)
    return _totals(
        entries.where(col("month").between(first_month, as_of)),
        ["month", "site"],
        booked_cases=coalesce(F.sum("cb_count"), lit(0)),
        booked_cost=sum_amounts("cb_cost"),
        lost_cases=count("id"),
        lost_amount=sum_usd_amounts("amount"),
    ).withColumn("gap", col("booked_cost") - col("lost_amount"))


def roll_forward(sources: Sources, as_of: date) -> DataFrame:
    """Compute the open balance and its movements for each month that ended before ``as_of``.

    A case opens with its invoice's first notice. If its current notice is won or lost, it closes
    on the latest of that notice's dates. Cases are pre-aggregated into cohorts before being
    exploded to one row per month.
    """
    first_notices = (
        sources["chargebacks"]
        .where(col("receivedate") >= FIRST_NOTICE_DATE)
        .groupBy("invoice")
        .agg(to_date(F.min("receivedate")).alias("opened_on"))
    )
    outcome = when(col("status").isin(WON, LOST), col("status"))
    last_activity_month = month_start(
        greatest("receivedate", "chargebackdate", "settledate")
    )
    cases = get_priced_chargebacks(sources, as_of).join(first_notices, "invoice")
    cohorts = cases.groupBy(
        month_start("opened_on").alias("opens"),
        month_start(date_add("opened_on", AGED_DAYS + 1)).alias("ages"),
        when(outcome.isNotNull(), last_activity_month).alias("closes"),
        outcome.alias("outcome"),
    ).agg(
        F.sum(F.round(col("source_amount") / col("rate"), 2)).alias("value"),
        count("*").alias("cases"),
        count_if(isnull("amount")).alias("unpriced"),
    )
    last_month = lit((as_of.replace(day=1) - timedelta(days=1)).replace(day=1))
    months = sequence("opens", last_month, F.expr("INTERVAL 1 MONTH"))
    month = col("close_month")
    opens = col("opens")
    closes = col("closes")
    is_open = isnull(closes) | (closes > month)
    cohort_months = cohorts.where(opens <= last_month).withColumn(
        "close_month", explode(months)
    )
    return cohort_months.groupBy(month).agg(
        sum_amounts("value", (opens < month) & (is_open | (closes == month))).alias(
            "opening"
        ),
        sum_amounts("value", opens == month).alias("opened"),
        sum_amounts("value", (closes == month) & (col("outcome") == WON)).alias(
            "dropped"
        ),
        sum_amounts("value", (closes == month) & (col("outcome") == LOST)).alias(
            "chargedback"
        ),
        sum_amounts("value", is_open).alias("closing"),
        sum_amounts("value", is_open & (col("ages") <= month)).alias(
            f"over_{AGED_DAYS}"
        ),
        F.sum(when(is_open, col("cases")).otherwise(0)).alias("open_cases"),
        F.sum(when(is_open, col("unpriced")).otherwise(0)).alias("unpriced_cases"),
    )


def _totals(df: DataFrame, group_keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Compute additive ``aggs`` per key and list ``unpriced`` totals by currency ("JPY 900.00")."""
    by_currency = df.groupBy(*group_keys, "currency").agg(
        *[expr.alias(name) for name, expr in aggs.items()],
        F.sum(when(~col("converted"), col("source_amount"))).alias("unpriced"),
    )
    unpriced_label = concat(coalesce("currency", lit("?")), lit(" "), "unpriced")
    return by_currency.groupBy(*group_keys).agg(
        *[
            F.sum(name).cast(by_currency.schema[name].dataType).alias(name)
            for name in aggs
        ],
        sort_array(collect_list(unpriced_label)).alias("unpriced"),
    )
