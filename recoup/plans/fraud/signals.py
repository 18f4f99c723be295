"""Fraud rates by risk signal and by reviewer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trim, try_divide

from recoup.functions.amounts import safe_ratio
from recoup.functions.text import yes_no
from recoup.operators.joins import enrich, flag_matches
from recoup.operators.ordering import add_running_totals
from recoup.plans.fraud.outcomes import flag_fraud_orders
from recoup.plans.orders.facts import (
    address_labels,
    get_address_edited_orders_since,
    payment_labels,
)
from recoup.plans.orders.outcomes import is_shipped
from recoup.plans.orders.staff import get_order_verifiers
from recoup.runtime.scratch import materialize
from recoup.sources.catalog import Sources

SIGNALS = ("address_changed", "billingshippingmatch", "region", "payment", "avs")


def compute_signal_lift(sources: Sources) -> DataFrame:
    """Compute the fraud rate and lift over the overall rate per value of each of ``SIGNALS``."""
    sources.require("order_headers", "chargebacks", "shipments", "order_log")
    edits = get_address_edited_orders_since(sources["order_log"], sources["shipments"])
    avs_result = col("avsresult").alias("avs")
    labelled = flag_fraud_orders(sources).select(
        "transactionid", "fraud", avs_result, *address_labels(), *payment_labels()
    )
    # Pre-aggregate by signal combination to unpivot a few thousand rows instead of every order.
    combinations = (
        labelled.join(edits.withColumn("moved", lit(True)), "transactionid", "left")
        .withColumn("address_changed", yes_no(col("moved")))
        .groupBy(*SIGNALS)
        .agg(count("*").alias("orders"), count_if("fraud").alias("fraud_orders"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("orders", "fraud_orders")]
    unpivoted = combinations.unpivot(
        ["orders", "fraud_orders"], SIGNALS, "signal", "signal_value"
    )
    counts = materialize(unpivoted.groupBy("signal", "signal_value").agg(*sum_exprs))
    rate = safe_ratio("fraud_orders", "orders")
    overall_rate = (
        counts.where(col("signal") == SIGNALS[0]).agg(*sum_exprs).select(rate).scalar()
    )
    return counts.withColumns(
        {"fraud_rate": rate, "lift": try_divide(rate, overall_rate)}
    )


def build_staff_scorecard(sources: Sources) -> DataFrame:
    """Rank reviewers by miss rate: the share of their shipped orders disputed as fraud."""
    sources.require(
        "order_headers", "chargebacks", "shipments", "order_reviews", "lookups"
    )
    reviewers = get_order_verifiers(sources["shipments"], sources.lookup("alias"))
    reviewers = reviewers.select("transactionid", trim("verifiedby").alias("reviewer"))
    shipped = sources["order_reviews"].where(is_shipped())
    orders = flag_fraud_orders(sources).join(
        reviewers.where(col("reviewer") != ""), "transactionid"
    )
    scorecards = materialize(
        flag_matches(orders, shipped, "transactionid", "shipped")
        .groupBy("reviewer")
        .agg(
            count("*").alias("orders"),
            count_if("shipped").alias("passed"),
            count_if(col("shipped") & col("fraud")).alias("missed"),
        )
        .withColumn("miss_rate", safe_ratio("missed", "passed"))
    )
    rate_counts = (
        scorecards.where(col("miss_rate").isNotNull()).groupBy("miss_rate").count()
    )
    rank = (col("as_good") - col("count") + 1).cast("int").alias("place")
    ranks = add_running_totals(rate_counts, ["miss_rate"], {"as_good": "count"}).select(
        "miss_rate", rank
    )
    return enrich(scorecards, ranks, "miss_rate").select(*scorecards.columns, "place")
