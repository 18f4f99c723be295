"""Evaluate and calibrate fraud scores against observed outcomes."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, desc

from recoup.functions.amounts import sum_amounts, safe_ratio
from recoup.operators.ordering import number_lines, add_running_totals
from recoup.plans.fraud.outcomes import flag_fraud_orders
from recoup.plans.orders.facts import get_order_scores
from recoup.sources.catalog import Sources
from recoup.sources.schemas import MONEY_TOTAL


def get_scored_orders(sources: Sources) -> DataFrame:
    """Return one row per order with its ``fraud`` flag and, if scored, its score and bucket."""
    scores = get_order_scores(sources["order_log"])
    return flag_fraud_orders(sources).join(scores, "transactionid", "left")


def compute_bucket_calibration(orders: DataFrame) -> DataFrame:
    """Compute mean score and observed fraud rate per bucket from ``get_scored_orders`` output."""
    return orders.groupBy("pfraud_ceiling").agg(
        count("*").alias("orders"),
        count_if("fraud").alias("fraud_orders"),
        (count_if("fraud") / count("*")).alias("fraud_rate"),
        avg("pfraud").alias("mean_score"),
        sum_amounts("amount", col("fraud")).alias("fraud_amount"),
    )


def sweep_thresholds(orders: DataFrame) -> DataFrame:
    """Compute the fraudulent and legitimate volume blocked at or above each distinct score."""
    blocked = add_running_totals(
        _aggregate_by_score(orders),
        [desc("pfraud")],
        {
            "blocked": "orders",
            "blocked_fraud": "fraud_orders",
            "fraud_amount": "fraud_value",
            "good_amount": "good_value",
        },
    )
    return blocked.select(
        col("pfraud").alias("threshold"),
        "blocked",
        "blocked_fraud",
        col("fraud_amount").cast(MONEY_TOTAL),
        col("good_amount").cast(MONEY_TOTAL),
        safe_ratio("blocked_fraud", "blocked").alias("hit_rate"),
        safe_ratio("blocked_fraud", "blocked_fraud_overall").alias("recall"),
    )


def compute_isotonic_calibration(orders: DataFrame) -> DataFrame:
    """Compute ``calibrated``, the non-decreasing least-squares fraud rate estimate, per score.

    Orders are aggregated to one weighted point per score. Rank is the feature because only ordering
    matters and ranks are always finite. Spark ML pools each range partition in its own task and
    merges only the pooled steps; binary labels on n orders yield at most about n^(2/3) of them.
    """
    scores = _aggregate_by_score(orders).select("pfraud", "orders", "fraud_orders")
    points = number_lines(scores, ["pfraud"], "rank").withColumns(
        {
            "rank": col("rank").cast("double"),
            "fraud_rate": safe_ratio("fraud_orders", "orders"),
        }
    )
    model = IsotonicRegression(
        featuresCol="rank",
        labelCol="fraud_rate",
        weightCol="orders",
        predictionCol="calibrated",
    ).fit(points)
    return model.transform(points).select(*scores.columns, "calibrated")


def _aggregate_by_score(orders: DataFrame) -> DataFrame:
    by_score = orders.where(col("pfraud").isNotNull()).groupBy("pfraud")
    return by_score.agg(
        count("*").alias("orders"),
        count_if("fraud").alias("fraud_orders"),
        sum_amounts("amount", col("fraud")).alias("fraud_value"),
        sum_amounts("amount", ~col("fraud")).alias("good_value"),
    )
