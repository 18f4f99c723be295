"""Detect drift in the fraud score distribution, since targets are set per score band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    lit,
    ln,
    map_from_entries,
    month,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from recoup.functions.dates import month_start
from recoup.functions.labels import SCORE_BUCKETS
from recoup.plans.orders.facts import is_score

BASELINE_MONTHS = 12

# Standard population stability index (PSI) thresholds, in descending order.
VERDICT_THRESHOLDS = {"shifted": 0.25, "drifting": 0.1}

# Added to every bucket's count to keep the logarithm finite for empty buckets.
_SMOOTHING = 0.5


def compute_monthly_drift(
    order_log: DataFrame, baseline_months: int = BASELINE_MONTHS
) -> DataFrame:
    """Compute the population stability index of each month's scores against a trailing baseline.

    Scores are counted per month and bucket in one pass, and the windows run over those counts.
    The index and verdict are null for a month with no scores in its baseline.
    """
    scores = order_log.where(is_score() & col("pfraud").between(0, 1))
    bucket = greatest(ceil(col("pfraud") * SCORE_BUCKETS), lit(1)).cast("int")
    monthly_histograms = (
        scores.where(col("logged_at").isNotNull())
        .groupBy(month_start("logged_at").alias("month"), bucket.alias("bucket"))
        .agg(count_distinct("log_id").alias("scores"))
        .groupBy("month")
        .agg(
            map_from_entries(collect_list(struct("bucket", "scores"))).alias(
                "by_bucket"
            )
        )
    )
    month_number = year("month") * 12 + month("month")
    baseline_window = (
        Window.partitionBy("bucket")
        .orderBy(month_number)
        .rangeBetween(-baseline_months, -1)
    )
    bucket_counts = (
        monthly_histograms.withColumn(
            "bucket", explode(sequence(lit(1), lit(SCORE_BUCKETS)))
        )
        .withColumn("now", coalesce(try_element_at("by_bucket", "bucket"), lit(0)))
        .withColumn("before", coalesce(F.sum("now").over(baseline_window), lit(0)))
    )
    current_share = _bucket_share("now")
    baseline_share = _bucket_share("before")
    monthly_psi = (
        bucket_counts.withColumn(
            "divergence",
            (current_share - baseline_share) * ln(current_share / baseline_share),
        )
        .groupBy("month")
        .agg(
            F.sum("now").alias("scores"),
            F.sum("before").alias("baseline_scores"),
            when(F.sum("before") > 0, F.sum("divergence")).alias("stability_index"),
        )
    )
    psi = col("stability_index")
    verdicts = [
        when(psi >= threshold, verdict)
        for verdict, threshold in VERDICT_THRESHOLDS.items()
    ]
    return monthly_psi.withColumn(
        "verdict", coalesce(*verdicts, when(psi.isNotNull(), "stable"))
    )


def _bucket_share(count_column: str) -> Column:
    smoothed = col(count_column) + _SMOOTHING
    return smoothed / F.sum(smoothed).over(Window.partitionBy("month"))
