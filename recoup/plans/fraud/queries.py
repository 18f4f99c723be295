"""Entry points for the fraud analyses and models over a directory of source tables.

Models are saved in the ``warehouse`` directory, or in a new one under the cluster's shared path.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recoup.plans.fraud import (
    drift,
    reasons,
    risk_model,
    scores,
    signals,
    streets,
    velocity,
)
from recoup.plans.fraud.outcomes import flag_fraud_orders
from recoup.runtime.scratch import materialize
from recoup.sources.catalog import Sources
from recoup.sources.models import save_model
from recoup.sources.stored import Warehouse


def score_bucket_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each score bucket's mean score with its observed fraud rate."""
    return scores.compute_bucket_calibration(
        scores.get_scored_orders(Sources(spark, data_dir))
    )


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraudulent and legitimate order volume blocked at each score threshold."""
    return scores.sweep_thresholds(scores.get_scored_orders(Sources(spark, data_dir)))


def score_isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate raw scores to observed fraud rates using isotonic regression."""
    return scores.compute_isotonic_calibration(
        scores.get_scored_orders(Sources(spark, data_dir))
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months whose fraud score distribution drifted from the preceding year."""
    return drift.compute_monthly_drift(Sources(spark, data_dir)["order_log"])


def fraud_signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud lift by address edit, street mismatch, AVS result, region and payment."""
    return signals.compute_signal_lift(Sources(spark, data_dir))


def reviewer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank order reviewers by fraud miss rate."""
    return signals.build_staff_scorecard(Sources(spark, data_dir))


def street_order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recent orders to each order's street, overall and from other billing streets."""
    sources = Sources(spark, data_dir)
    return velocity.compute_order_velocity(
        sources["order_headers"], sources["shipments"]
    )


def address_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shipping and billing streets linked by orders into connected components."""
    return streets.find_address_rings(Sources(spark, data_dir)["order_headers"])


def fraud_street_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each street to the nearest one that received a fraud order."""
    sources = Sources(spark, data_dir)
    fraud_orders = flag_fraud_orders(sources).where("fraud")
    return streets.compute_distance_to_fraud(sources["order_headers"], fraud_orders)


def street_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each order's shipping street against its billing street."""
    return streets.compare_streets(Sources(spark, data_dir)["order_headers"])


def chargeback_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_test_day: date = risk_model.FIRST_TEST_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Train a chargeback risk model on earlier orders, save it and score all shipped orders."""
    orders = materialize(
        risk_model.build_labelled_orders(Sources(spark, data_dir), first_test_day)
    )
    model = risk_model.fit_risk_model(orders.where(col("split") == "train"))
    save_model(Warehouse(spark, warehouse), risk_model.MODEL_NAME, model)
    scored = risk_model.with_probability(model, orders)
    return scored.select("transactionid", "split", "label", "probability")


def reason_family_from_text(
    spark: SparkSession,
    data_dir: str,
    *,
    first_test_day: date = reasons.FIRST_TEST_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Train a fraud text classifier on notices with known reason codes and classify all notices."""
    notices = reasons.label_notices(Sources(spark, data_dir), first_test_day)
    train_df = notices.where(col("split") == "train")
    model = reasons.ReasonModel.fit(train_df, Warehouse(spark, warehouse))
    return model.classify(notices).drop("reason")
