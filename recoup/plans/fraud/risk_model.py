"""Logistic regression model of chargeback probability for shipped orders."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnull,
    least,
    lit,
    ln,
    log2,
    rint,
    when,
)

from recoup.functions.labels import streets_match, region_from_country_name
from recoup.plans.fraud.outcomes import flag_disputed
from recoup.plans.orders.facts import get_address_edited_orders, get_order_scores
from recoup.plans.orders.outcomes import is_shipped
from recoup.runtime.scratch import materialize
from recoup.sources.catalog import Sources

MODEL_NAME = "chargeback_risk_model"

# Orders placed on or after this date are held out as the test set.
FIRST_TEST_DAY = date(2023, 10, 1)

# Address verification (AVS) codes other than a full match: postcode only, no match, unavailable.
_SUSPICIOUS_CHECK_CODES = ("Z", "N", "U")

# Scores are clipped this far from 0 and 1 to keep their log-odds finite.
_SCORE_MARGIN = 0.001


def with_order_features(order_headers: DataFrame, order_log: DataFrame) -> DataFrame:
    """Add the model's features, all known at shipping time, to the order headers."""
    edits = get_address_edited_orders(order_log).withColumn("edited", lit(True))
    orders = order_headers.join(get_order_scores(order_log), "transactionid", "left")
    return orders.join(edits, "transactionid", "left").withColumns(_feature_columns())


def build_labelled_orders(
    sources: Sources, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return shipped orders with features, ``split`` and ``label`` (1 for any kind of dispute)."""
    sources.require("order_headers", "chargebacks", "order_reviews", "order_log")
    reviews = sources["order_reviews"].where(
        is_shipped() & col("orderdate").isNotNull()
    )
    split = when(F.min("orderdate") < first_test_day, "train").otherwise("test")
    shipped = reviews.groupBy("transactionid").agg(split.alias("split"))
    headers = flag_disputed(
        sources["order_headers"], sources["chargebacks"], "disputed"
    )
    return with_order_features(
        headers.join(shipped, "transactionid"), sources["order_log"]
    ).select(
        "transactionid",
        "split",
        col("disputed").cast("int").alias("label"),
        *_feature_columns(),
    )


def fit_risk_model(train_df: DataFrame) -> PipelineModel:
    """Fit the model on orders with features and a ``label``.

    The features have low cardinality, so orders are pre-aggregated into weighted combinations in
    a single pass. The optimiser then iterates over a table that doesn't grow with order volume.
    """
    feature_names = list(_feature_columns())
    counts = train_df.groupBy(*feature_names, "label").agg(
        count("*").cast("double").alias("orders")
    )
    # A pseudocount of 0.5 per label keeps the fit finite on single-class or empty input.
    prior = train_df.sparkSession.range(0, 2, 1, 1).select(
        *[lit(0.0)] * len(feature_names), col("id").cast("int"), lit(0.5)
    )
    stages = [
        VectorAssembler(inputCols=feature_names, outputCol="features"),
        LogisticRegression(
            weightCol="orders", regParam=0.002, probabilityCol="chances"
        ),
    ]
    return Pipeline(stages=stages).fit(materialize(counts.union(prior)))


def with_probability(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add the ``probability`` of a chargeback to orders that have the model's features.

    The coefficients are applied as a column expression to avoid assembling a vector per order.
    """
    assembler, regression = model.stages
    weights = zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    log_odds = sum(
        (col(name) * weight for name, weight in weights), lit(regression.intercept)
    )
    return orders.withColumn("probability", 1 / (1 + exp(-log_odds)))


def _feature_columns() -> dict[str, Column]:
    """Return non-null feature expressions by name. Score and amount are coarsely binned."""
    score = least(greatest("pfraud", lit(_SCORE_MARGIN)), lit(1 - _SCORE_MARGIN))
    log_odds = when(col("pfraud").isNotNull(), rint(10 * ln(score / (1 - score))) / 10)
    features = {
        "score_log_odds": log_odds,
        "score": 1 / (1 + exp(-log_odds)),
        "unscored": isnull("pfraud"),
        "amount_doublings": rint(log2(greatest("amount", lit(1)))),
        "address_edited": col("edited"),
        "streets_differ": streets_match("shippingstreet", "ccstreet") == "No",
        "abroad": region_from_country_name("shippingcountry") == "INTL",
        **{
            f"check_{code}": col("avsresult") == code
            for code in _SUSPICIOUS_CHECK_CODES
        },
    }
    return {
        name: coalesce(expr.cast("double"), lit(0.0)) for name, expr in features.items()
    }
