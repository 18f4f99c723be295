"""Tune target acceptance rates to balance lost sales against chargeback losses.

Within a segment and score band, fraud checks reject the riskiest orders first. Losses
therefore grow faster than the accepted share ``a`` of order value, modelled as

    loss(a) = observed loss * (a / observed acceptance) ** steepness

The curve is fitted through two points: the observed result, and a scenario in which all orders
cancelled for suspected fraud are accepted and an assumed share of their value is lost. Profit,
``margin * a - loss(a)``, is maximized where the marginal loss equals the margin.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    ln,
    try_divide,
    when,
)

from recoup.functions.amounts import sum_amounts, safe_ratio
from recoup.operators.picking import last_per_key
from recoup.plans.disputes.currency import add_usd_amount_asof
from recoup.plans.disputes.notices import WON, with_sale_key, notice_sort_order
from recoup.plans.orders.acceptance import (
    FRAUD_CANCELLATIONS,
    segment,
    get_segment_targets,
)
from recoup.plans.orders.outcomes import get_decided_orders, is_shipped
from recoup.sources.catalog import Sources
from recoup.sources.schemas import RATE


@dataclass(frozen=True)
class Economics:
    """Business assumptions for target tuning that cannot be derived from the source data."""

    # Profit per shipped dollar, before chargebacks.
    margin: float = 0.30
    # Processing fee per dispute in USD, regardless of outcome.
    dispute_fee: float = 20.0
    # Share of order value cancelled for suspected fraud that would have been lost if shipped.
    suspect_loss_share: float = 0.5
    # Shipped value in USD at which a segment's loss rate and its band's rate get equal weight.
    credibility: float = 20_000.0
    # Minimum order age; more recent orders are excluded because disputes arrive with a lag.
    maturity_days: int = 120
    # Maximum change to a target per revision.
    max_step: float = 0.05


# Lower bound that keeps the loss curve strictly convex, so profit has a unique maximum.
_MIN_STEEPNESS = 1.01


def tune_targets(
    sources: Sources, as_of: date, economics: Economics = Economics()
) -> DataFrame:
    """Compute observed metrics and propose a ``new_target`` per cell (segment and score band).

    ``best_acceptance`` maximizes modelled profit. ``new_target`` moves the current target towards
    it by at most ``max_step``, and ``expected_gain`` is the resulting change in modelled profit on
    the observed order value. A cell with a null target uses its observed acceptance as the
    baseline, and a cell with no shipped value keeps its baseline.
    """
    cells = _compute_cell_metrics(sources, as_of, economics)
    acceptance = col("acceptance")
    ceiling = col("ceiling")
    loss = col("loss_rate") * acceptance
    loss_at_ceiling = loss + economics.suspect_loss_share * (ceiling - acceptance)
    steepness = try_divide(
        ln(try_divide(loss_at_ceiling, loss)), ln(try_divide(ceiling, acceptance))
    )
    cells = cells.withColumn("steepness", greatest(steepness, lit(_MIN_STEEPNESS)))

    def estimate_profit(accepted_share: Column) -> Column:
        accepted_share = least(accepted_share, ceiling)
        expected_loss = loss * F.pow(
            try_divide(accepted_share, acceptance), "steepness"
        )
        return col("amount") * (economics.margin * accepted_share - expected_loss)

    break_even = try_divide(lit(economics.margin), col("steepness") * col("loss_rate"))
    optimum = acceptance * F.pow(break_even, 1 / (col("steepness") - 1))
    cells = cells.withColumn(
        "best_acceptance", when(acceptance > 0, least(optimum, ceiling))
    )

    baseline = coalesce(col("current_target").cast("double"), acceptance)
    target = coalesce("best_acceptance", baseline)
    clamped = least(
        greatest(target, baseline - economics.max_step), baseline + economics.max_step
    )
    gain = estimate_profit(col("new_target").cast("double")) - estimate_profit(baseline)
    return cells.withColumn("new_target", clamped.cast(RATE)).select(
        "segment",
        "pfraudrange",
        "orders",
        "amount",
        "acceptance",
        "ceiling",
        "loss_rate",
        "steepness",
        "best_acceptance",
        "current_target",
        "new_target",
        coalesce(gain, lit(0.0)).alias("expected_gain"),
    )


def _compute_cell_metrics(
    sources: Sources, as_of: date, economics: Economics
) -> DataFrame:
    """Compute acceptance, its ceiling and the smoothed loss rate per target cell with orders."""
    is_mature = col("orderdate") < as_of - timedelta(days=economics.maturity_days)
    reviews = get_decided_orders(sources["order_reviews"]).where(
        is_mature & (col("amount") > 0)
    )
    reviews = with_sale_key(reviews).select(
        "sale",
        is_shipped().alias("shipped"),
        col("cancelcategory").isin(*FRAUD_CANCELLATIONS).alias("suspected"),
        "amount",
        "pfraudrange",
        segment().alias("segment"),
    )
    orders = last_per_key(reviews, "sale", reviews.columns[1:])
    totals = (
        orders.join(_compute_losses(sources, as_of, economics), "sale", "left")
        .groupBy("segment", "pfraudrange")
        .agg(
            count("*").alias("orders"),
            sum_amounts("amount").alias("amount"),
            sum_amounts("amount", col("shipped")).alias("shipped"),
            sum_amounts("amount", col("shipped") | col("suspected")).alias("shippable"),
            sum_amounts("loss", col("shipped")).cast("double").alias("loss"),
        )
    )
    band_window = Window.partitionBy("pfraudrange")
    band_rate = try_divide(
        F.sum("loss").over(band_window), F.sum("shipped").over(band_window)
    )
    weight = economics.credibility
    targets = get_segment_targets(sources).withColumnRenamed("target", "current_target")
    return totals.join(targets, ["segment", "pfraudrange"]).withColumns(
        {
            "acceptance": safe_ratio("shipped", "amount"),
            "ceiling": safe_ratio("shippable", "amount"),
            "loss_rate": (col("loss") + weight * band_rate) / (col("shipped") + weight),
        }
    )


def _compute_losses(sources: Sources, as_of: date, economics: Economics) -> DataFrame:
    """Compute the loss per disputed sale: the fee, plus the USD amount unless won or covered."""
    notices = with_sale_key(sources["chargebacks"].where(col("receivedate") <= as_of))
    notices = notices.select(
        "sale", "id", "status", "amount", "currency", "receivedate", "cbcovered"
    )
    latest = last_per_key(notices, "sale", notice_sort_order())
    cases = add_usd_amount_asof(latest, sources.lookup("fx"))
    is_won_or_covered = (col("status") == WON) | (col("cbcovered") == "Yes")
    amount_usd = greatest(
        coalesce("amount_usd", col("amount").cast("double")), lit(0.0)
    )
    loss = economics.dispute_fee + when(is_won_or_covered, 0.0).otherwise(amount_usd)
    return cases.select("sale", loss.alias("loss"))
