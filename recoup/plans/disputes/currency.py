"""Convert chargeback amounts to USD. FX rates are quoted in currency units per USD."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, to_date, when

from recoup.operators.asof import asof_join
from recoup.operators.joins import enrich
from recoup.operators.picking import last_per_key, nulls_last
from recoup.sources.schemas import RATE, TIMESTAMP

HOME_CURRENCY = "USD"


def get_daily_rates(fx: DataFrame) -> DataFrame:
    """Deduplicate FX rates to one ``rate`` per ``currency`` and ``rate_date``.

    A null feed name takes precedence, followed by the feed name that sorts last.
    """
    deduplicated = last_per_key(
        fx, ["code", "updatedate"], [*nulls_last("feedname"), "rate"]
    )
    return deduplicated.select("code", "updatedate", "rate").toDF(
        "currency", "rate_date", "rate"
    )


def convert_at_daily_rate(chargebacks: DataFrame, fx: DataFrame) -> DataFrame:
    """Convert ``amount`` to USD at the rate dated exactly ``receivedate``, to match accounting.

    If no usable rate matches, the amount is unchanged and the added ``converted`` column is
    false. This includes any notice whose timestamp is not midnight.
    """
    rate_ts = col("rate_date").cast(TIMESTAMP).alias("receivedate")
    rates = (
        get_daily_rates(fx).where(col("rate") != 0).select("currency", rate_ts, "rate")
    )
    amount_usd = col("amount").cast("double") / coalesce(
        col("rate").cast("double"), lit(1.0)
    )
    return (
        enrich(chargebacks, rates, ["currency", "receivedate"])
        .withColumns({"amount": amount_usd, "converted": col("rate").isNotNull()})
        .drop("rate")
    )


def add_usd_amount_asof(chargebacks: DataFrame, fx: DataFrame) -> DataFrame:
    """Add ``amount_usd`` using the latest positive rate as of the receipt date, however stale.

    Also adds ``rate``, ``rate_date`` and ``rate_age_days``. All four are null if no rate is found.
    """
    is_usd = col("currency") == HOME_CURRENCY
    with_date = chargebacks.withColumn(
        "received_on", when(~is_usd, to_date("receivedate"))
    )
    rates = get_daily_rates(fx.where(col("rate") > 0))
    rate = when(is_usd, lit(1).cast(RATE)).otherwise(col("rate"))
    return (
        asof_join(with_date, rates, "currency", "received_on", "rate_date")
        .withColumns(
            {
                "rate": rate,
                "rate_age_days": datediff("received_on", "rate_date"),
                "amount_usd": col("amount").cast("double") / rate.cast("double"),
            }
        )
        .drop("received_on")
    )


def convert_at_asof_rate(chargebacks: DataFrame, fx: DataFrame) -> DataFrame:
    """Convert ``amount`` to USD at the as-of ``rate``, keeping the original as ``source_amount``.

    If no rate is found, ``amount`` is null and ``converted`` is false.
    """
    priced = add_usd_amount_asof(chargebacks, fx).withColumnRenamed(
        "amount", "source_amount"
    )
    converted = priced.withColumnRenamed("amount_usd", "amount")
    return converted.withColumn("converted", col("rate").isNotNull())
