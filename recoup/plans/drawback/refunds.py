"""Refund estimates and summary totals for filed claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from recoup.functions.amounts import sum_amounts
from recoup.functions.dates import quarter_start
from recoup.functions.goods import normalize_shipped_serial, normalize_stock_serial
from recoup.operators.aggregation import rollup_with_total
from recoup.operators.joins import enrich


def estimate_refunds(
    filed_claims: DataFrame, import_lines: DataFrame, inventory_items: DataFrame
) -> DataFrame:
    """Estimate the refund (unit cost times duty rate) per export quarter and import entry.

    A claim is *priced* if both are non-null. The sum is exact and only then reduced to cents.
    """
    rates = import_lines.groupBy("entry_no", "hs_code").agg(
        F.max("adv_rate").alias("rate")
    )
    units_by_serial = inventory_items.groupBy(
        normalize_stock_serial("serialnumber").alias("serial")
    )
    claims = filed_claims.withColumn("serial", normalize_shipped_serial("serialnumber"))
    claims = enrich(claims, rates, ["entry_no", "hs_code"])
    claims = enrich(claims, units_by_serial.agg(F.max("cost").alias("cost")), "serial")
    return (
        claims.withColumn("duty", col("cost") * col("rate"))
        .groupBy(quarter_start("exportdate").alias("quarter"), "entry_no")
        .agg(
            count("*").alias("claims"),
            count("duty").alias("priced_claims"),
            sum_amounts("duty").alias("duty"),
        )
    )


def summarize_claims(filed_claims: DataFrame) -> DataFrame:
    """Roll up claims by quarter, destination and tariff code, with subtotals and a grand total."""
    return rollup_with_total(
        filed_claims.withColumn("quarter", quarter_start("exportdate")),
        ["quarter", "destination", "hs_code"],
        {
            "claims": count("*"),
            "substituted_claims": count_if(col("substituted") == 1),
            "serials": count_distinct("serialnumber"),
            "export_value": sum_amounts("exportprice"),
        },
    )
