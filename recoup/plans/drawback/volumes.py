"""Shipment statistics for estimating claim volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    year,
)

from recoup.functions.dates import SHIPPING_PLACEHOLDER, days_between, quarter_start
from recoup.functions.text import normalize_code, is_blank
from recoup.operators.aggregation import rollup_with_total
from recoup.plans.drawback.parameters import MAX_DAYS_TO_EXPORT

# 2^14 HyperLogLog (HLL) registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# A product is frequent if it accounts for at least 1/N of a quarter's units.
FREQUENT_ONE_IN = 1000

WAIT_PERCENTILES = (50, 90, 99)

_MERGE_BUCKETS = 256


def serial_sketches(units: DataFrame) -> DataFrame:
    """Count dispatched ``units`` and build an HLL sketch of serials per quarter and country."""
    return units.groupBy(
        quarter_start("rdate").alias("quarter"), "shippingcountry"
    ).agg(
        count("*").alias("units"), hll_sketch_agg("serial", SKETCH_BITS).alias("sketch")
    )


def estimate_serials(sketches: DataFrame) -> DataFrame:
    """Sum units and estimate distinct serials per quarter and country, per quarter, and overall.

    ``sketches`` may span several loads; a serial that appears in more than one counts once.
    """
    return rollup_with_total(
        sketches,
        ["quarter", "shippingcountry"],
        {
            "units": F.sum("units"),
            "serials": hll_sketch_estimate(hll_union_agg("sketch")),
        },
    )


def find_frequent_products(
    shipped_units: DataFrame, one_in_n: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Find products with at least ``1 / one_in_n`` of a quarter's units, in a single pass.

    Each task keeps a fixed-size frequent-items sketch per quarter, and only sketches are
    shuffled. They are merged in two stages so that no single task merges an entire peak quarter.
    Counts are never underestimated, and are overestimated by less than half the threshold.
    """
    units = shipped_units.where(
        (col("rdate") >= SHIPPING_PLACEHOLDER) & ~is_blank("productcode")
    )
    top_k = lit(2 * one_in_n)
    max_items_tracked = lit(10 * one_in_n)
    sketch = call_function(
        "approx_top_k_accumulate", normalize_code("productcode"), max_items_tracked
    )
    partial_sketches = (
        units.withColumn("lot", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(quarter_start("rdate").alias("quarter"), "lot")
        .agg(sketch.alias("sketch"), count("*").alias("units"))
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    quarterly_top_k = partial_sketches.groupBy("quarter").agg(
        call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        F.sum("units").alias("total_units"),
    )
    top_items = inline("top").alias("productcode", "units")
    products = quarterly_top_k.select("quarter", top_items, "total_units")
    return products.where(col("units") * one_in_n >= col("total_units"))


def compute_export_wait_percentiles(
    first_exports: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Compute yearly percentiles of the days from receipt to first international shipment.

    Durations are whole days, so a histogram is as compact as a sketch and gives exact percentiles.
    """
    histogram = (
        first_exports.join(receipts, "serial")
        .groupBy(
            year("firstintlshipmentdate").alias("export_year"),
            days_between("receivedate", "firstintlshipmentdate").alias("wait"),
        )
        .count()
    )
    year_window = Window.partitionBy("export_year")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(year_window.orderBy("wait")),
            "all": F.sum("count").over(year_window),
        }
    )
    overdue_count = when(col("wait") > MAX_DAYS_TO_EXPORT, col("count")).otherwise(0)
    percentiles = [
        F.min(when(col("up_to") * 100 >= col("all") * p, col("wait"))).alias(f"p{p}")
        for p in WAIT_PERCENTILES
    ]
    return cumulative_counts.groupBy("export_year").agg(
        F.sum("count").alias("serials"),
        F.sum(overdue_count).alias(f"over_{MAX_DAYS_TO_EXPORT}"),
        *percentiles,
    )
