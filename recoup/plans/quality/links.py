"""Join cardinality checks: count the rows each join between sources would drop or duplicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from recoup.functions.goods import normalize_shipped_serial, normalize_stock_serial
from recoup.functions.text import normalize_code, normalize_text
from recoup.operators import union_all
from recoup.plans.drawback.history import HISTORY_TABLES
from recoup.sources.catalog import Sources


def check_sources(sources: Sources) -> DataFrame:
    """Return one row of match counts per join used by the drawback and calibration runs."""
    sources.require(*HISTORY_TABLES, "inventory_items", "chargebacks", "order_reviews")
    units = sources["shipped_units"]
    parcels = sources["shipments"]
    orders = sources["order_headers"]
    stock_serials = sources["inventory_items"].select(
        normalize_stock_serial("serialnumber")
    )
    disputed_invoices = sources["chargebacks"].select(normalize_text("invoice"))
    joins = {
        "unit_shipment": (units.select("shipmentid"), parcels.select("shipmentid")),
        "shipment_order": (
            parcels.select("transactionid"),
            orders.select("transactionid"),
        ),
        "unit_product": (
            units.select("productcode"),
            sources["products"].select(normalize_code("code")),
        ),
        "unit_country": (
            units.select("shippingcountry"),
            sources.lookup("country").select("code"),
        ),
        "unit_stock": (
            units.select(normalize_shipped_serial("serialnumber")),
            stock_serials,
        ),
        "chargeback_order": (
            disputed_invoices,
            orders.select(normalize_text("invoicenum")),
        ),
        "chargeback_review": (
            disputed_invoices,
            sources["order_reviews"].select(normalize_text("invoice")),
        ),
    }
    return union_all(
        check_join_cardinality(name, left, right)
        for name, (left, right) in joins.items()
    )


def check_join_cardinality(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Count ``left`` rows by their number of matches in ``right``; each holds only its join key.

    A single aggregation counts both sides per key without running the join, so a key that would
    fan out to billions of rows needs only two counters.
    """
    keys = (
        left.toDF("key")
        .withColumn("left", lit(True))
        .union(right.select("*", lit(False)))
    )
    counts = keys.groupBy("key").agg(
        count_if("left").alias("rows"), count_if(~col("left")).alias("partners")
    )

    def count_rows_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("rows"))), lit(0))

    is_string_key = counts.dtypes[0][1] == "string"
    has_key = col("key").isNotNull() & (col("key") != "" if is_string_key else True)
    match_count = col("partners")
    return counts.agg(
        lit(name).alias("link"),
        count_rows_if(lit(True)).alias("total_rows"),
        count_rows_if(~has_key).alias("no_key"),
        count_rows_if(has_key & (match_count == 0)).alias("unmatched"),
        count_rows_if(has_key & (match_count == 1)).alias("matched_once"),
        count_rows_if(has_key & (match_count > 1)).alias("matched_many"),
    )
