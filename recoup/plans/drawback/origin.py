"""Trace each serial number to its purchase order, factory order and style."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, explode_outer, lit

from recoup.functions.goods import (
    is_mexican_order,
    purchase_style,
    normalize_stock_serial,
    normalize_style_code,
)
from recoup.functions.text import normalize_code
from recoup.operators.joins import semi_join, left_join_many
from recoup.plans.drawback.parameters import FIRST_RECEIPT

ORIGIN_COLUMNS = ("ponum", "fponum", "masterfponum", "receivedate", "stylecode")

_ORDER_KEY = ("order_key", "product_key", "for_mexico")


def get_received_units(
    inventory_items: DataFrame, since: date = FIRST_RECEIPT
) -> DataFrame:
    """Return single-unit receipts on or after ``since``, with a normalized ``serial``."""
    receipts = inventory_items.where(
        (col("receivedate") >= since) & (col("qtyreceived") == 1)
    )
    return receipts.select(
        normalize_stock_serial("serialnumber").alias("serial"),
        col("cost").alias("unit_cost"),
        "ponum",
        "product",
        "receivedate",
        col("ismexicoserial").eqNullSafe(1).alias("for_mexico"),
    )


def get_latest_receipts(inventory_items: DataFrame) -> DataFrame:
    """Return the latest ``receivedate`` for each received ``serial``."""
    units = get_received_units(inventory_items)
    return units.groupBy("serial").agg(F.max("receivedate").alias("receivedate"))


def with_factory_orders(units: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Left join ``units`` to each matching ``fponum``, ``masterfponum`` and ``stylecode``.

    Duplicate unit rows count once.
    """
    factory_orders = _explode_factory_orders(po_lines)
    return left_join_many(
        _with_order_key(units), factory_orders, _ORDER_KEY, keep_copies=False
    )


def get_serial_origins(inventory_items: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Return the distinct origins of each received serial."""
    origins = with_factory_orders(get_received_units(inventory_items), po_lines)
    return origins.select(
        col("serial").alias("serialnumber"),
        col("unit_cost").alias("cost"),
        *ORIGIN_COLUMNS,
    ).distinct()


def get_stocked_styles(inventory_items: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Return the distinct ``stylecode`` values received, semi-joining to avoid per-serial rows."""
    units = _with_order_key(get_received_units(inventory_items))
    return (
        semi_join(_explode_factory_orders(po_lines), units, _ORDER_KEY)
        .select("stylecode")
        .distinct()
    )


def _with_order_key(units: DataFrame) -> DataFrame:
    return units.withColumns(
        {"order_key": normalize_code("ponum"), "product_key": normalize_code("product")}
    )


def _explode_factory_orders(po_lines: DataFrame) -> DataFrame:
    """Explode each PO line by market (US, Mexico) and by that market's received factory orders.

    Exploding once per line allows a plain equi-join with the much larger units table. The
    factory order's style takes precedence over the PO line's.
    """
    lines_by_market = po_lines.withColumn("for_mexico", explode(lit([False, True])))
    received_orders = F.filter(
        "factory_pos",
        lambda order: (order["fpostatus"] == "Received")
        & (is_mexican_order(order["masterfponum"]) == col("for_mexico")),
    )
    line_style = purchase_style("stylecode", "stylenum", "color")
    return lines_by_market.withColumn("factory", explode_outer(received_orders)).select(
        normalize_code("ponum").alias("order_key"),
        normalize_code("productcode").alias("product_key"),
        "for_mexico",
        "factory.fponum",
        "factory.masterfponum",
        coalesce(normalize_style_code("factory.stylecode"), line_style).alias(
            "stylecode"
        ),
    )
