"""Address-based fraud signals: rings, graph distance to fraud and street mismatches.

In the address graph, each order is an edge between its shipping street and its billing street.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    lower,
    stack,
    trim,
    when,
)

from recoup.functions.streets import parse_address, tokenize_address, differ_by_one_typo
from recoup.functions.text import empty_to_null
from recoup.operators.graph import connected_components, nearest_sources
from recoup.operators.joins import enrich
from recoup.runtime.scratch import materialize

# The ``compare_streets`` verdicts that count as an address match.
SAME_ADDRESS_VERDICTS = ("identical", "same_words", "typing_slip")


def street_keys() -> tuple[Column, Column]:
    """Return the ``ship_to`` and ``paid_from`` streets: trimmed, lowercased and null if blank."""
    return (
        lower(empty_to_null(trim("shippingstreet"))).alias("ship_to"),
        lower(empty_to_null(trim("ccstreet"))).alias("paid_from"),
    )


def find_address_rings(order_headers: DataFrame) -> DataFrame:
    """Return each street's ring ID (its component's minimum street) and street and order counts."""
    edges = order_headers.select(*street_keys())
    # Attribute each order to only one of its streets to avoid double counting within a ring.
    endpoints = stack(lit(2), "ship_to", lit(True), "paid_from", isnull("ship_to"))
    streets = (
        edges.select(endpoints.alias("street", "credited"))
        .where(col("street").isNotNull())
        .groupBy("street")
        .agg(count_if("credited").alias("orders"))
    )
    components = connected_components(edges).withColumnRenamed("node", "street")
    nodes = materialize(streets.join(components, "street", "left"))
    connected = nodes.where(col("component").isNotNull())
    ring_totals = connected.groupBy("component").agg(
        F.min("street").alias("ring"),
        count("*").alias("ring_streets"),
        F.sum("orders").alias("ring_orders"),
    )
    ring_members = enrich(connected, ring_totals, "component", "inner").drop(
        "component", "orders"
    )
    isolated = nodes.where(isnull("component")).select(
        "street", "street", lit(1), "orders"
    )
    return ring_members.union(isolated)


def compute_distance_to_fraud(
    order_headers: DataFrame, fraud_orders: DataFrame
) -> DataFrame:
    """Return the nearest fraud shipping street and its hop count for each reachable street."""
    ship_to, paid_from = street_keys()
    edges = order_headers.select(ship_to, paid_from)
    distances = nearest_sources(edges, fraud_orders.select(ship_to))
    return distances.toDF("street", "hops", "nearest_source")


def compare_streets(order_headers: DataFrame) -> DataFrame:
    """Compare each order's shipping and billing streets, returning ``verdict`` and ``same_address``.

    The verdict is 'missing', 'identical' (ignoring case and outer spaces), 'same_words' (ignoring
    abbreviations, accents, punctuation, delivery notes and house and flat number position),
    'typing_slip' or 'different'. Only streets that are not identical are tokenized and parsed.
    """
    streets_differ = col("ship_to") != col("paid_from")
    orders = order_headers.select("*", *street_keys()).withColumns(
        {
            "ship_words": when(streets_differ, tokenize_address("ship_to")),
            "card_words": when(streets_differ, tokenize_address("paid_from")),
        }
    )
    orders = orders.withColumns(
        {side: parse_address(f"{side}_words") for side in ("ship", "card")}
    )
    verdict = (
        when(streets_differ.isNull(), "missing")
        .when(~streets_differ, "identical")
        .when(least(array_size("ship_words"), array_size("card_words")) == 0, "missing")
        .when(col("ship.exactly") != col("card.exactly"), "different")
        .when(col("ship.name") == col("card.name"), "same_words")
        .when(differ_by_one_typo(col("ship.name"), col("card.name")), "typing_slip")
        .otherwise("different")
    )
    results = orders.select(
        "transactionid", "shippingstreet", "ccstreet", verdict.alias("verdict")
    )
    return results.withColumn(
        "same_address", col("verdict").isin(*SAME_ADDRESS_VERDICTS)
    )
