"""Label orders with their dispute and fraud outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recoup.functions.labels import is_fraud_reason
from recoup.functions.text import normalize_text
from recoup.operators.joins import flag_matches
from recoup.plans.disputes.notices import with_sale_key
from recoup.sources.catalog import Sources


def flag_disputed(
    order_headers: DataFrame, chargebacks: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the order's invoice appears in ``chargebacks``."""
    orders = order_headers.withColumn("sale", normalize_text("invoicenum"))
    return flag_matches(orders, with_sale_key(chargebacks), "sale", flag_column).drop(
        "sale"
    )


def flag_fraud_orders(sources: Sources) -> DataFrame:
    """Return each order header once, with ``fraud`` true if it has a fraud-coded chargeback."""
    fraud_chargebacks = sources["chargebacks"].where(is_fraud_reason("reasoncode"))
    return flag_disputed(sources["order_headers"], fraud_chargebacks, "fraud")
