"""Display names for the staff who verify orders and enter chargebacks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, substring_index, trim

from recoup.functions.dates import SHIPPING_PLACEHOLDER
from recoup.functions.text import capitalize_words
from recoup.operators.joins import enrich


def with_display_name(df: DataFrame, email_col: str, aliases: DataFrame) -> DataFrame:
    """Replace the email addresses in ``email_col`` with display names.

    ``ann.roe@shop`` becomes ``Ann Roe``, unless ``aliases`` (``code``, ``label``) has an entry for
    the capitalised local part (before the ``@``).
    """
    labels = aliases.groupBy(col("code").alias("_alias")).agg(
        F.min("label").alias("_label")
    )
    local_part = col("_local")
    enriched = df.withColumn(
        "_local", capitalize_words(substring_index(email_col, "@", 1))
    )
    enriched = enrich(enriched.withColumn("_alias", trim(local_part)), labels, "_alias")
    default_name = replace(substring_index(local_part, ".", 2), lit("."), lit(" "))
    return enriched.withColumn(email_col, coalesce("_label", default_name)).select(
        *df.columns
    )


def get_order_verifiers(
    shipments: DataFrame, aliases: DataFrame, since: date = SHIPPING_PLACEHOLDER
) -> DataFrame:
    """Return ``verifiedby`` per order, taking the maximum display name across its parcels."""
    parcels = shipments.where(
        col("transactionid").isNotNull() & (col("orderdate") >= since)
    )
    verifiers = with_display_name(
        parcels.select("transactionid", "verifiedby"), "verifiedby", aliases
    )
    return verifiers.groupBy("transactionid").agg(
        F.max("verifiedby").alias("verifiedby")
    )
