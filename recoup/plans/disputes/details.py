"""Enrich current chargebacks with their order details."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, to_date, trim

from recoup.functions.dates import placeholder_to_null
from recoup.functions.labels import streets_match, region_from_country_name
from recoup.functions.text import normalize_text
from recoup.operators.joins import enrich, semi_join, left_join_many
from recoup.plans.disputes.exposure import (
    EXPOSURE_COLUMNS,
    EXPOSURE_TABLES,
    get_disputed_orders,
)
from recoup.plans.disputes.notices import (
    FIRST_NOTICE_DATE,
    NOT_CHARGED_BACK_DATE,
    UNSETTLED_DATE,
)
from recoup.plans.orders.facts import get_order_scores, payment_labels
from recoup.plans.orders.staff import get_order_verifiers, with_display_name
from recoup.runtime.scratch import materialize
from recoup.sources.catalog import Sources

DETAIL_TABLES = (*EXPOSURE_TABLES, "order_reviews", "shipments")


def describe_chargebacks(
    sources: Sources,
    as_of: date,
    aliases: DataFrame | None = None,
    reasons: DataFrame | None = None,
    since: date = FIRST_NOTICE_DATE,
) -> DataFrame:
    """Return chargebacks with their order, score, staff, standardized reason, labels and exposure.

    ``aliases`` and ``reasons`` map ``code`` to ``label`` and default to the source lookup tables.
    The joins fan out: a chargeback repeats for each matching order, review and site row.
    """
    sources.require(*DETAIL_TABLES)
    aliases = sources.lookup("alias") if aliases is None else aliases
    reasons = sources.lookup("reason") if reasons is None else reasons
    reviews = sources["order_reviews"].select(
        normalize_text("invoice").alias("sale"), col("request_verify").alias("held")
    )
    reasons_by_code = reasons.groupBy(col("code").alias("reasoncode"))

    # Few orders are disputed, so filter to those before computing scores and staff names.
    disputes = materialize(get_disputed_orders(sources, as_of, since))
    shipments = semi_join(sources["shipments"], disputes, "transactionid")
    object_ids = disputes.select(col("transactionid").alias("objectid"))
    order_log = semi_join(sources["order_log"], object_ids, "objectid")

    cases = left_join_many(disputes, reviews, "sale")
    cases = enrich(cases, get_order_scores(order_log), "transactionid")
    cases = enrich(cases, get_order_verifiers(shipments, aliases), "transactionid")
    cases = enrich(cases, sources.lookup("site", "ordertype"), "ordertype")
    cases = enrich(
        cases, reasons_by_code.agg(F.min("label").alias("reason_label")), "reasoncode"
    )
    return with_display_name(cases, "entryby", aliases).select(
        "invoicenum",
        "id",
        "status",
        "pfraud",
        "pfraud_ceiling",
        "amount",
        col("avsresult").alias("avs"),
        streets_match("shippingstreet", "ccstreet").alias("billingshippingmatch"),
        "held",
        coalesce(trim("verifiedby"), lit("")).alias("verifiedby"),
        "casenum",
        to_date("receivedate").alias("receivedate"),
        to_date(placeholder_to_null("settledate", UNSETTLED_DATE)).alias("settledate"),
        to_date(placeholder_to_null("chargebackdate", NOT_CHARGED_BACK_DATE)).alias(
            "chargebackdate"
        ),
        "reason",
        "reasoncode",
        "entryby",
        concat("reasoncode", lit(" - "), "reason_label").alias(
            "standardized_reason_code"
        ),
        coalesce("report_siteflag", "site").alias("site"),
        *payment_labels(),
        region_from_country_name("shippingcountry").alias("region"),
        *EXPOSURE_COLUMNS,
    )
