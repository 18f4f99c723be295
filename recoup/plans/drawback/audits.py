"""Audit checks that compare the ledger and claim file with each other and with source data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from recoup.functions.amounts import sum_amounts
from recoup.functions.dates import SHIPPING_PLACEHOLDER, quarter_start
from recoup.functions.text import normalize_text, is_blank
from recoup.operators.joins import enrich, flag_matches
from recoup.operators.sampling import stratified_sample
from recoup.plans.disputes.notices import LOST, with_sale_key

# Number of years after import during which duty can be reclaimed.
CLAIM_LIMIT_YEARS = 5

# A customs audit samples one in every N serials.
AUDIT_ONE_IN = 20

# A serial is unchanged between two pulls if its claims match on these columns.
_CLAIM_COMPARISON_COLUMNS = (
    "exportdate",
    "destination",
    "entry_no",
    "hs_code",
    "substituted",
    "exportprice",
)


def compare_pulls(
    ledger: DataFrame, old_pull_date: date, new_pull_date: date
) -> DataFrame:
    """Classify each serial in either pull as added, removed, changed or the same."""
    claim_counts = (
        ledger.where(col("pull_date").isin(old_pull_date, new_pull_date))
        .groupBy("serialnumber", *_CLAIM_COMPARISON_COLUMNS)
        .agg(
            count_if(col("pull_date") == old_pull_date).alias("old"),
            count_if(col("pull_date") == new_pull_date).alias("new"),
        )
    )
    change_kind = (
        when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .when(bool_and(col("old") == col("new")), "same")
        .otherwise("changed")
    )
    return claim_counts.groupBy("serialnumber").agg(
        change_kind.alias("change_kind"),
        F.sum("old").alias("old_claims"),
        F.sum("new").alias("new_claims"),
    )


def reconcile(ledger: DataFrame, filed_claims: DataFrame) -> DataFrame:
    """Compare serial counts and values in the ledger and claim file by quarter and destination."""
    all_claims = ledger.withColumn("filed", lit(False)).unionByName(
        filed_claims.withColumn("filed", lit(True))
    )
    is_filed = col("filed")
    serial_totals = all_claims.groupBy(
        quarter_start("exportdate").alias("quarter"), "destination", "serialnumber"
    ).agg(
        bool_or(~is_filed).alias("in_ledger"),
        bool_or(is_filed).alias("in_file"),
        sum_amounts("exportprice", ~is_filed).alias("ledger_value"),
        sum_amounts("exportprice", is_filed).alias("filed_value"),
    )
    return serial_totals.groupBy("quarter", "destination").agg(
        count_if(col("in_ledger") & col("in_file")).alias("in_both"),
        count_if(~col("in_file")).alias("ledger_only"),
        count_if(~col("in_ledger")).alias("filed_only"),
        sum_amounts("ledger_value").alias("ledger_value"),
        sum_amounts("filed_value").alias("filed_value"),
    )


def find_duplicate_filings(filed_claims: DataFrame) -> DataFrame:
    """Return serials filed more than once, with their quarter counts and import entries.

    Duplicates are found with a count first, so ``collect_set`` runs on only those few serials.
    With partial aggregation, a task merges only the distinct values that the output row reports.
    """
    duplicate_serials = (
        filed_claims.groupBy("serialnumber").count().where(col("count") > 1)
    )
    return (
        enrich(filed_claims, duplicate_serials, "serialnumber", "left_semi")
        .groupBy("serialnumber")
        .agg(
            count("*").alias("filings"),
            size(collect_set(quarter_start("exportdate")))
            .cast("long")
            .alias("quarter_count"),
            F.min("exportdate").alias("first_exportdate"),
            F.max("exportdate").alias("last_exportdate"),
            sort_array(collect_set("entry_no")).alias("entries"),
        )
    )


def claim_deadline() -> Column:
    """Return the last date on which duty can be reclaimed, based on ``import_date``."""
    return add_months("import_date", 12 * CLAIM_LIMIT_YEARS)


def with_entry_finding(claims: DataFrame, import_lines: DataFrame) -> DataFrame:
    """Add the earliest ``import_date`` of each claim's entry and its audit ``finding``, if any."""
    entries = import_lines.groupBy("entry_no").agg(
        F.min("import_date").alias("import_date")
    )
    finding = (
        when(isnull("known"), "unknown_entry")
        .when(isnull("import_date"), "undated_entry")
        .when(col("exportdate") < col("import_date"), "export_before_import")
        .when(col("exportdate") > claim_deadline(), "over_five_years")
    )
    claims_with_entries = enrich(
        claims, entries.withColumn("known", lit(True)), "entry_no"
    )
    return claims_with_entries.withColumn("finding", finding).drop("known")


def find_invalid_entry_claims(
    filed_claims: DataFrame, import_lines: DataFrame
) -> DataFrame:
    """Return filed claims whose import entry is unknown, undated, after the export or expired."""
    findings = with_entry_finding(filed_claims, import_lines).select(
        "serialnumber", "exportdate", "entry_no", "import_date", "finding"
    )
    return findings.where(col("finding").isNotNull()).distinct()


def find_reversed_claims(
    filed_claims: DataFrame, shipments: DataFrame, chargebacks: DataFrame
) -> DataFrame:
    """Return filed claims whose parcel was returned or whose sale was charged back."""
    returns = (
        shipments.where(
            (col("returndate") > SHIPPING_PLACEHOLDER) & ~is_blank("trackingnumber")
        )
        .groupBy("trackingnumber")
        .agg(F.max("returndate").alias("returndate"))
    )
    lost_chargebacks = with_sale_key(chargebacks.where(col("status") == LOST))
    claims = enrich(
        filed_claims.withColumn("sale", normalize_text("invoice")),
        returns,
        "trackingnumber",
    )
    claims = flag_matches(claims, lost_chargebacks, "sale", "charged_back")
    reversed_claims = claims.where(col("returndate").isNotNull() | col("charged_back"))
    return reversed_claims.select(
        "serialnumber",
        "exportdate",
        "invoice",
        "trackingnumber",
        "returndate",
        "charged_back",
    ).distinct()


def draw_audit_sample(
    filed_claims: DataFrame, seed: int, one_in: int = AUDIT_ONE_IN
) -> DataFrame:
    """Return a reproducible sample of filed serials, stratified by quarter and match type.

    ``weight`` is the number of serials that each sampled serial represents.
    """
    claims = filed_claims.withColumn("quarter", quarter_start("exportdate"))
    sample = stratified_sample(
        claims, ["quarter", "substituted"], "serialnumber", one_in, seed
    )
    return sample.withColumn("weight", col("stratum_size") / col("sample_size"))
