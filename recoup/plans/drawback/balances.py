"""Find eligible exports that were never filed and claims that exceed imported quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from recoup.functions.text import is_blank
from recoup.operators.joins import anti_join, flag_matches
from recoup.plans.drawback.audits import claim_deadline, with_entry_finding
from recoup.plans.drawback.candidates import match_claims
from recoup.plans.drawback.claim_file import claim_validation_error
from recoup.plans.drawback.eligibility import find_eligible_exports
from recoup.plans.drawback.parameters import Pull
from recoup.plans.drawback.tariffs import normalize_style_codes
from recoup.sources.catalog import Sources

LOT_KEY = ["entry_no", "stylecode"]


def find_unfiled_serials(
    sources: Sources, ledger: DataFrame, filed_claims: DataFrame, pull: Pull
) -> DataFrame:
    """Return claimable serials in the pull's full export window that were never filed.

    A pull claims only its own quarter, so serials missed by earlier pulls stay unclaimed.
    ``deadline`` is the last date to claim against the serial's import entry. ``obstacle`` is the
    reason the serial cannot be filed on the pull date, or the audit finding for its entry.
    It is null if the serial can be filed immediately.
    """
    eligible_exports = find_eligible_exports(sources, pull.export_window)
    unfiled_exports = anti_join(eligible_exports, filed_claims, "serialnumber")
    claims = match_claims(
        unfiled_exports.withColumn("pull_date", lit(pull.pull_date)), sources
    )
    export_columns = [
        "serialnumber",
        "exportdate",
        "destination",
        "trackingnumber",
        "exportprice",
    ]
    serials = (
        with_entry_finding(claims, sources["import_lines"])
        .groupBy(*export_columns)
        .agg(
            count("*").alias("claims"),
            F.min(claim_deadline()).alias("deadline"),
            F.min("finding").alias("obstacle"),
        )
    )
    blocking_reason = (
        when(col("deadline") < pull.pull_date, "expired")
        .when(col("claims") > 1, "repeated_serial")
        .when(isnull("destination"), "no_destination")
        .otherwise(coalesce(claim_validation_error(), "obstacle"))
    )
    return flag_matches(
        serials.withColumn("obstacle", blocking_reason),
        ledger,
        "serialnumber",
        "loaded",
    )


def sum_declared_pieces(import_quantities: DataFrame) -> DataFrame:
    """Return total packing list ``pieces`` and ``counted_lines`` for each entry and style."""
    lines = (
        normalize_style_codes(import_quantities)
        .select("line_id", *LOT_KEY, "pieces")
        .distinct()
    )
    lines_by_lot = lines.where(col("pieces") > 0).groupBy(*LOT_KEY)
    return lines_by_lot.agg(
        F.sum("pieces").alias("pieces"), count("*").alias("counted_lines")
    )


def compute_entry_balances(sources: Sources, filed_claims: DataFrame) -> DataFrame:
    """Compare claimed and imported units for each import entry and style with filed claims.

    Substitution assigns all of a style's unmatched exports to its first entry, which can overdraw
    it. ``imported_units`` comes from the entry's own packing lists, so an order split across
    several entries is counted once. ``status`` is 'no_entry', 'unknown_entry',
    'style_not_on_entry', 'within', 'overdrawn', or 'quantity_unknown' if lines without a quantity
    could account for the difference. ``excess`` is set only for 'within' and 'overdrawn'.
    """
    lines = normalize_style_codes(sources["import_lines"])
    line_counts = lines.distinct().groupBy(*LOT_KEY).agg(count("*").alias("lines"))
    claims_by_lot = normalize_style_codes(filed_claims).groupBy(*LOT_KEY)
    claim_counts = claims_by_lot.agg(
        count("*").alias("claims"),
        count_if(col("substituted") == 1).alias("substituted_claims"),
    )
    declared_pieces = sum_declared_pieces(sources["import_quantities"])
    balances = claim_counts.join(line_counts, LOT_KEY, "left").join(
        declared_pieces, LOT_KEY, "left"
    )
    status = (
        when(is_blank("entry_no"), "no_entry")
        .when(~col("known"), "unknown_entry")
        .when(isnull("lines"), "style_not_on_entry")
        .when(col("claims") <= col("pieces"), "within")
        .when(col("counted_lines") >= col("lines"), "overdrawn")
        .otherwise("quantity_unknown")
    )
    excess = greatest("claims", "pieces") - col("pieces")
    return flag_matches(balances, lines, "entry_no", "known").select(
        *claim_counts.columns,
        col("pieces").alias("imported_units"),
        status.alias("status"),
        when(status.isin("within", "overdrawn"), excess).alias("excess"),
    )
