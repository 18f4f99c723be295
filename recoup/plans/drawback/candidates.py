"""Build candidate claims by matching eligible exports to import entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit, when

from recoup.functions.amounts import sum_amounts
from recoup.operators.joins import enrich, anti_join, flag_matches
from recoup.plans.drawback.eligibility import EXPORT_TABLES, find_eligible_exports
from recoup.plans.drawback.parameters import Pull, ClaimTerms
from recoup.plans.drawback.tariffs import (
    get_allowed_lines,
    get_first_dutiable_entries,
    get_latest_lines,
    normalize_style_codes,
    get_substitute_lines,
)
from recoup.runtime.parallel import run_concurrently
from recoup.runtime.scratch import materialize
from recoup.sources.catalog import Sources
from recoup.sources.schemas import CLAIM

CANDIDATE_TABLES = (*EXPORT_TABLES, "import_lines")

# Every claim covers one piece and has a single tracking number.
CLAIM_CONSTANTS = {"tracking2": "", "qty": 1}

_EXPORT_COLUMN_RENAMES = {
    "sitename": "exporter",
    "customercountrycode": "destination",
    "productname": "description",
}
_IMPORT_COLUMNS = ("hs_code", "hs_code2", "unit_1", "entry_no", "importdescription")
_DIRECT_JOIN_KEY = ("stylecode", "masterfponum")


def build_pull_candidates(
    sources: Sources,
    pull: Pull,
    eligible_exports: DataFrame | None = None,
    terms: ClaimTerms = ClaimTerms(),
) -> DataFrame:
    """Build the candidate claims for one pull, reusing ``eligible_exports`` if provided."""
    if eligible_exports is None:
        sources.require(*CANDIDATE_TABLES)
        eligible_exports = find_eligible_exports(sources, pull.span, terms)
    exports = eligible_exports.where(pull.span.contains("exportdate"))
    return match_claims(
        exports.withColumn("pull_date", lit(pull.pull_date)), sources, terms
    )


def match_claims(
    exports: DataFrame, sources: Sources, terms: ClaimTerms = ClaimTerms()
) -> DataFrame:
    """Build claims from eligible exports, which must include a ``pull_date`` column.

    An export is matched directly to the latest import line for its style and factory order. A
    serial with no direct match in its pull falls back to its style's substitute lines.
    """
    lines = get_allowed_lines(sources)
    renamed = exports.withColumnsRenamed(_EXPORT_COLUMN_RENAMES)
    export_details = renamed.select(
        *[name for name in CLAIM.names if name in renamed.columns], "masterfponum"
    )

    def join_latest_lines() -> DataFrame:
        latest_lines = _select_import_columns(
            get_latest_lines(lines), *_DIRECT_JOIN_KEY
        )
        return materialize(enrich(export_details, latest_lines, _DIRECT_JOIN_KEY))

    def build_substitute_lookup() -> DataFrame:
        return materialize(
            _select_import_columns(get_substitute_lines(lines), "stylecode")
        )

    joined_exports, substitute_lines = run_concurrently(
        sources.spark, join_latest_lines, build_substitute_lookup
    )
    # Allowed lines always have a tariff code, so a null means the join found no match.
    direct_matches = joined_exports.where(col("hs_code").isNotNull())
    unmatched_exports = joined_exports.where(col("hs_code").isNull()).drop(
        *_IMPORT_COLUMNS
    )
    unclaimed_exports = anti_join(
        unmatched_exports, direct_matches, ["pull_date", "serialnumber"]
    )
    style_matches = enrich(unclaimed_exports, substitute_lines, "stylecode", "inner")
    substituted_claims = _to_claims(style_matches, terms, substituted=1).distinct()
    return _to_claims(direct_matches, terms, substituted=0).union(substituted_claims)


def count_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Count claims per serial, tariff code and pull, highest first. Duplicates are never filed."""
    keys = ("serialnumber", "hs_code", "pull_date")
    return (
        claims.groupBy(*keys)
        .agg(count("*").alias("claims"))
        .orderBy(desc("claims"), *keys)
    )


def find_unmatched_styles(exports: DataFrame, sources: Sources) -> DataFrame:
    """Summarize eligible ``exports`` whose serial has no claim by style, including the cause."""
    lines = get_allowed_lines(sources)
    exports = exports.select("serialnumber", "exportprice", *_DIRECT_JOIN_KEY)
    exports = flag_matches(
        exports,
        _select_import_columns(lines, *_DIRECT_JOIN_KEY),
        _DIRECT_JOIN_KEY,
        "direct",
    )
    exports = flag_matches(
        exports, get_first_dutiable_entries(lines), "stylecode", "substitutable"
    )
    exports = materialize(exports)
    is_claimable = col("direct") | col("substitutable")
    unmatched_exports = anti_join(
        exports.where(~is_claimable), exports.where(is_claimable), "serialnumber"
    )
    styles = (
        unmatched_exports.select("stylecode", "serialnumber", "exportprice")
        .distinct()
        .groupBy("stylecode")
        .agg(
            count("*").alias("serials"),
            sum_amounts("exportprice").alias("export_value"),
        )
    )
    styles = flag_matches(
        styles, normalize_style_codes(sources["import_lines"]), "stylecode", "imported"
    )
    cause = (
        when(col("stylecode").isNull(), "no_style")
        .when(~col("imported"), "not_imported")
        .when(~col("allowed"), "tariff_not_allowed")
        .otherwise("no_dutiable_entry")
    )
    return flag_matches(styles, lines, "stylecode", "allowed").select(
        "stylecode", cause.alias("cause"), "serials", "export_value"
    )


def _select_import_columns(lines: DataFrame, *join_keys: str) -> DataFrame:
    column_renames = {"po_numbers": "masterfponum", "description": "importdescription"}
    return lines.withColumnsRenamed(column_renames).select(*join_keys, *_IMPORT_COLUMNS)


def _to_claims(matches: DataFrame, terms: ClaimTerms, substituted: int) -> DataFrame:
    claim_values = {
        "carrier": terms.carrier,
        "unitofmeasure": terms.unit,
        "substituted": substituted,
    }
    constants = CLAIM_CONSTANTS | claim_values
    claims = matches.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    return claims.select(*CLAIM.names)
