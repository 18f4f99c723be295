"""The claim file: validated ledger claims submitted to the customs broker."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count_if,
    isnull,
    lit,
    when,
)

from recoup.functions.dates import quarter_start
from recoup.operators.joins import enrich
from recoup.operators.ordering import number_lines
from recoup.periods import Period
from recoup.plans.drawback.books import ClaimTable
from recoup.plans.drawback.parameters import Destinations
from recoup.sources.schemas import CLAIM

FILING_ORDER = ("exportdate", "invoice", "serialnumber")

REJECT_COLUMNS = (
    "serialnumber",
    "invoice",
    "exportdate",
    "destination",
    "entry_no",
    "hs_code",
    "exportprice",
    "trackingnumber",
    "reject_reason",
)

_PARTITION_COLUMN = "export_quarter"


def select_claims_for_filing(
    ledger: DataFrame,
    quarter: Period,
    destinations: Destinations,
    pull_date: date | None = None,
) -> DataFrame:
    """Filter ledger claims by quarter, destination and, optionally, pull date."""
    claims = ledger.where(quarter.contains("exportdate") & destinations.admit())
    return claims if pull_date is None else claims.where(col("pull_date") == pull_date)


def claim_validation_error() -> Column:
    """Return an error code if a claim lacks a positive price or a tracking number, else null."""
    has_no_price = isnull("exportprice") | (col("exportprice") <= 0)
    has_no_tracking = isnull("trackingnumber") | (col("trackingnumber") == "")
    return when(has_no_price, "no_price").when(has_no_tracking, "no_tracking")


def with_reject_reason(candidates: DataFrame, filed_claims: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to the candidate claims; it is null for those that can be filed.

    A serial with multiple candidates is ambiguous, so all are rejected rather than deduplicated.
    """
    occurrences = candidates.select("serialnumber", lit(False).alias("filed")).union(
        filed_claims.select("serialnumber", lit(True))
    )
    serials = occurrences.groupBy("serialnumber").agg(
        count_if(~col("filed")).alias("offers"), bool_or("filed").alias("filed")
    )
    # Few serials are rejected, so the join can usually avoid shuffling the claims.
    is_duplicate = col("offers") > 1
    is_already_filed = col("filed") & (col("offers") > 0)
    reason = when(is_duplicate, "repeated_serial").when(
        is_already_filed, "already_filed"
    )
    flagged_claims = enrich(
        candidates, serials.where(is_duplicate | is_already_filed), "serialnumber"
    )
    return flagged_claims.select(
        *candidates.columns,
        reason.otherwise(claim_validation_error()).alias("reject_reason"),
    )


def get_rejected_claims(candidates: DataFrame, filed_claims: DataFrame) -> DataFrame:
    """Return the candidate claims that cannot be filed, each with its ``reject_reason``."""
    return (
        with_reject_reason(candidates, filed_claims)
        .where(col("reject_reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def sort_for_filing(claims: DataFrame) -> DataFrame:
    """Sort claims into a deterministic filing order and add a sequential ``line_no``."""
    tiebreakers = [name for name in CLAIM.names if name not in FILING_ORDER]
    sort_order = [asc_nulls_last(name) for name in (*FILING_ORDER, *tiebreakers)]
    return number_lines(claims, sort_order, "line_no")


class ClaimFile(ClaimTable):
    """Table of claims submitted to the broker, partitioned by export quarter."""

    table_name = "claim_file"
    slice_by = _PARTITION_COLUMN

    def claims_in(self, period: Period) -> DataFrame:
        """Return claims exported in ``period``, reading only the partitions that overlap it."""
        partition_range = Period(Period.quarter_of(period.start).start, period.end)
        return (
            self._rows()
            .where(
                partition_range.contains(_PARTITION_COLUMN)
                & period.contains("exportdate")
            )
            .to(CLAIM)
        )

    def claims_before(self, cutoff: date) -> DataFrame:
        return (
            self._rows()
            .where((col(_PARTITION_COLUMN) < cutoff) & (col("exportdate") < cutoff))
            .to(CLAIM)
        )

    def replace_period(self, period: Period, candidates: DataFrame) -> None:
        """Overwrite ``period`` with valid candidates whose serial is not in an earlier period."""
        self.open()
        quarters = period.quarters()
        claims = _get_accepted_claims(candidates, self.claims_before(period.start))
        overwrite_period = Period(quarters[0].start, quarters[-1].end)
        if overwrite_period != period:
            claims = claims.union(
                self.claims_in(overwrite_period).where(~period.contains("exportdate"))
            )
        self._table.replace_slices(
            [quarter.start for quarter in quarters], self._sorted(claims)
        )

    def append(self, candidates: DataFrame) -> None:
        """Append valid candidates whose serial has not been filed yet."""
        self.open()
        self._table.append(
            self._sorted(_get_accepted_claims(candidates, self.claims()))
        )

    def _as_stored(self, claims: DataFrame) -> DataFrame:
        return claims.withColumn(_PARTITION_COLUMN, quarter_start("exportdate"))

    def _sorted(self, claims: DataFrame) -> DataFrame:
        """Sort by partition column, then filing order, so the writer does not re-sort the rows."""
        return self._as_stored(claims).orderBy(
            _PARTITION_COLUMN, *map(asc_nulls_last, FILING_ORDER)
        )


def _get_accepted_claims(candidates: DataFrame, filed_claims: DataFrame) -> DataFrame:
    return (
        with_reject_reason(candidates, filed_claims)
        .where(col("reject_reason").isNull())
        .to(CLAIM)
    )
