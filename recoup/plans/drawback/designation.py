"""Allocate substituted claims to their style's import entries in FIFO order.

A *lot* is the quantity of one style imported on one entry. Remaining pieces are numbered in lot
order. Lots arrive and expire in that same order, so each day's exports consume a contiguous range
of piece numbers. The allocation therefore iterates over a style's export dates, not its serials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
)

from recoup.operators.joins import enrich
from recoup.operators.ordering import add_running_totals, sequence_within_groups
from recoup.plans.drawback.audits import claim_deadline
from recoup.plans.drawback.balances import LOT_KEY, sum_declared_pieces
from recoup.plans.drawback.tariffs import get_allowed_lines
from recoup.runtime.scratch import materialize
from recoup.sources.catalog import Sources

_STYLE_DAY_KEY = ["stylecode", "exportdate"]


def designate_entries(
    sources: Sources, candidates: DataFrame, filed_claims: DataFrame
) -> DataFrame:
    """Allocate each substituted serial to the oldest open lot that covers its export date.

    Direct ``candidates`` and ``filed_claims`` are deducted from the lots first. Serials are
    allocated by export date, then serial number. ``pieces_left`` is the lot's balance after the
    allocation. The balance, entry and import date are null if no lot is available for the serial.
    """
    candidates = materialize(
        candidates.select("serialnumber", "exportdate", "substituted", *LOT_KEY)
    )
    allocated_claims = candidates.where(col("substituted") == 0).union(
        filed_claims.select(candidates.columns)
    )
    lots = add_running_totals(
        _get_open_lots(sources, allocated_claims),
        ["stylecode", "import_date", "entry_no"],
        {"last": "pieces"},
    ).withColumn("first", col("last") - col("pieces") + 1)
    serials = (
        candidates.where(col("substituted") == 1)
        .groupBy("serialnumber")
        .agg(
            F.min("exportdate").alias("exportdate"),
            F.min("stylecode").alias("stylecode"),
        )
    )

    start = greatest("first", "run_first")
    stop = least("last", "run_last")
    overlaps = enrich(
        lots, _compute_daily_piece_ranges(lots, serials), "stylecode", "inner"
    ).where(start <= stop)
    pieces = overlaps.withColumn("piece", explode(sequence(start, stop))).select(
        *_STYLE_DAY_KEY,
        (col("piece") - col("run_first") + 1).alias("position"),
        "entry_no",
        "import_date",
        (col("last") - col("piece")).alias("pieces_left"),
    )
    ranked_serials = sequence_within_groups(serials, _STYLE_DAY_KEY, ["serialnumber"])
    allocations = ranked_serials.join(pieces, [*_STYLE_DAY_KEY, "position"], "left")
    return allocations.select(
        *serials.columns, "entry_no", "import_date", "pieces_left"
    )


def _get_open_lots(sources: Sources, allocated_claims: DataFrame) -> DataFrame:
    """Return dated, dutiable lots with ``pieces`` remaining after deducting ``allocated_claims``."""
    dutiable_lines = (
        get_allowed_lines(sources)
        .where(col("adv_rate") > 0)
        .dropna(subset="import_date")
    )
    lots = dutiable_lines.groupBy(*LOT_KEY).agg(
        F.min("import_date").alias("import_date")
    )
    usage = allocated_claims.groupBy(*LOT_KEY).agg(
        count_distinct("serialnumber").alias("used")
    )
    balances = lots.join(
        sum_declared_pieces(sources["import_quantities"]), LOT_KEY
    ).join(usage, LOT_KEY, "left")
    remaining_pieces = col("pieces") - coalesce("used", lit(0))
    return balances.where(remaining_pieces > 0).select(
        *LOT_KEY, "import_date", remaining_pieces.alias("pieces")
    )


def _compute_daily_piece_ranges(lots: DataFrame, serials: DataFrame) -> DataFrame:
    """Return the first and last piece numbers allocated to each style and export date."""
    in_claim_window = col("exportdate").between(col("import_date"), claim_deadline())
    daily_bounds = (
        enrich(lots, serials.groupBy(*_STYLE_DAY_KEY).count(), "stylecode", "inner")
        .where(in_claim_window)
        .groupBy(*_STYLE_DAY_KEY, "count")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )

    def append_range(acc: Column, day: Column) -> Column:
        first = greatest(day["first"], try_element_at(acc, lit(-1))["last"] + 1)
        last = least(day["last"], first + day["count"] - 1)
        return array_append(acc, day.withField("first", first).withField("last", last))

    sorted_days = sort_array(
        collect_list(struct("exportdate", "count", "first", "last"))
    )
    empty_ranges = array().cast(
        "array<struct<exportdate: date, count: long, first: long, last: long>>"
    )
    styles = daily_bounds.groupBy("stylecode").agg(
        aggregate(sorted_days, empty_ranges, append_range).alias("runs")
    )
    daily_ranges = styles.select("stylecode", inline("runs"))
    return daily_ranges.toDF(*_STYLE_DAY_KEY, "count", "run_first", "run_last")
