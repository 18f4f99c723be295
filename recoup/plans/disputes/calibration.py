"""Build the three tables the fraud team uses to calibrate its acceptance rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from recoup.functions.dates import first_of_month
from recoup.operators import union_all
from recoup.periods import business_today
from recoup.plans.disputes.details import DETAIL_TABLES, describe_chargebacks
from recoup.plans.disputes.notices import FIRST_NOTICE_DATE
from recoup.plans.orders.acceptance import (
    CHARGEBACK_REPORT,
    acceptance_by_outcome,
    aggregate_order_volume,
)
from recoup.plans.orders.facts import FIRST_ORDER_DATE
from recoup.runtime.parallel import run_concurrently
from recoup.sources.catalog import Sources
from recoup.sources.stored import Warehouse

# The first month with booked chargeback costs.
FIRST_COST_MONTH = date(2017, 7, 1)

# Month and segment join keys, mapped from cost mart columns to order volume columns.
_SEGMENT_COLUMN_MAP = {
    "yr": "orderyr",
    "mo": "ordermon",
    "site": "sitear",
    "gateway": "gatewayar",
    "payment": "paymentar",
    "region": "regionar",
    "pfraud_bucket": "pfraudrange",
}


@dataclass(frozen=True)
class Coverage:
    """Start dates for orders, booked costs and notices, and the report to take targets from."""

    first_order_date: date = FIRST_ORDER_DATE
    first_cost_month: date = FIRST_COST_MONTH
    first_notice_date: date = FIRST_NOTICE_DATE
    report: str = CHARGEBACK_REPORT


def cost_beside_volume(
    sources: Sources, as_of: date, coverage: Coverage = Coverage()
) -> DataFrame:
    """Left join booked chargeback costs to order volume on month and segment.

    This gives the rate on an accounting basis: costs count in the booking month, not the order
    month.
    """
    costs = (
        sources.lookup("cost", "site")
        .withColumnRenamed("pfraudrange", "pfraud_bucket")
        .where(first_of_month("yr", "mo").between(coverage.first_cost_month, as_of))
        .select(*_SEGMENT_COLUMN_MAP, "cb_count", "cb_cost")
    )
    join_conditions = [
        col(left) == col(right) for left, right in _SEGMENT_COLUMN_MAP.items()
    ]
    volumes = aggregate_order_volume(
        sources, coverage.first_order_date, coverage.report
    )
    return costs.join(volumes, join_conditions, "left")


def run_calibration(
    sources: Sources,
    warehouse: Warehouse,
    as_of: date | None = None,
    coverage: Coverage = Coverage(),
) -> DataFrame:
    """Rebuild the calibration tables for ``as_of`` (default: today) and return a summary of each.

    All sources are validated before any write, and each table is replaced atomically, so an
    interrupted run is safe to retry.
    """
    as_of = as_of or business_today()
    sources.require(*DETAIL_TABLES)
    order_start = coverage.first_order_date
    notice_start = coverage.first_notice_date
    builders = {
        "acceptance_rate": partial(
            acceptance_by_outcome, sources, order_start, coverage.report
        ),
        "monthly_chargeback_rate": partial(
            cost_beside_volume, sources, as_of, coverage
        ),
        "chargeback_details": partial(
            describe_chargebacks, sources, as_of, since=notice_start
        ),
    }

    def rebuild(name: str) -> DataFrame:
        return _summarize_table(name, warehouse.rebuild(name, builders[name]()))

    return union_all(
        run_concurrently(sources.spark, *[partial(rebuild, name) for name in builders])
    )


def _summarize_table(table_name: str, df: DataFrame) -> DataFrame:
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        coalesce(F.sum("amount"), lit(0)).cast("decimal(38,2)").alias("amount_total"),
    )
