"""An append-only table with date-pruned lookups for micro-batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, date_add, explode, expr, lit, unix_date
from pyspark.sql.types import StructType

from recoup.functions.dates import quarter_start
from recoup.sources.schemas import DATE, extend_schema
from recoup.sources.stored import Warehouse
from recoup.streaming.job import build_batch_metadata, is_batch_committed

_PARTITION_COLUMN = "quarter"


class DatedLog:
    """A log of the rows a stream has processed, partitioned by quarter of the ``day`` column.

    Duplicates and join matches are close in event time no matter how late they arrive. Looking
    them up here replaces streaming state, which would grow unbounded without a watermark.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, day: str
    ) -> None:
        self._day = day
        self._table = warehouse.table(name, slice_by=_PARTITION_COLUMN)
        self._table.create(extend_schema(schema, **{_PARTITION_COLUMN: DATE}))

    def read(self) -> DataFrame:
        return self._table.read().drop(_PARTITION_COLUMN)

    def around(self, batch_df: DataFrame, margin: int = 0) -> DataFrame:
        """Return rows within ``margin`` days of any batch date. Batch dates must be non-null.

        Distinct dates are bounded by the calendar, so they are safe to collect for scan pruning.
        """
        day = col(self._day)
        lookup_date = explode(
            array(*[date_add(day, offset) for offset in range(-margin, margin + 1)])
        )
        dates_df = batch_df.select(lookup_date.alias(self._day)).distinct()
        date_rows = dates_df.select(
            unix_date(day), unix_date(quarter_start(day))
        ).collect()
        date_filter = _isin_days(self._day, {epoch_day for epoch_day, _ in date_rows})
        partition_filter = _isin_days(
            _PARTITION_COLUMN, {epoch_day for _, epoch_day in date_rows}
        )
        return (
            self._table.read()
            .where(partition_filter & date_filter)
            .drop(_PARTITION_COLUMN)
        )

    def holds(self, batch_id: int) -> bool:
        return is_batch_committed(self._table, batch_id)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._table.append(
            df.withColumn(_PARTITION_COLUMN, quarter_start(self._day)),
            build_batch_metadata(batch_id),
        )


def _isin_days(column: str, epoch_days: set[int]) -> Column:
    """Build the equivalent of ``isin`` with a single JVM call instead of one per date."""
    in_list = ", ".join(
        f"date_from_unix_date({epoch_day})" for epoch_day in sorted(epoch_days)
    )
    return expr(f"{column} IN ({in_list})") if in_list else lit(False)
