"""As-of join: match each row to the latest entry of a daily series on or before its date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    floor,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
)

from recoup.functions import ColumnOrName
from recoup.operators.joins import enrich

_SPAN_DAYS = 16


def asof_join(
    df: DataFrame, series_df: DataFrame, key: str, date_col: str, series_date_col: str
) -> DataFrame:
    """Add the ``series_df`` entry in effect on each row's date, or nulls if there is none.

    ``series_df`` has at most one entry per key and day, so the date range bounds its window
    partitions. Each entry is exploded into the 16-day buckets in which it is valid. The lookup is
    then an equi-join with at most 16 candidates per row, and ``df`` is never sorted or grouped by
    its key, which is usually dominated by a single value.
    """
    value_cols = [name for name in series_df.columns if name != key]
    next_date = lead(series_date_col).over(
        Window.partitionBy(key).orderBy(series_date_col)
    )
    entries = series_df.where(col(series_date_col).isNotNull()).withColumn(
        "_until", coalesce(date_sub(next_date, 1), series_date_col)
    )
    buckets = (
        entries.withColumn(
            "_span",
            explode(sequence(_date_bucket(series_date_col), _date_bucket("_until"))),
        )
        .groupBy(key, "_span")
        .agg(sort_array(collect_list(struct("_until", *value_cols))).alias("_entries"))
    )
    latest_dates = series_df.groupBy(key).agg(F.max(series_date_col).alias("_last_day"))

    # The latest entry never expires, so clamp later dates to its date for the lookup.
    lookup_date = when(col(date_col) > col("_last_day"), col("_last_day")).otherwise(
        col(date_col)
    )
    bucketed_df = enrich(df, latest_dates, key).withColumn(
        "_span", _date_bucket(lookup_date)
    )
    candidates_df = enrich(bucketed_df, buckets, [key, "_span"])
    eligible_entries = F.filter(
        "_entries", lambda entry: entry[series_date_col] <= col(date_col)
    )
    joined_df = candidates_df.withColumn(
        "_entry", try_element_at(eligible_entries, lit(-1))
    )
    return joined_df.select(*df.columns, *[f"_entry.{name}" for name in value_cols])


def _date_bucket(date_col: ColumnOrName) -> Column:
    return floor(unix_date(date_col) / _SPAN_DAYS)
