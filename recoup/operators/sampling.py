"""Exact-size stratified sampling that does not sort the strata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, row_number, shiftright, xxhash64

from recoup.operators import Keys, key_list
from recoup.operators.joins import enrich

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Keys, unit_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the ``n`` distinct units in each stratum.

    The units with the lowest seeded hash are selected, so the sample depends only on the seed and
    the set of units. Hashes are counted in 16,384 equal-width buckets. Buckets above the cutoff
    are dropped, and each remaining bucket is ranked independently against its quota. Rows with a
    null stratum are ignored. Returns the strata, the unit, ``stratum_size`` and ``sample_size``.
    """
    if one_in < 1:
        raise ValueError(f"cannot draw one unit in {one_in}")
    strata = key_list(strata)
    units = (
        df.select(*strata, unit_col)
        .dropna(subset=strata)
        .distinct()
        .withColumn("lot", xxhash64(lit(seed).cast("bigint"), *strata, unit_col))
        .withColumn("bucket", shiftright("lot", 64 - _BUCKET_BITS))
    )
    stratum_window = Window.partitionBy(*strata)
    preceding_count = F.sum("count").over(stratum_window.orderBy("bucket")) - col(
        "count"
    )
    quotas = (
        units.groupBy(*strata, "bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("sample_size", ceil(col("stratum_size") / one_in))
        .withColumn("quota", col("sample_size") - preceding_count)
        .where(col("quota") > 0)
    )
    bucket_window = Window.partitionBy(*strata, "bucket").orderBy("lot", unit_col)
    return (
        enrich(units, quotas, [*strata, "bucket"], "inner")
        .withColumn("place", row_number().over(bucket_window))
        .where(col("place") <= col("quota"))
        .select(*strata, unit_col, "stratum_size", "sample_size")
    )
