"""Detect skewed keys, which have too many rows for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from recoup.operators import Keys, key_list
from recoup.runtime.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.recoup.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Expected number of sampled rows for a key at the threshold. A key twice that size is then
# missed with probability below 1e-14.
_EXPECTED_SAMPLE_HITS = 100

_SKEWED_KEY = "_crowded_key"


def max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def find_skewed_keys(
    df: DataFrame, keys: Keys, *, skip_nulls: bool = False
) -> DataFrame | None:
    """Return the keys estimated to exceed ``spark.recoup.maxGroupRows`` rows, or None if none do.

    The estimate reads only the key columns and shuffles a small sample of them. It affects only
    the execution plan for a key's rows, never which rows are processed or the result.
    """
    keys = key_list(keys)
    threshold = max_group_rows(df.sparkSession)
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / threshold)
    sample_df = df.select(*keys).sample(fraction, seed=0)
    key_counts = (
        (sample_df.dropna() if skip_nulls else sample_df).groupBy(*keys).count()
    )
    skewed_keys = key_counts.where(col("count") > threshold * fraction).select(*keys)
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)


def split_by_skew(df: DataFrame, skewed_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (regular, skewed) rows using a null-safe match on ``skewed_keys``."""
    key = struct(*skewed_keys.columns)
    lookup_df = skewed_keys.select(key.alias(_SKEWED_KEY))
    condition = key == col(_SKEWED_KEY)
    return df.join(lookup_df, condition, "left_anti"), df.join(
        lookup_df, condition, "left_semi"
    )
