"""Spark session settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The jobs rely on this to handle hot join keys. Without it, AQE skips skew join optimization
# whenever the next operator would reuse the join's partitioning.
REQUIRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Performance tuning that does not affect results.
PREFERRED_SETTINGS = {
    # Prefer shuffled hash join to sort-merge when all partitions on one side are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Streaming state holds one row per serial number, which would not fit in the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static tuning settings, which cannot be changed after the application starts.
STARTUP_SETTINGS = {
    # One run compiles several hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "recoup",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session tuned for the jobs. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    return apply_default_settings(
        spark, REQUIRED_SETTINGS | PREFERRED_SETTINGS | STATE_SETTINGS
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = REQUIRED_SETTINGS
) -> SparkSession:
    """Apply ``settings`` to a running session without overriding explicitly set values."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
