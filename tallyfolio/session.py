"""Spark session setup and configuration. The library works in any session and restores any settings it changes."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting skewed join partitions is worth the occasional extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reports share long transformation chains, so avoid recompiling the generated code for each report.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression accounts for half of plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Number of active calls using each temporary default, keyed by session and config key.
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit`` unless specified."""
    builder = SparkSession.builder.appName("tallyfolio").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that AQE must not coalesce by size.

    Partition size is misleading when each row is about to expand into many rows or a file.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Settings are reference-counted: concurrent calls don't block each other, and a setting is unset when the last one
    exits. Other queries in the session see it until then, so use this only for settings that don't affect results.
    """
    with _SETTINGS_LOCK:
        managed_keys = [
            key
            for key in settings
            if _SETTING_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _SETTING_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in managed_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)
