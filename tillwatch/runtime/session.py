"""Spark session creation and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes shuffle partitions, chooses broadcast joins from runtime
    # statistics, and splits join partitions skewed by a hot seller or discount code.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One micro-batch of the streaming audit generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

# Serialize config overrides so concurrent threads cannot restore each other's values.
_CONF_LOCK = RLock()


def build_session(
    app_name: str = "tillwatch", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster resources are left to ``spark-submit``."""
    conf = {**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the shuffle partition count.

    A streaming query first started in this context keeps that count permanently.
    """
    conf_key = "spark.sql.shuffle.partitions"
    with _CONF_LOCK:
        previous_count = spark.conf.get(conf_key)
        spark.conf.set(conf_key, count)
        try:
            yield
        finally:
            spark.conf.set(conf_key, previous_count)
