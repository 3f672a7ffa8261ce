"""Helpers for building a Spark session and temporarily overriding the configuration of an existing one."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_lock = Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(app_name: str = "clicksieve") -> SparkSession:
    """Build a session for the CLI. Master, memory and shuffle partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def partitions_at_most(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily cap the shuffle partition count. A new stream started within the context keeps that count."""
    original_value = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    spark.conf.set(_SHUFFLE_PARTITIONS, min(partitions, get_shuffle_partitions(spark)))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_value)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL config defaults, skipping keys that are explicitly set on the session.

    Streams call this from their own threads, so each key is reference-counted and unset when its last context exits.
    """
    with _lock:
        applied_keys = [
            key
            for key in defaults
            if (spark, key) in _conf_ref_counts or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _lock:
            for key in applied_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def listing_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """In local mode, list directories on the driver, which is faster than a parallel partition discovery job."""
    driver_listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"
    }
    return session_defaults(spark, driver_listing_conf if is_local(spark) else {})
