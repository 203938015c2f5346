"""Helpers for creating, configuring and sharing a Spark session."""

import secrets
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that results and stored files depend on. None is available as a read or write option.
_REQUIRED_CONF = {
    # The default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance defaults, applied unless the cluster or the caller has already set them.
_DEFAULT_CONF = {
    # Otherwise a cached join keeps every shuffle partition, and a small batch writes many files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Skew is measured in compressed bytes, and the rows of one market compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Both the JVM and Python hold Arrow batches off-heap, and both memory pools stay at peak size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Static settings that cannot be changed after the session starts.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A few concurrent streams exceed the default of 100 classes and would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required and default settings to a caller-owned session."""
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in _DEFAULT_CONF.items():
        set_default(spark, key, value)
    # Hadoop commits every finished task in this attempt's directory, including any left by a
    # killed process. A random attempt ID ensures that a session commits only its own tasks.
    set_default(
        spark, "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
    )
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("marketlake").config(
        map=_STARTUP_CONF | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_default(spark, "spark.sql.session.timeZone", "UTC")
    return configure(spark)


def set_default(spark: SparkSession, key: str, value: str | int) -> None:
    """Set a config value unless the cluster or the caller has already set it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def default_within(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Apply :func:`set_default` for the duration of the ``with`` block."""
    was_unset = spark.conf.get(key, None) is None
    set_default(spark, key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that write to different tables concurrently, to make use of idle cores.

    Returns their results. If one fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
    return [future.result() for future in futures]
