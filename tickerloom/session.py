"""Spark session configuration and helpers for sharing a session across threads."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Make AQE split skewed join partitions at lower thresholds, even if that adds a shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs consist of many short stages, so per-stage planning and codegen overhead matters.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, resources and shared directory come from spark-submit."""
    builder = SparkSession.builder.appName("tickerloom")
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    enable_skew_splitting(spark)
    return spark


def enable_skew_splitting(spark: SparkSession) -> None:
    """Apply the skew join settings without overriding explicitly configured values."""
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Apply `func` to a few independent items, one thread each, to keep the cluster utilised.

    Every call runs to completion. Results are returned in input order; failures are raised together
    as an `ExceptionGroup`.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(func), item) for item in items
        ]
    errors = [future.exception() for future in futures if future.exception()]
    if errors:
        raise ExceptionGroup(
            f"{len(errors)} of {len(items)} parallel steps failed", errors
        )
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)
