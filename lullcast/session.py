"""SparkSession creation, scoped config overrides and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings improve performance and file interoperability; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Time series expand about 10x when read; account for that in broadcast size estimates.
    "spark.sql.sources.fileCompressionFactor": "10",
    # For the same reason, even a few megabytes are worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The default cache size of 100 generated classes causes recompilation in long-lived sessions.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the INT96 default this has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up unreferenced checkpoints, which would otherwise accumulate in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Make writes from other applications visible in warehouse views within a minute.
    "spark.sql.metadataCacheTTLSeconds": "60",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to its active overrides, newest first, followed by the original value.
_setting_overrides: dict[tuple[SparkSession, str], list[str]] = {}
_SETTINGS_LOCK = Lock()


def build_session(
    app_name: str = "lullcast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings and restore the previous values on exit.

    Overrides are visible to all threads sharing the session, so use this only for performance
    tuning. If contexts overlap across threads, a setting is restored when the last one exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_setting(spark, key, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _SETTINGS_LOCK:
        current = spark.conf.get(key)
        if current != value:
            spark.conf.set(key, value)
        values = _setting_overrides.setdefault((spark, key), [current])
        values.insert(0, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            values.remove(value)
            if len(values) == 1:
                del _setting_overrides[spark, key]
            if values[0] != value:
                spark.conf.set(key, values[0])


def single_listing_job(spark: SparkSession) -> AbstractContextManager[None]:
    """Run partition discovery in one job instead of the default job per zone and task per day."""
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    parallelism = str(spark.sparkContext.defaultParallelism)
    return temporary_settings(
        spark, {f"{prefix}.threshold": "4", f"{prefix}.parallelism": parallelism}
    )


def coalesced_small_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Read hundreds of small files per task instead of the default 32."""
    return temporary_settings(spark, {"spark.sql.files.openCostInBytes": "256k"})


def parallel_small_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Avoid coalescing small partitions, since file count dominates the cost of small writes."""
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    return temporary_settings(spark, {min_size_key: "1k"})


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Use concurrent output writers to skip the sort when a task writes to only a few partitions."""
    return temporary_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "8"})


def copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Avoid a shuffle when both sides are co-partitioned on a subset of the join keys."""
    return temporary_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs to make use of idle cores.

    Returns their results in order. A failure is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
