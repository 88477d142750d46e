"""SparkSession setup with defaults tuned for gatebook jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# None of these settings are required; the library also runs in any other session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # 1 MB of shuffled aggregates is many rows, so window functions would get too few tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Each sort and aggregate in a task first zeroes a memory page, which defaults to up to 64 MB.
    "spark.buffer.pageSize": "2m",
    # Streaming state is kept for the whole season, so it should not have to fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Initializing ICU case mappings blocks an executor's tasks for seconds; use the JVM's instead.
    "spark.sql.icu.caseMappings.enabled": "false",
    # No job adds classes to its session, and a class loader per session slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark sends listeners a plan description after every stage; the default is slow to render.
    "spark.sql.ui.explainMode": "simple",
    # A refresh generates far more than the default 100 classes and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("gatebook").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. Overlapping blocks restore only what they changed."""
    previous_values = {
        key: old for key, new in settings.items() if (old := spark.conf.get(key)) != new
    }
    for key in previous_values:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)
