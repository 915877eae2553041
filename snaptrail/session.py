"""SparkSession setup for these jobs. Any other session gives the same results or a clear error."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each task handles few snapshots, so it can use concurrent writers instead of sorting its rows.
    # This exceeds `balance.FILES_PER_TASK` because loads with the same timestamp get separate files.
    OPEN_FILES_SETTING: "32",
    # Builds, graph iterations and micro-batches reuse more plans than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, opening files and listing folders cost far less than Spark's defaults assume.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def open_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("snaptrail").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        for key, value in LOCAL_SETTINGS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
