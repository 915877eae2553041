"""Helpers for passing data to later Spark jobs or Python tasks with low disk and memory usage."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from snaptrail.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def stage(df: DataFrame, codec: str = "zstd") -> DataFrame:
    """Write `df` to the shared scratch directory, delete its shuffle files, and read it back."""
    return _materialize(df, new_scratch_path(df.sparkSession, "stage"), codec)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute`, then delete any intermediate tables it staged."""
    path = new_scratch_path(spark, "stage")
    with scratch_scope(spark):
        return _materialize(compute(), path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each write in the block, without waiting for a later GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python tasks to 4 MB, unless the session already sets a limit.

    The default is 64 MB, and each task holds several copies off-heap. The setting does not affect
    results. It is not restored, because an operator's result may be evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _materialize(df: DataFrame, path: str, codec: str = "zstd") -> DataFrame:
    spark = df.sparkSession
    with freeing_shuffles(spark):
        df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)
