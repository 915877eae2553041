"""Read files as a stream and process the micro-batches with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from snaptrail.scratch import scratch_scope
from snaptrail.sources.snapshot_files import build_file_schema, reject_incomplete_files

# Split a backlog into micro-batches of this size to limit the work lost if the query stops.
MAX_BATCH_BYTES = 1 << 40


def watch(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files in `folder`, with a soft limit of `max_batch_bytes` per trigger."""
    return (
        spark.readStream.schema(schema)
        # By default Spark skips files that are a week older than the newest one.
        .option("maxFileAge", "36500d")
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(folder)
    )


def read_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream snapshot files. A file that is missing a payload column fails its micro-batch."""
    return reject_incomplete_files(watch(spark, folder, build_file_schema()))


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID, resuming from the checkpoint.

    The query stops once it has caught up, unless `trigger_interval` is set, e.g. to `10 minutes`.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", checkpoint_location)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
