"""Overwrite individual partitions of a Parquet table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from snaptrail.session import OPEN_FILES_SETTING, SETTINGS

# Each open Parquet writer buffers a row group in memory, plus a page and a dictionary per column.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.dictionary.page.size": 256 << 10,
}


def write_partitions(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Write `df` with dynamic partition overwrite, leaving all other partitions unchanged.

    Spark writes to a staging directory and moves each partition into place once the whole job has
    succeeded, so each partition appears atomically and the write is idempotent.

    By default a task sorts its rows first and spills to disk if they exceed its memory. To avoid
    this, concurrent file writers are enabled unless the session already sets its own limit. The
    setting is not restored, because a write planned by another thread may rely on it.
    """
    conf = df.sparkSession.conf
    conf.set(
        OPEN_FILES_SETTING, conf.get(OPEN_FILES_SETTING, SETTINGS[OPEN_FILES_SETTING])
    )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**_SMALL_BUFFER_OPTIONS).partitionBy(*partition_by).parquet(
        folder, compression="zstd"
    )


def write_empty_partition(
    template_df: DataFrame, folder: str, partition_spec: Mapping[str, object]
) -> None:
    """Truncate one partition, which the dynamic overwrite in `write_partitions` cannot do.

    Values in `partition_spec` must be dates, timestamps or plain words, formatted the way Spark
    casts them to strings.
    """
    segments = (
        f"{column}={value}".replace(":", "%3A")
        for column, value in partition_spec.items()
    )
    template_df.drop(*partition_spec).limit(0).write.mode("overwrite").parquet(
        "/".join([folder, *segments])
    )
