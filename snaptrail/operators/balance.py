"""Shuffles that balance row counts across tasks, even when many rows are duplicates.

Adaptive query execution sizes partitions by compressed bytes. Duplicate rows compress to almost
nothing, so it would coalesce millions of them into one task. These shuffles use row counts instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from snaptrail.operators.joins import broadcast_if_small, union_all
from snaptrail.scratch import stash

ROWS_PER_TASK = 500_000
CHUNK_ROWS = 10_000
# Rows with at most this many copies are expanded without a shuffle.
MAX_COPIES_WITHOUT_SHUFFLE = 16
# A task can write this many files concurrently. For more, it has to sort its rows.
FILES_PER_TASK = 24
# Below this many rows per file, a shuffle is cheaper than writing so many small files.
MIN_FILE_ROWS = 2_000
# Beyond this many scans, letting a sort spill is cheaper than another scan.
MAX_SCANS = 8


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with the number of occurrences of each in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def estimate_task_count(df: DataFrame, n_rows: int | None) -> int:
    """Return the number of tasks for `n_rows`, at least one per core.

    Falls back to `spark.sql.shuffle.partitions` if the row count is unknown.
    """
    spark = df.sparkSession
    if n_rows is None:
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        n_tasks = -(-n_rows // ROWS_PER_TASK)
    return max(n_tasks, spark.sparkContext.defaultParallelism)


def get_copy_stats(counts_df: DataFrame) -> tuple[int, int]:
    """Return the sum and maximum of `copies` in a table materialised with `stash`."""
    return tuple(
        counts_df.selectExpr("ifnull(sum(copies), 0)", "ifnull(max(copies), 0)").first()
    )


def expand_copies(
    counts_df: DataFrame, n_rows: int | None = None, max_copies: int | None = None
) -> DataFrame:
    """Repeat each row `copies` times, splitting large counts into chunks across tasks.

    The shuffle is skipped if `max_copies`, from `get_copy_stats`, shows that all counts are small.
    """
    columns = [name for name in counts_df.columns if name != "copies"]
    chunks = counts_df.filter("copies > 0").selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {CHUNK_ROWS}L)) AS _chunk"
    )
    if max_copies is None or max_copies > MAX_COPIES_WITHOUT_SHUFFLE:
        chunks = chunks.repartition(
            estimate_task_count(counts_df, n_rows), *columns, "_chunk"
        )
    explode_expr = (
        f"explode(sequence(1L, least({CHUNK_ROWS}L, copies - _chunk))) AS _copy"
    )
    return chunks.selectExpr("*", explode_expr).select(*columns)


def sort_with_salt(
    df: DataFrame, order: Sequence[Column | str], n_tasks: int | None = None
) -> DataFrame:
    """Sort `df`, salting with the source partition id so that equal keys can span partitions."""
    return (
        _with_task_id(df)
        .repartitionByRange(n_tasks or estimate_task_count(df, None), *order, "_task")
        .sortWithinPartitions(*order)
        .drop("_task")
    )


def repartition_if_fragmented(
    df: DataFrame, partition_col: str = "snapshot_ts"
) -> DataFrame:
    """Prepare `df` for a write partitioned by non-null `partition_col`, shuffling only if needed.

    Rows are normally clustered by snapshot and can be written without a shuffle. Scanning only
    `partition_col` detects whether they are interleaved instead. Even then, the shuffle is skipped
    if the output files would be large enough: several tasks scan each input split, each filtering
    to a subset of partition values that it can write concurrently. Only heavily fragmented input is
    shuffled, with large output partitions spread across several tasks.
    """
    file_row_counts = (
        _with_task_id(df.select(partition_col)).groupBy("_task", partition_col).count()
    )
    n_files, n_rows, n_tasks, n_partitions = file_row_counts.agg(
        count("*"),
        F.sum("count"),
        approx_count_distinct("_task"),
        approx_count_distinct(partition_col),
    ).first()
    if n_files - n_partitions <= FILES_PER_TASK * n_tasks:
        return df
    if n_rows >= MIN_FILE_ROWS * n_files:
        return union_all(
            map(df.where, _build_scan_filters(file_row_counts, partition_col))
        )
    # Assign partitions to writers in order, since hashing would put several large ones on one writer.
    n_writers = 4 * estimate_task_count(df, n_rows // 2)
    writer_share = F.sum("count") / n_rows * n_writers
    preceding_window = Window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    allocations = file_row_counts.groupBy(partition_col).agg(
        writer_share.alias("_share")
    )
    allocations = allocations.withColumn(
        "_first", zeroifnull(F.sum("_share").over(preceding_window))
    )
    return (
        _with_task_id(df)
        .join(broadcast_if_small(stash(allocations)), partition_col)
        .repartitionById(n_writers, expr("int(_first + _task % ceil(_share))"))
        .select(*df.columns)
    )


def _build_scan_filters(df: DataFrame, partition_col: str) -> list[Column]:
    """Return one filter per scan, dividing the values of `partition_col` among them.

    Each scan gets at most `FILES_PER_TASK` values, unless that would exceed `MAX_SCANS` scans.
    """
    key = xxhash64(partition_col)
    max_keys = MAX_SCANS * FILES_PER_TASK
    keys = sorted(value for [value] in df.select(key).distinct().take(max_keys + 1))
    if len(keys) > max_keys:
        return [pmod(key, lit(MAX_SCANS)) == i for i in range(MAX_SCANS)]
    n_scans = -(-len(keys) // FILES_PER_TASK)
    bounds = (keys[len(keys) * i // n_scans] for i in range(1, n_scans))
    scan_id = sum(((key >= bound).cast("int") for bound in bounds), lit(0))
    return [scan_id == i for i in range(n_scans)]


def _with_task_id(df: DataFrame) -> DataFrame:
    """Add the Spark partition id as `_task`. Unlike a random salt, it is stable across retries."""
    return df.withColumn("_task", spark_partition_id())
