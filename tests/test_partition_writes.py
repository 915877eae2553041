"""Tests that partitioned writes stream rows to files with bounded memory in any Spark session."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id, struct

from snaptrail.operators import balance
from snaptrail.operators.balance import (
    FILES_PER_TASK,
    MAX_SCANS,
    repartition_if_fragmented,
)
from snaptrail.sources.exports import export_by_snapshot
from snaptrail.sources.history_table import HistoryTable
from snaptrail.sources.partitions import write_partitions
from tests.support import to_multiset, list_parquet_files

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def plain(spark):
    """Return a session with Spark's default concurrent writer setting."""
    session = spark.newSession()
    session.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    return session


def test_append_opens_output_files_before_input_is_exhausted(plain, tmp_path):
    num_loads = FILES_PER_TASK + 2

    def wait_for_output_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(tmp_path.rglob("*.parquet"))) < num_loads:
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds its rows back")
            time.sleep(0.1)

    # Two of the snapshot timestamps have two loads each.
    source_df = plain.range(50_000, numPartitions=1).selectExpr(
        "id",
        "'hash' AS snapshot_hash",
        f"string(id % {num_loads}) AS snapshot_tag",
        f"make_timestamp_ntz(2022, 3, 1, 0, id % {num_loads} % {FILES_PER_TASK}, 0) AS snapshot_ts",
    )
    history = HistoryTable(plain, str(tmp_path / "history"))
    history.append(source_df.mapInArrow(wait_for_output_files, source_df.schema))
    assert to_multiset(history.read()) == to_multiset(source_df)


def test_write_preserves_explicit_max_concurrent_writers_setting(plain, tmp_path):
    plain.conf.set(MAX_CONCURRENT_WRITERS_KEY, "0")
    write_partitions(
        plain.range(4).selectExpr("id", "id % 2 AS part"), str(tmp_path), ["part"]
    )
    assert plain.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"


@pytest.mark.parametrize("snapshots, scans", [(70, 3), (96, 4), (400, MAX_SCANS)])
def test_repartition_scales_task_count_with_snapshot_count(
    spark, monkeypatch, snapshots, scans
):
    monkeypatch.setattr(balance, "MIN_FILE_ROWS", 1)
    interleaved_df = spark.range(4_000, numPartitions=4)
    interleaved_df = interleaved_df.selectExpr(
        "id", f"nullif(id % {snapshots}, 0) AS snapshot"
    )
    repartitioned_df = repartition_if_fragmented(interleaved_df, "snapshot")
    assert to_multiset(repartitioned_df) == to_multiset(interleaved_df)
    snapshots_per_task = repartitioned_df.groupBy(spark_partition_id()).agg(
        count_distinct(struct("snapshot"))
    )
    file_counts = [count for _, count in snapshots_per_task.collect()]
    assert len(file_counts) == 4 * scans and sum(file_counts) == 4 * snapshots
    assert scans == MAX_SCANS or max(file_counts) <= FILES_PER_TASK


def test_export_uses_concurrent_writers_and_small_row_groups(plain, tmp_path):
    source_df = plain.range(400_000, numPartitions=1).selectExpr(
        "sha2(string(id), 512) AS id", "'007' AS snapshot_hash"
    )
    export_by_snapshot(source_df, str(tmp_path))
    [metadata] = map(pq.read_metadata, list_parquet_files(str(tmp_path)))
    row_groups = map(metadata.row_group, range(metadata.num_row_groups))
    assert metadata.num_rows == 400_000
    assert (
        max(row_group.column(0).total_compressed_size for row_group in row_groups)
        < 10 << 20
    )
    assert int(plain.conf.get(MAX_CONCURRENT_WRITERS_KEY)) > FILES_PER_TASK
