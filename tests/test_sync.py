"""Tests for loading snapshots into the history table."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from snaptrail.plans.sync import ExportFailedError, load_until_caught_up, sync
from snaptrail.schema import HISTORY_SCHEMA
from snaptrail.sources.snapshot_files import (
    MissingColumnsError,
    read_snapshot,
    read_snapshots,
)
from snaptrail.sources.warehouse import Warehouse
from tests.support import (
    parse_timestamp,
    to_multiset,
    list_parquet_files,
    entries_of,
    create_exports_df,
    make_image_hash,
    create_history_df,
    load,
    local_path,
    table,
    make_image_tag,
)

SNAPSHOT_TIMES = ["03-11", "03-12", "03-13 02:30"]
LOADS = [
    load(SNAPSHOT_TIMES[0], "ab"),
    load(SNAPSHOT_TIMES[1], ["a", "a", None]),
    load(SNAPSHOT_TIMES[2], "c"),
]


@pytest.fixture
def entries(spark):
    return entries_of(spark, *SNAPSHOT_TIMES)


@pytest.fixture
def exports(spark):
    return create_exports_df(spark, *LOADS)


def test_sync_defaults_to_dry_run(entries, exports, warehouse):
    plan = sync(entries, exports, warehouse.history)
    assert (plan.size, plan.first_tag, plan.last_tag) == (
        3,
        make_image_tag(SNAPSHOT_TIMES[0]),
        make_image_tag(SNAPSHOT_TIMES[2]),
    )
    assert not local_path(warehouse.location).exists()


def test_sync_is_idempotent(spark, entries, exports, warehouse):
    sync(entries, exports, warehouse.history, execute=True)
    files = list_parquet_files(warehouse.location)
    assert sync(entries, exports, warehouse.history, execute=True).size == 0
    assert list_parquet_files(warehouse.location) == files
    assert to_multiset(warehouse.history.read()) == to_multiset(
        create_history_df(spark, *LOADS)
    )


def test_retagged_snapshot_is_appended_without_replacing_original_load(
    spark, exports, warehouse
):
    warehouse.history.append(
        create_history_df(spark, load(SNAPSHOT_TIMES[0], "z", snapshot_tag="older tag"))
    )
    sync(entries_of(spark, SNAPSHOT_TIMES[0]), exports, warehouse.history, execute=True)
    assert sorted(row.id for row in warehouse.history.read().collect()) == [
        "a",
        "b",
        "z",
    ]


def test_capped_runs_converge_when_empty_snapshot_stays_pending(
    spark, exports, warehouse
):
    runs_df = load_until_caught_up(
        entries_of(spark, "03-10", *SNAPSHOT_TIMES),
        exports,
        warehouse.history,
        max_snapshots=3,
    )
    rows_added_df = runs_df.orderBy("run_no", "snapshot_ts").select(
        "run_no", "rows_added"
    )
    assert rows_added_df.collect() == [(1, 0), (1, 2), (1, 3), (2, 0), (2, 1), (3, 0)]
    assert to_multiset(warehouse.history.read()) == to_multiset(
        create_history_df(spark, *LOADS)
    )


def test_failed_export_aborts_sync_after_loading_older_snapshots(
    spark, entries, exports, warehouse
):
    statuses = ["FAILURE", "REVOKED", None, "SUCCESS"]
    tasks_df = table(
        spark,
        "task_id STRING, snapshot_hash STRING, started TIMESTAMP_NTZ, status STRING",
        [
            (
                str(n),
                make_image_hash(SNAPSHOT_TIMES[1]),
                parse_timestamp("04-01"),
                status,
            )
            for n, status in enumerate(statuses)
        ],
    )
    with pytest.raises(ExportFailedError, match=make_image_tag(SNAPSHOT_TIMES[1])):
        sync(entries, exports, warehouse.history, execute=True, export_tasks=tasks_df)
    assert to_multiset(warehouse.history.read()) == to_multiset(
        create_history_df(spark, LOADS[0])
    )
    sync(entries, exports, warehouse.history, execute=True)
    assert to_multiset(warehouse.history.read()) == to_multiset(
        create_history_df(spark, *LOADS)
    )


def test_failed_write_leaves_no_partial_data(spark, entries, warehouse):
    id_expr = when(col("id") < 19, col("id").cast("string")).otherwise(
        raise_error("lost")
    )
    failing_df = spark.range(20, numPartitions=20).select(
        id_expr.alias("id"),
        lit(make_image_hash(SNAPSHOT_TIMES[0])).alias("snapshot_hash"),
    )
    with pytest.raises(Exception, match="lost"):
        sync(entries, failing_df, warehouse.history, execute=True)
    assert not list_parquet_files(warehouse.location)


def test_unparseable_timestamp_fails_before_writing_even_if_already_loaded(
    spark, exports, warehouse
):
    warehouse.history.append(create_history_df(spark, LOADS[0]))
    entries = entries_of(
        spark, SNAPSHOT_TIMES[1], ("h", "soon", [make_image_tag(SNAPSHOT_TIMES[0])])
    )
    with pytest.raises(Exception, match="unreadable creation time"):
        sync(entries, exports, warehouse.history, execute=True, daily=False)
    assert warehouse.history.read().count() == 2


def test_empty_sync_creates_empty_table_with_schema(spark, exports, warehouse):
    sync(entries_of(spark), exports, warehouse.history, execute=True)
    assert warehouse.history.read().schema == HISTORY_SCHEMA
    assert warehouse.history.read().isEmpty()


def test_namespace_makes_history_queryable_from_sql(spark, entries, exports, tmp_path):
    namespace = f"test_{uuid4().hex}"
    history = Warehouse(spark, str(tmp_path), namespace).history
    sync(entries, exports, history, execute=True)
    history.create(HISTORY_SCHEMA[1:])
    stored_df = spark.table(f"{namespace}.dataset_history").select(HISTORY_SCHEMA.names)
    assert to_multiset(stored_df) == to_multiset(create_history_df(spark, *LOADS))


def test_create_rejects_folder_with_unrelated_files(spark, warehouse):
    spark.range(1).write.parquet(warehouse.history.path)
    with pytest.raises(FileExistsError):
        warehouse.history.create()


def test_read_fails_when_column_is_missing_from_all_files(spark, exports, tmp_path):
    exports.drop("link").write.parquet(str(tmp_path / "files"))
    with pytest.raises(MissingColumnsError, match="link"):
        read_snapshots(spark, str(tmp_path / "files"))


@pytest.mark.parametrize("column", ["owner", "created_at"])
def test_sync_fails_when_column_is_missing_from_one_snapshot(
    spark, entries, warehouse, tmp_path, column
):
    folder = str(tmp_path / "files")
    create_exports_df(spark, *LOADS[:2]).write.partitionBy("snapshot_hash").parquet(
        folder
    )
    incomplete_df = create_exports_df(spark, LOADS[2]).drop(column)
    incomplete_df.write.mode("append").partitionBy("snapshot_hash").parquet(folder)

    with pytest.raises(
        Exception,
        match=f"{make_image_hash(SNAPSHOT_TIMES[2])} lacks the column {column}",
    ):
        sync(entries, read_snapshots(spark, folder), warehouse.history, execute=True)
    assert not list_parquet_files(warehouse.location)
    complete_df = read_snapshot(spark, folder, make_image_hash(SNAPSHOT_TIMES[1]))
    assert to_multiset(complete_df) == to_multiset(create_exports_df(spark, LOADS[1]))
