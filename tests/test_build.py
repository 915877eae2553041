"""Tests for warehouse table builds, table replacement, user-defined models and vacuum."""

from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from snaptrail.plans.build import build_tables
from snaptrail.plans.models import DailyChangesModel, SqlModel
from snaptrail.plans.vacuum import vacuum
from snaptrail.queries.derived import vacuum_old_versions
from snaptrail.queries.inputs import DataFolder
from snaptrail.queries.plain_sql import load_plain_sql
from snaptrail.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    configured,
    list_parquet_files,
    connect_duckdb,
    create_history_df,
    load,
    local_path,
)

SORT_COLUMNS_BY_TABLE = {
    "entity_lifecycle": ["domain", "name"],
    "daily_diff": ["id"],
    "monthly_diff": ["id"],
    "weekly_diff": ["id"],
}


def test_output_files_are_sorted_with_nulls_last(spark, data_root, warehouse):
    history = DataFolder(spark, str(data_root / "sf0.01")).history
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert build_tables(history, warehouse) == list(SORT_COLUMNS_BY_TABLE)
    for name, columns in SORT_COLUMNS_BY_TABLE.items():
        sort_keys = [
            (
                path.parent.name,
                *((row[column] is None, row[column]) for column in columns),
            )
            for path in sorted(list_parquet_files(warehouse.table(name).folder))
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert len(sort_keys) > 100
        assert sort_keys == sorted(sort_keys)


def test_rebuild_fully_overwrites_table(spark, warehouse):
    for second_day in ("03-02", "03-03", "03-04"):
        history = create_history_df(spark, load("03-01", "a"), load(second_day, "ab"))
        with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            build_tables(history, warehouse, [DailyChangesModel()])
    assert [row.day.day for row in warehouse.table("daily_diff").read().collect()] == [
        4
    ]


def test_failed_replace_keeps_previous_version_readable(spark, warehouse):
    numbers = warehouse.table("numbers")
    numbers.replace(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        numbers.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "lost").isNull())
        )
    assert numbers.read().count() == 3
    numbers.replace(numbers.read().filter("id > 0"))
    assert sorted(numbers.read().collect()) == [(1,), (2,)]


def test_namespace_exposes_current_table_version_to_sql(spark, tmp_path):
    namespace = f"test_{uuid4().hex}"
    numbers = Warehouse(spark, str(tmp_path), namespace).table("numbers")
    numbers.replace(spark.range(3))
    numbers.replace(spark.range(2).selectExpr("id", "'x' AS kind"), partition_by="kind")
    assert sorted(spark.table(f"{namespace}.numbers").collect()) == [(0, "x"), (1, "x")]

    other_warehouse = Warehouse(spark, str(tmp_path / "elsewhere"), namespace)
    with pytest.raises(ValueError, match="use another namespace"):
        other_warehouse.table("numbers").replace(spark.range(9))
    assert spark.table(f"{namespace}.numbers").count() == 2


@pytest.mark.parametrize(
    "name", ["../outside", "a/b", "", "_progress", "Dataset_History"]
)
def test_rejects_unsafe_or_reserved_table_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_sql_models_can_read_history_and_upstream_models(spark, warehouse, tmp_path):
    model_path = tmp_path / "marked.sql"
    model_path.write_text(
        "WITH x AS (SELECT id FROM ids) SELECT id || '{}' AS mark FROM x;\n"
    )
    ids_model = SqlModel(
        "ids", "SELECT DISTINCT id FROM dataset_history -- one row each"
    )
    build_tables(
        create_history_df(spark, load("03-01", "aab")),
        warehouse,
        [ids_model, model_path],
    )
    assert sorted(warehouse.table("marked").read().collect()) == [("a{}",), ("b{}",)]
    assert not spark.catalog.tableExists("ids")


def test_missing_or_empty_model_file_fails_before_any_table_is_built(
    spark, warehouse, tmp_path
):
    (tmp_path / "empty.sql").write_text(" \n")
    for name, error in [("missing.sql", FileNotFoundError), ("empty.sql", ValueError)]:
        with pytest.raises(error, match=name):
            build_tables(
                create_history_df(spark),
                warehouse,
                [DailyChangesModel(), tmp_path / name],
            )
    assert warehouse.table_names() == []


def test_vacuum_removes_only_superseded_versions(spark, warehouse):
    warehouse.history.append(create_history_df(spark, load("01-01", "a")))
    numbers = warehouse.table("numbers")
    numbers.replace(spark.range(5))
    numbers.replace(spark.range(2))
    active_files = list_parquet_files(numbers.folder) | list_parquet_files(
        warehouse.history.path
    )

    [stale_dir] = vacuum(Warehouse(spark, str(local_path(warehouse.location))))
    assert stale_dir.is_removed and stale_dir.size > 0
    assert list_parquet_files(warehouse.location) == active_files
    assert vacuum(warehouse) == []
    assert numbers.read().count() == 2


def test_vacuum_reports_but_keeps_directories_from_previous_runs(
    spark, warehouse, monkeypatch
):
    warehouse.table("numbers").replace(spark.range(5))
    monkeypatch.setattr("snaptrail.files._own_folders", set())
    next_run_warehouse = Warehouse(spark, warehouse.location)
    next_run_warehouse.table("numbers").replace(spark.range(2))
    (local_path(warehouse.history.path) / ".spark-staging-killed").mkdir(parents=True)

    stale_dirs = vacuum(next_run_warehouse)
    assert [stale_dir.table_name for stale_dir in stale_dirs] == [
        "numbers",
        "dataset_history",
    ]
    for stale_dir in stale_dirs:
        assert not stale_dir.is_removed and local_path(stale_dir.folder).exists()


def test_vacuum_after_rebuild_retains_only_current_rows(spark, data_root):
    report = vacuum_old_versions(spark, str(data_root / "sf0.001")).collect()
    expected = (
        connect_duckdb(data_root / "sf0.001")
        .sql(load_plain_sql("build_tables"))
        .fetchall()
    )
    assert to_multiset(row[:3] for row in report) == to_multiset(
        (row[0], row[1], row[1]) for row in expected
    )
    assert all(row.bytes_freed > 0 for row in report)
