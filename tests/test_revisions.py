"""Tests for history repair, retraction, archiving and compaction, with failures injected after writes."""

from contextlib import contextmanager
from uuid import uuid4

import pytest

from snaptrail.files import CommitLog
from snaptrail.operators.changes import daily_diff, period_diff
from snaptrail.operators.lifecycle import entity_lifecycle
from snaptrail.plans import retention
from snaptrail.plans.build import build_tables
from snaptrail.plans.models import DailyChangesModel, PeriodChangesModel
from snaptrail.plans.sync import sync
from snaptrail.plans.upkeep import repair_history
from snaptrail.queries.upkeep import history_compact
from snaptrail.sources.history_table import PartitionedTable
from snaptrail.sources.warehouse import Warehouse
from tests.hostile_tables import generate_edge_case_rows, write_tables
from tests.support import (
    to_multiset,
    list_parquet_files,
    connect_duckdb,
    entries_of,
    create_exports_df,
    create_history_df,
    load,
)


class Stopped(Exception):
    pass


@contextmanager
def stopping_after(writes):
    """Interrupt a job by raising `Stopped` after the given number of data or commit log writes."""
    completed_writes = []

    def with_failure_injection(write):
        def write_and_count(*args):
            completed_writes.append(write(*args))
            if len(completed_writes) == writes:
                raise Stopped

        return write_and_count

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            PartitionedTable, "write", with_failure_injection(PartitionedTable.write)
        )
        patch.setattr(CommitLog, "add", with_failure_injection(CommitLog.add))
        yield


def concat_sorted_ids(df):
    return "".join(sorted(row.id for row in df.collect()))


@pytest.mark.parametrize("writes, seen", [(1, "axx"), (2, "abcd")])
def test_repair_is_atomic_for_readers(spark, warehouse, writes, seen):
    warehouse.history.append(create_history_df(spark, load("03-01", "a")))
    for batch_id in range(2):
        warehouse.history.append_instalment(
            create_history_df(spark, load("03-02", "x")), "stream", batch_id
        )
    exports = create_exports_df(spark, load("03-01", "ab"), load("03-02", "cd"))

    with stopping_after(writes):
        repair_history(exports, warehouse.history)
    assert concat_sorted_ids(warehouse.history.read()) == seen
    repair_history(exports, warehouse.history)
    assert concat_sorted_ids(warehouse.history.read()) == "abcd"


def test_repair_is_visible_to_sql_readers(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), f"test_{uuid4().hex}")
    warehouse.history.append(create_history_df(spark, load("03-13 02:30:00.25", "x")))
    repair_history(
        create_exports_df(spark, load("03-13 02:30:00.25", "ab")), warehouse.history
    )
    warehouse.history.append(create_history_df(spark, load("03-14", "c")))
    assert (
        concat_sorted_ids(spark.table(f"{warehouse.namespace}.dataset_history"))
        == "abc"
    )


def test_incremental_build_detects_repair_with_unchanged_row_count(spark, warehouse):
    models = [DailyChangesModel(), PeriodChangesModel("week")]
    warehouse.history.append(
        create_history_df(spark, load("03-01", "ab"), load("03-02", "ax"))
    )
    build_tables(warehouse.history.read(), warehouse, models)
    repair_history(create_exports_df(spark, load("03-02", "ab")), warehouse.history)
    for name in build_tables(
        warehouse.history.read(), warehouse, models, incremental=True
    ):
        assert warehouse.table(name).read().isEmpty()


@pytest.mark.parametrize("writes", [2, 3])
def test_interrupted_retraction_completes_on_retry_and_allows_reload(
    spark, warehouse, writes
):
    valid_loads = [load("03-02", "ab"), load("03-09", "bc")]
    stale_loads = [load("03-01", "z"), load("03-09 09:00", "yy")]
    warehouse.history.append(create_history_df(spark, *valid_loads, *stale_loads))
    build_tables(warehouse.history.read(), warehouse)
    entries = entries_of(spark, "03-02", "03-09", "03-09 09:00")
    with stopping_after(writes):
        retention.retract_loads(entries, warehouse)
    retention.retract_loads(entries, warehouse)

    expected = create_history_df(spark, *valid_loads)
    assert to_multiset(warehouse.history.read()) == to_multiset(expected)
    assert to_multiset(warehouse.table("entity_lifecycle").read()) == to_multiset(
        entity_lifecycle(expected)
    )
    for name in ("daily_diff", "weekly_diff", "monthly_diff"):
        assert dict(warehouse.table(name).read()[["id", "is_added"]].collect()) == {
            "a": 0,
            "c": 1,
        }
    quarantined_df = (
        warehouse.history_table(retention.QUARANTINE_TABLE)
        .read()
        .select("id", "status")
    )
    assert to_multiset(quarantined_df) == {("z", "unlisted"): 1, ("y", "superseded"): 2}

    sync(
        entries_of(spark, "03-01"),
        create_exports_df(spark, *stale_loads),
        warehouse.history,
        execute=True,
    )
    assert concat_sorted_ids(warehouse.history.read()) == "abbcz"


@pytest.mark.parametrize("writes", [1, 2])
def test_archiving_preserves_period_diffs_and_prevents_reload(spark, warehouse, writes):
    days = [
        "01-01",
        "01-26",
        "01-27",
        "01-28",
        "01-31",
        "02-01",
        "02-02",
        "02-03",
        "02-04",
    ]
    history = create_history_df(
        spark, *(load(day, dataset_id) for day, dataset_id in zip(days, "abcdefghi"))
    )
    warehouse.history.append(history)
    with stopping_after(writes):
        retention.archive_history(warehouse, recent_days=2)
    assert concat_sorted_ids(warehouse.history.read()) == "abcdefghi"

    assert [retention.archive_history(warehouse, 2).count() for _ in range(2)] == [3, 0]
    assert concat_sorted_ids(warehouse.history.read()) == "bdeghi"
    assert (
        concat_sorted_ids(warehouse.history_table(retention.ARCHIVE_TABLE).read())
        == "acf"
    )
    before = daily_diff(history)
    after = daily_diff(warehouse.history.read())
    assert all(
        to_multiset(period_diff(before, grain))
        == to_multiset(period_diff(after, grain))
        for grain in ("week", "month")
    )
    assert (
        sync(entries_of(spark, *days), create_exports_df(spark), warehouse.history).size
        == 0
    )


@pytest.mark.parametrize("writes", [1, 2])
def test_interrupted_compaction_preserves_rows_and_completes_on_retry(
    spark, warehouse, writes
):
    warehouse.history.append(create_history_df(spark, load("03-01", "z")))
    for batch_id, dataset_id in enumerate("aab"):
        warehouse.history.append_instalment(
            create_history_df(spark, load("03-02", dataset_id)), "s", batch_id
        )
    with stopping_after(writes):
        retention.compact_history(warehouse)
    assert concat_sorted_ids(warehouse.history.read()) == "aabz"

    assert all(orphan.is_removed for orphan in retention.compact_history(warehouse))
    files = list_parquet_files(warehouse.location)
    assert len(files) == 2
    assert (
        retention.compact_history(warehouse) == []
        and list_parquet_files(warehouse.location) == files
    )
    warehouse.history.append_instalment(
        create_history_df(spark, load("03-02", "b")), "s", 2
    )
    assert concat_sorted_ids(warehouse.history.read()) == "aabz"


@pytest.mark.parametrize(
    "tables", [generate_edge_case_rows(seed=1), {}], ids=["hostile", "empty"]
)
def test_compaction_stores_each_load_once_in_a_single_file(spark, tmp_path, tables):
    folder = write_tables(tmp_path, **tables)
    expected = connect_duckdb(folder).sql(
        """SELECT snapshot_hash, snapshot_tag, snapshot_ts, count(*), count(DISTINCT h), count(*), 1
        FROM dataset_history AS h GROUP BY ALL"""
    )
    assert to_multiset(
        history_compact(spark, folder).drop("files_before")
    ) == to_multiset(expected.fetchall())
