"""Tests for the stored results and idempotency of backfills, merges, repair and deduplication."""

from functools import partial
from itertools import permutations

import pytest

from snaptrail.operators.changes import daily_diff, period_diff
from snaptrail.plans import merges
from snaptrail.plans.backfill import compute_daily_patch
from snaptrail.plans.build import build_tables
from snaptrail.plans.models import DailyChangesModel, PeriodChangesModel
from snaptrail.plans.upkeep import dedupe_history, repair_history
from tests.support import (
    parse_timestamp,
    to_multiset,
    list_parquet_files,
    entries_of,
    create_exports_df,
    create_history_df,
    load,
)

MODELS = [DailyChangesModel(), PeriodChangesModel("week"), PeriodChangesModel("month")]
ON_TIME_LOADS = [
    load("01-03", "a"),
    load("01-04", "ab"),
    load("02-01", "ab"),
    load("03-01", "bc"),
]
# This late-arriving snapshot moves all of March's changes into February.
LATE_LOAD = load("02-15", "bc")

update_change_tables = partial(build_tables, incremental=True)


def test_backfill_matches_full_rebuild_and_skips_unaffected_partitions(
    spark, warehouse
):
    update_change_tables(create_history_df(spark, *ON_TIME_LOADS), warehouse, MODELS)
    january_files = {
        path
        for path in list_parquet_files(warehouse.location)
        if "2022-01" in path.parent.name
    }

    history_df = create_history_df(spark, *ON_TIME_LOADS, LATE_LOAD)
    assert {
        f"{day:%m-%d}" for day in compute_daily_patch(history_df, warehouse).periods
    } == {"02-15", "03-01"}
    update_change_tables(history_df, warehouse, MODELS)
    files = list_parquet_files(warehouse.location)
    assert len(january_files) == 3 and january_files < files
    assert to_multiset(warehouse.table("daily_diff").read()) == to_multiset(
        daily_diff(history_df)
    )
    for model in MODELS[1:]:
        rebuilt_df = period_diff(daily_diff(history_df), model.grain)
        assert to_multiset(warehouse.table(model.name).read()) == to_multiset(
            rebuilt_df
        )

    update_change_tables(history_df, warehouse, MODELS)
    assert list_parquet_files(warehouse.location) == files


def test_backfill_interrupted_between_tables_completes_on_next_run(spark, warehouse):
    update_change_tables(
        create_history_df(spark, *ON_TIME_LOADS), warehouse, MODELS[:2]
    )
    history_df = create_history_df(spark, load("01-02", "z"), *ON_TIME_LOADS)
    compute_daily_patch(history_df, warehouse).apply()

    update_change_tables(history_df, warehouse, MODELS[:2])
    rebuilt_df = period_diff(daily_diff(history_df), "week")
    assert to_multiset(warehouse.table("weekly_diff").read()) == to_multiset(rebuilt_df)


def test_lifecycle_upserts_are_commutative_and_idempotent(spark, warehouse):
    early_rows = load("03-01", [{"id": "a", "name": "old"}])
    late_rows = load("03-02", ["a"]) + load("03-03", [None])
    for index, batches in enumerate(permutations([early_rows, late_rows])):
        table = warehouse.table(f"lifecycle_{index}")
        for rows in [*batches, batches[0]]:
            merges.upsert_lifecycle(create_history_df(spark, rows), table)
        stored_df = table.read().select(
            "name", "first_seen", "last_seen", "exists_in_latest"
        )
        assert stored_df.collect() == [
            (None, parse_timestamp("03-01"), parse_timestamp("03-02"), False)
        ]


def test_mirror_syncs_to_latest_non_empty_selected_snapshot(spark, warehouse):
    mirror = warehouse.table("mirror")
    merges.initialize_mirror(
        create_history_df(spark, load("02-28", "z"), load("03-01", "abc")), mirror
    )
    entries = entries_of(spark, "03-02", "03-03")
    exports_df = create_exports_df(
        spark, load("03-02", ["a", {"id": "b", "name": ""}, "d", "d", None])
    )

    def run_merge():
        actions_df = merges.merge_into_mirror(entries, exports_df, mirror)
        return dict(actions_df.select("id", "action").collect())

    assert run_merge() == {
        "a": "unchanged",
        "b": "updated",
        "c": "deleted",
        "d": "inserted",
    }
    assert dict(mirror.read().select("id", "name").collect()) == {
        "a": None,
        "b": "",
        "d": None,
    }
    assert run_merge() == dict.fromkeys("abd", "unchanged")


def test_merge_history_appends_new_loads_only_once(spark, warehouse):
    warehouse.history.append(create_history_df(spark, load("03-01", "a")))
    for _ in range(2):
        incoming_df = create_history_df(spark, load("03-01", "xy"), load("03-02", "bb"))
        merges.merge_history(incoming_df, warehouse.history)
    assert sorted(row.id for row in warehouse.history.read().collect()) == [
        "a",
        "b",
        "b",
    ]


def test_repair_rewrites_only_corrupted_loads(spark, warehouse):
    valid_loads = [
        load("03-01", "ab"),
        load("03-02", "ab"),
        load("03-13 02:30:00.250", "ab"),
    ]
    history_table = warehouse.history
    history_table.append(create_history_df(spark, valid_loads[0], load("03-04", "q")))
    untouched_files = list_parquet_files(history_table.path)
    history_table.append(create_history_df(spark, valid_loads[1] * 2))
    history_table.append_instalment(
        create_history_df(spark, valid_loads[2][:1]), "stream", 0
    )

    assert (
        repair_history(create_exports_df(spark, *valid_loads), history_table).count()
        == 2
    )
    assert to_multiset(history_table.read()) == to_multiset(
        create_history_df(spark, *valid_loads, load("03-04", "q"))
    )
    assert untouched_files < list_parquet_files(history_table.path)
    assert repair_history(
        create_exports_df(spark, *valid_loads), history_table
    ).isEmpty()


@pytest.mark.parametrize("room", [170, 0], ids=["filtered", "filter overfull"])
def test_dedupe_splits_clean_and_rejected_rows_and_is_idempotent(
    spark, warehouse, monkeypatch, room
):
    monkeypatch.setattr("snaptrail.operators.sieve.MAX_KEYS_PER_BLOCK", room)
    newer_record = {"id": "b", "name": "z", "updated_at": parse_timestamp("02-01")}
    history_df = create_history_df(
        spark,
        load("03-01", ["a", "a", "a", {"id": "b", "name": "a"}, newer_record, None]),
        load("03-01 09:00", ["c", None]),
        load("03-02", "ab"),
    )
    clean, rejected, rerun_clean, rerun_rejected = map(
        warehouse.history_table, "clean rejected again none".split()
    )
    dedupe_history(history_df, clean, rejected)

    expected_df = create_history_df(
        spark, load("03-01", ["a", newer_record]), load("03-02", "ab")
    )
    assert to_multiset(clean.read()) == to_multiset(expected_df)
    assert to_multiset(clean.read()) + to_multiset(
        rejected.read().drop("reason")
    ) == to_multiset(history_df)
    reason_counts = dict(rejected.read().groupBy("reason").count().collect())
    assert reason_counts == {"repeated id": 3, "null id": 1, "other load": 2}
    dedupe_history(clean.read(), rerun_clean, rerun_rejected)
    assert (
        to_multiset(rerun_clean.read()) == to_multiset(clean.read())
        and rerun_rejected.read().isEmpty()
    )
