"""Tests for streaming jobs: late data, restarts and micro-batch replay."""

import json
import os
import time
from functools import partial

import pytest

from snaptrail.operators.changes import daily_diff
from snaptrail.plans.sync import sync
from snaptrail.plans.vacuum import vacuum
from snaptrail.schema import HISTORY_SCHEMA
from snaptrail.sources.listings import RESPONSE_SCHEMA, TAGS_FIELD
from snaptrail.sources.warehouse import Warehouse
from snaptrail.streaming.arrivals import watch, read_snapshot_stream
from snaptrail.streaming.live_tables import (
    StreamingChanges,
    StreamingDomainCounts,
    StreamingLifecycle,
)
from snaptrail.streaming.loading import (
    DailySnapshotRequester,
    SnapshotLoader,
    BufferedSnapshotLoader,
)
from snaptrail.streaming.state import ShardedState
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
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


def deliver(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def run_and_replay_last_batch(warehouse, start_query):
    """Run a job, then replay its last batch as if it had crashed just before the checkpoint commit."""
    start_query().awaitTermination()
    [commits_dir] = local_path(warehouse.location).glob("_progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)
    query = start_query()
    query.awaitTermination()
    replay_progress = query.recentProgress[0]
    assert (
        replay_progress.batchId == last_batch_id
        and "addBatch" in replay_progress.durationMs
    )


def test_snapshot_spanning_restart_is_fully_loaded_exactly_once(
    spark, warehouse, inbox
):
    warehouse.history.append(create_history_df(spark, load("03-01", "q")))
    get_entries = partial(entries_of, spark, "03-01", "03-02", "03-02 09:00")
    loader = SnapshotLoader(warehouse)
    for batch_rows in (load("03-02", "aa") + load("03-01", "x"), load("03-02", "a")):
        deliver(create_exports_df(spark, batch_rows, load("03-02 09:00", "x")), inbox)
        run_and_replay_last_batch(
            warehouse,
            lambda: loader.start(read_snapshot_stream(spark, inbox), get_entries),
        )
    expected = create_history_df(spark, load("03-01", "q"), load("03-02", "aaa"))
    assert to_multiset(warehouse.history.read()) == to_multiset(expected)


def test_rows_arriving_before_snapshot_is_selected_are_not_lost(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "in box"
    inbox.mkdir()

    def start_loader(*entries):
        loader = SnapshotLoader(Warehouse(spark, warehouse.location))
        get_entries = partial(entries_of, spark, *entries)
        return loader.start(read_snapshot_stream(spark, str(inbox)), get_entries)

    early_rows = load("03-02", "abc") + load("03-03 09:00", "e") + load("03-04", "g")
    deliver(create_exports_df(spark, early_rows), str(inbox))
    run_and_replay_last_batch(warehouse, partial(start_loader, "03-03", "03-03 09:00"))
    assert warehouse.history.read().isEmpty()

    deliver(
        create_exports_df(spark, load("03-02", "d"), load("03-03 09:00", "f")),
        str(inbox),
    )
    run_and_replay_last_batch(warehouse, partial(start_loader, "03-02", "03-03 09:00"))
    # The last catalog entry arrives without a new input file.
    snapshot_times = ["03-02", "03-03 09:00", "03-04"]
    run_and_replay_last_batch(warehouse, partial(start_loader, *snapshot_times))

    batch_history = warehouse.history_table("in_one_go")
    sync(
        entries_of(spark, *snapshot_times),
        spark.read.parquet(str(inbox)),
        batch_history,
        execute=True,
    )
    assert batch_history.read().count() == 7
    assert to_multiset(warehouse.history.read()) == to_multiset(batch_history.read())


def test_running_loader_ingests_file_with_old_modification_time(
    spark, warehouse, inbox, tmp_path
):
    deliver(create_exports_df(spark, load("03-02", "a")), inbox)
    deliver(create_exports_df(spark, load("03-01", "b")), str(tmp_path / "archive"))
    [old_file] = (tmp_path / "archive").glob("*.parquet")
    os.utime(old_file, (time.time() - 400 * 86_400,) * 2)

    loader = SnapshotLoader(warehouse)
    get_entries = partial(entries_of, spark, "03-01", "03-02")
    query = loader.start(
        read_snapshot_stream(spark, inbox), get_entries, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        os.link(old_file, f"{inbox}/old.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.id for row in loader.read().collect()) == ["a", "b"]


def test_rows_are_buffered_until_catalog_entry_arrives(
    spark, warehouse, inbox, tmp_path
):
    catalog_dir = str(tmp_path / "catalog")
    loader = BufferedSnapshotLoader(warehouse)

    def run_batch(rows, *entries):
        deliver(create_exports_df(spark, rows), inbox)
        deliver(entries_of(spark, *entries), catalog_dir)
        schema = entries_of(spark).schema
        streams = read_snapshot_stream(spark, inbox), watch(spark, catalog_dir, schema)
        run_and_replay_last_batch(warehouse, lambda: loader.start(*streams))
        states = sorted(loader.read().collect())
        return [(row.status, row.rows_received, row.rows_loaded) for row in states]

    early_rows = load("03-01", "aa") + load("03-03", "x")
    assert run_batch(early_rows, "03-02") == [("waiting", 2, 0), ("waiting", 1, 0)]
    untagged_entry = (make_image_hash("03-03"), "soon", [])
    assert run_batch(
        load("03-01", "b") + load("03-02", "c"), "03-01", "03-02", untagged_entry
    ) == [
        ("loaded", 3, 3),
        ("loaded", 1, 1),
        ("untagged", 1, 0),
    ]

    run_batch(load("03-03", "y"))
    expected = create_history_df(spark, load("03-01", "aab"), load("03-02", "c"))
    assert to_multiset(warehouse.history.read()) == to_multiset(expected)
    assert spark.read.parquet(f"{warehouse.location}/waiting_loader_waiting").isEmpty()


def test_late_rows_update_dates_and_retract_published_changes(spark, warehouse, inbox):
    job = StreamingChanges(warehouse, grains=["month"])

    def run_batch(*loads):
        deliver(create_history_df(spark, *loads), inbox)
        run_and_replay_last_batch(
            warehouse, lambda: job.start(watch(spark, inbox, HISTORY_SCHEMA))
        )
        expected = daily_diff(spark.read.parquet(inbox)).dropna().distinct()
        assert to_multiset(job.read()) == to_multiset(expected)
        monthly_changes = job.read_periods().collect()
        return sorted(
            (row.id, row.period_start.month, row.is_added) for row in monthly_changes
        )

    assert run_batch(load("02-01", "ab"), load("03-01", "acc")) == [
        ("b", 3, False),
        ("c", 3, True),
    ]
    assert run_batch(
        load("03-01", "b"), load("02-10", [None]), load("02-20", "abc")
    ) == [("c", 2, True)]


def test_exists_in_latest_becomes_false_without_new_row_for_id(spark, warehouse, inbox):
    job = StreamingLifecycle(warehouse)
    for rows, exists_in_latest in [
        (load("03-01", "a"), True),
        (load("03-02", [None]), False),
    ]:
        deliver(create_history_df(spark, rows), inbox)
        run_and_replay_last_batch(
            warehouse, lambda: job.start(watch(spark, inbox, HISTORY_SCHEMA))
        )
        assert job.read().select("id", "exists_in_latest").collect() == [
            ("a", exists_in_latest)
        ]


def test_duplicate_in_later_batch_increments_row_count_but_not_dataset_count(
    spark, warehouse, inbox
):
    job = StreamingDomainCounts(warehouse)
    for rows in (
        load("03-01", "ab") + load("03-02", "a"),
        load("03-01 09:00", ["a", None]),
    ):
        deliver(create_history_df(spark, rows), inbox)
        run_and_replay_last_batch(
            warehouse, lambda: job.start(watch(spark, inbox, HISTORY_SCHEMA))
        )
    assert job.read().orderBy("day").collect() == [
        (parse_timestamp("03-01").date(), None, 4, 1, 2),
        (parse_timestamp("03-02").date(), None, 1, 0, 1),
    ]


def test_tag_request_uses_earliest_listing_even_if_it_arrives_late(
    spark, warehouse, inbox
):
    job = DailySnapshotRequester(warehouse)

    def run_batch(response_id, fetched_at, *nodes):
        images = [
            {
                "imageHash": image_hash,
                "created": created,
                TAGS_FIELD: {"nodes": [{"tag": tag * 15}]},
            }
            for image_hash, created, tag in nodes
        ]
        body = json.dumps({"data": {"images": {"nodes": images}}})
        deliver(
            table(
                spark,
                RESPONSE_SCHEMA,
                [(response_id, parse_timestamp(fetched_at), body)],
            ),
            inbox,
        )
        run_and_replay_last_batch(
            warehouse, lambda: job.start(watch(spark, inbox, RESPONSE_SCHEMA))
        )
        requests = job.read().collect()
        return sorted(
            (row.snapshot_tag[0], row.snapshot_hash, row.response_id)
            for row in requests
        )

    noon = "2022-03-01T12:00:00"
    assert run_batch(
        1, "03-05", (None, noon, "a"), ("2", noon, "c"), ("2", noon, "b")
    ) == [("b", "2", 1)]
    assert run_batch(2, "03-02", ("3", noon, "b"), ("4", "never", "d")) == [
        ("b", "2", 1)
    ]
    assert run_batch(3, "03-03", ("3", noon, "b")) == [("b", "3", 3)]


@pytest.fixture
def touched_by(spark, warehouse, monkeypatch):
    """Provide a function that runs a batch and returns the shards read and the partitions written."""
    shards_read = set()
    original_read = ShardedState.read

    def spy_read(*args):
        state_df = original_read(*args)
        shards_read.update(path.split("/")[-2] for path in state_df.inputFiles())
        return state_df

    def run_batch(job, rows, batch_id):
        existing_files = list_parquet_files(warehouse.location)
        with monkeypatch.context() as patch:
            patch.setattr(ShardedState, "read", spy_read)
            job.add_batch(create_history_df(spark, rows), batch_id)
        new_files = list_parquet_files(warehouse.location) - existing_files
        return shards_read, {path.parent.name.split()[0] for path in new_files}

    return run_batch


def test_small_batch_after_many_batches_reads_and_writes_only_its_day_shard(
    spark, warehouse, touched_by
):
    job = StreamingDomainCounts(warehouse)
    days = [f"03-{n % 25 + 1:02}" for n in range(50)]
    for batch_id, day in enumerate(days):
        job.add_batch(create_history_df(spark, load(day, "aab")), batch_id)
    # One file per day in each of the two tables, plus the files replaced by the last batch.
    assert len(list_parquet_files(warehouse.location)) == 52

    shards_read, partitions_written = touched_by(job, load("03-07", "c"), 50)
    assert shards_read == partitions_written == {"shard=2022-03-07"}
    assert job.read().filter("datasets = 3").collect() == [
        (parse_timestamp("03-07").date(), None, 7, 0, 3)
    ]
    assert [orphan.is_removed for orphan in vacuum(warehouse)] == [True, True]
    assert job.read().count() == 25


def test_small_batch_updates_only_its_own_and_adjacent_days(
    spark, warehouse, touched_by
):
    job = StreamingChanges(warehouse, grains=())
    job.add_batch(
        create_history_df(spark, *(load(f"03-{day:02}", "ab") for day in range(1, 30))),
        0,
    )
    shards_read, partitions_written = touched_by(job, load("03-07", "c"), 1)
    assert shards_read == {f"shard=2022-03-0{day}" for day in (6, 7, 8)}
    assert partitions_written == {
        "shard=2022-03-07",
        "day=2022-03-07",
        "day=2022-03-08",
    }


def test_small_batch_updates_only_its_id_bucket(spark, warehouse, touched_by):
    job = StreamingLifecycle(warehouse)
    job.add_batch(create_history_df(spark, load("03-01", map(str, range(500)))), 0)
    shards_read, partitions_written = touched_by(job, load("03-02", "7"), 1)
    assert shards_read == partitions_written and len(shards_read) == 1
    assert dict(job.read().groupBy("exists_in_latest").count().collect()) == {
        True: 1,
        False: 499,
    }
