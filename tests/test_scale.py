"""Scalability tests for large, skewed data: physical plans and fallbacks above size thresholds."""

import re
from datetime import timedelta
from itertools import product
from random import Random
from statistics import median
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from snaptrail.operators import balance, sequences, sieve
from snaptrail.operators.balance import (
    CHUNK_ROWS,
    expand_copies,
    repartition_if_fragmented,
    sort_with_salt,
)
from snaptrail.operators.calendar import filter_history_since
from snaptrail.operators.changes import daily_diff
from snaptrail.operators.joins import (
    join_skewed_lookup,
    join_many_to_many,
    filter_by_keys,
)
from snaptrail.operators.ledger import get_loaded_snapshots, add_provenance
from snaptrail.operators.lifecycle import entity_lifecycle
from snaptrail.operators.picking import (
    compute_entity_bounds,
    get_latest_rows,
    prefilter_rows_at_bound,
)
from snaptrail.operators.sequences import exact_median, with_previous_time
from snaptrail.plans import retention
from snaptrail.plans.build import build_tables
from snaptrail.plans.models import LifecycleModel
from snaptrail.plans.sync import plan_sync
from snaptrail.queries.inputs import DataFolder
from snaptrail.queries.plain_sql import load_plain_sql
from snaptrail.reports.portals import portal_moves
from snaptrail.scratch import discard, scratch_scope, get_shared_folder, stash
from snaptrail.sources.history_table import HistoryTable
from tests.support import (
    parse_timestamp,
    to_multiset,
    configured,
    list_parquet_files,
    connect_duckdb,
    create_history_df,
    load,
    local_path,
    losing_shuffle_files,
    table,
)

# Make Spark plan as if every table were too large to broadcast or to fit in one task.
LARGE_DATASET_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_DATASET_CONF):
        yield


@pytest.fixture
def data(spark, data_root):
    return DataFolder(spark, str(data_root / "sf0.01"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_daily_diff_reads_two_columns_and_avoids_sort_merge_join(data, plan_of):
    plan = plan_of(daily_diff(data.history))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<id:string,snapshot_ts:timestamp_ntz>"
    ]
    assert not re.search("SortMergeJoin|Window|Python", plan)


def test_load_pushes_down_snapshot_filter_and_avoids_shuffle(data, plan_of):
    plan = plan_of(
        add_provenance(
            data.snapshot_rows, plan_sync(data.entries, data.history).snapshots
        )
    )
    assert re.search(r"PushedFilters: \[.*In\(snapshot_hash", plan)
    assert not re.search(r"\bExchange", plan)


def test_time_filter_prunes_history_partitions(spark, warehouse, plan_of):
    warehouse.history.append(
        create_history_df(spark, load("01-01", "a"), load("03-01", "b"))
    )
    recent_df = filter_history_since(warehouse.history.read())
    assert re.search(
        r"PartitionFilters: \[.*snapshot_ts#\d+ > 2022-01-01", plan_of(recent_df)
    )


def test_write_repartitions_only_fragmented_snapshots(data, warehouse):
    partitioned_df = data.history.repartition(8, "snapshot_ts")
    assert repartition_if_fragmented(partitioned_df, "snapshot_ts") is partitioned_df
    warehouse.history.append(
        repartition_if_fragmented(data.history.repartition(8, "id"))
    )
    assert (
        len(list_parquet_files(warehouse.location))
        == get_loaded_snapshots(data.history).count()
    )


def test_repartition_splits_skewed_snapshot_across_tasks(spark):
    mixed_df = spark.range(64_000, numPartitions=32).selectExpr(
        "greatest(id % 200, 100) AS snapshot"
    )
    repartitioned_df = repartition_if_fragmented(mixed_df, "snapshot")
    assert repartitioned_df is not mixed_df and to_multiset(
        repartitioned_df
    ) == to_multiset(mixed_df)
    assert get_max_partition_fraction(repartitioned_df) < 0.2


def test_mixed_snapshots_skip_shuffle_when_output_files_are_large_enough(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 50_000)
    mixed_df = spark.range(800_000, numPartitions=4).selectExpr(
        "id", "id % 80 AS snapshot"
    )
    result_df = repartition_if_fragmented(mixed_df, "snapshot")
    checksum_exprs = ["count(*)", "bit_xor(xxhash64(id, snapshot))"]
    assert "Exchange" not in plan_of(result_df)
    assert (
        result_df.selectExpr(*checksum_exprs).first()
        == mixed_df.selectExpr(*checksum_exprs).first()
    )
    assert get_max_partition_fraction(result_df) < 0.1
    assert (
        result_df.select(spark_partition_id(), "snapshot").distinct().count() == 4 * 80
    )


def test_repartition_distributes_snapshots_evenly(spark, monkeypatch):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 1_000)
    mixed_df = spark.range(70_000, numPartitions=8).selectExpr("id % 70 AS snapshot")
    repartitioned_df = repartition_if_fragmented(mixed_df, "snapshot")
    assert to_multiset(repartitioned_df) == to_multiset(mixed_df)
    assert get_max_partition_fraction(repartitioned_df) <= 1 / 70


def test_compaction_uses_one_task_per_load_without_shuffle(
    spark, warehouse, plan_of, monkeypatch
):
    df = create_history_df(spark, *(load(f"03-0{day}", "ab") for day in range(1, 6)))
    for batch_id in range(2):
        warehouse.history.append_instalment(df, "stream", batch_id)
    partition_counts = []
    original_replace = HistoryTable.replace_loads

    def spy_replace_loads(history, loads, merged_df, **kwargs):
        assert "Exchange" not in plan_of(merged_df)
        partition_counts.append(merged_df.rdd.getNumPartitions())
        original_replace(history, loads, merged_df, **kwargs)

    monkeypatch.setattr(HistoryTable, "replace_loads", spy_replace_loads)
    monkeypatch.setattr(retention, "LOADS_PER_REVISION", 3)
    retention.compact_history(warehouse)
    assert (
        partition_counts == [3, 2] and len(list_parquet_files(warehouse.location)) == 5
    )
    assert to_multiset(warehouse.history.read()) == to_multiset(df.union(df))


def test_hot_key_duplicates_are_expanded_and_sorted_in_parallel(spark):
    copies = {"hot": 40 * CHUNK_ROWS + 1, "a": 1, "b": 0}
    counts_df = table(spark, "id STRING, copies BIGINT", copies.items())
    expanded_df = expand_copies(counts_df)
    assert dict(expanded_df.groupBy("id").count().collect()) == {
        "hot": 40 * CHUNK_ROWS + 1,
        "a": 1,
    }
    uniform_fraction = 1 / min(spark.sparkContext.defaultParallelism, 8)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": True}):
        assert (
            get_max_partition_fraction(sort_with_salt(expanded_df, ["id"]))
            < 3 * uniform_fraction
        )


def test_lifecycle_uses_skew_join_for_hot_id(spark, plan_of):
    hot_records = ({"id": "hot", "name": str(n)} for n in range(20_000))
    history = create_history_df(
        spark, load("03-01", ["hot", *map(str, range(50))]), load("03-02", hot_records)
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, skew_conf):
        lifecycle_df = entity_lifecycle(history)
        assert lifecycle_df.toArrow().num_rows == 20_050
        assert "skew=true" in plan_of(lifecycle_df)


def test_payload_is_shuffled_only_for_join_and_sort(data, plan_of):
    plan = plan_of(
        sort_with_salt(entity_lifecycle(data.history), LifecycleModel().order)
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert sum("description" in columns for columns in exchange_inputs) == 2


def test_lifecycle_repartitions_only_ids_with_join_fan_out(spark):
    first_load = load("03-01", ["hot"] * 30_000 + ["a"] * 2)
    last_load = load(
        "03-02", ["a", *({"id": "hot", "name": name} for name in "uvwxyz")]
    )
    lifecycle_df = entity_lifecycle(create_history_df(spark, first_load, last_load))
    assert dict(lifecycle_df.groupBy("id").count().collect()) == {
        "hot": 180_000,
        "a": 2,
    }
    assert get_max_partition_fraction(lifecycle_df) < 3 / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_build_task_count_scales_with_row_count(data, warehouse, monkeypatch):
    monkeypatch.setattr("snaptrail.operators.balance.ROWS_PER_TASK", 12)
    LifecycleModel().build(data.history, warehouse)
    output_table = warehouse.table(LifecycleModel().name)
    assert (
        output_table.read().count() / len(list_parquet_files(output_table.folder)) < 15
    )


@pytest.mark.parametrize("days", [70, 1_000])
def test_prefiltered_rows_per_id_do_not_grow_with_history_length(
    spark, monkeypatch, days
):
    monkeypatch.setattr(sieve, "FREE_BLOCKS", 1)
    num_ids = 2_000
    history = (
        spark.range(num_ids * days)
        .selectExpr(f"id % {num_ids} AS id", f"int(id DIV {num_ids}) AS day")
        .filter(f"id % 2 = 0 OR day <= pmod(hash(id), {days})")
        .selectExpr(
            "id", "CAST(date_add('2022-01-02', day) AS TIMESTAMP_NTZ) AS snapshot_ts"
        )
    )
    assert (
        num_ids
        <= prefilter_rows_at_bound(
            history, stash(compute_entity_bounds(history)), "last_seen"
        ).count()
        < 1.1 * num_ids
    )


def test_many_to_many_join_distributes_key_skewed_on_both_sides(spark):
    source_df = stash(
        spark.range(2_010).selectExpr("greatest(id, 1999) AS key", "id AS source")
    )
    target_df = stash(
        spark.range(500, 2_005).selectExpr("greatest(id, 1999) AS key", "id AS target")
    )
    checksum_exprs = ["count(*)", "bit_xor(xxhash64(key, source, target))"]
    expected = source_df.join(target_df, "key").selectExpr(*checksum_exprs).first()
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": True}):
        for joined_df in (
            join_many_to_many(source_df, target_df, ["key"]),
            join_many_to_many(target_df, source_df, ["key"]),
        ):
            assert joined_df.selectExpr(*checksum_exprs).first() == expected
            assert get_max_partition_fraction(joined_df) < 0.2


def test_portal_moves_handles_id_with_thousands_of_domains(spark):
    before, after = (
        [{"id": "a", "domain": f"{prefix}{n}"} for n in range(1_200)] for prefix in "xy"
    )
    moves_df = portal_moves(
        create_history_df(spark, load("03-01", before), load("03-02", after))
    )
    assert moves_df.groupBy("datasets", "source_gone").count().collect() == [
        (1, True, 1_200**2)
    ]


def test_salted_lookup_join_distributes_hot_key(spark):
    skewed_df = spark.range(9_000).selectExpr("id", "if(id < 6000, 0, id) AS key")
    lookup_df = spark.range(8_000).selectExpr("id AS key", "-id AS answer")
    joined_df = join_skewed_lookup(
        skewed_df, lookup_df, "key", table_rows=10**9, how="left"
    )
    assert to_multiset(joined_df) == to_multiset(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert get_max_partition_fraction(joined_df) < 0.2


def test_filter_by_keys_falls_back_to_join_for_large_key_list(spark, monkeypatch):
    monkeypatch.setattr("snaptrail.operators.joins.FILTER_VALUES", 3)
    df = spark.range(10).selectExpr("-id AS other", "id")
    assert to_multiset(filter_by_keys(df, spark.range(5, 50), "id")) == to_multiset(
        (-n, n) for n in range(5, 10)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(data):
    df = data.history.select("id", "snapshot_ts").distinct()
    keys_df = stash(df.groupBy("id").agg(F.max("snapshot_ts").alias("snapshot_ts")))
    filtered_rows = to_multiset(sieve.sieve(df, keys_df, ["id", "snapshot_ts"]))
    assert filtered_rows >= to_multiset(keys_df)
    assert len(filtered_rows) - keys_df.count() < 0.05 * df.count()


def test_latest_rows_are_unchanged_with_undersized_bloom_filter(data, monkeypatch):
    expected = to_multiset(get_latest_rows(data.history))
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    assert to_multiset(get_latest_rows(data.history)) == expected


def test_previous_time_crosses_hour_and_day_boundaries(spark):
    times = [
        parse_timestamp("03-12") + timedelta(minutes=n)
        for n in sorted(Random(1).sample(range(4000), 200))
    ]
    df = table(spark, "key STRING, time TIMESTAMP_NTZ", product("ab", times))
    expected = [(key, *pair) for key in "ab" for pair in zip(times, [None, *times])]
    assert to_multiset(
        with_previous_time(df, ["key"], "time", "previous")
    ) == to_multiset(expected)


def test_exact_median_avoids_sorting_key_with_a_million_distinct_values(
    spark, monkeypatch
):
    sorted_row_counts = []
    original_sort = sequences._middles_by_sorting

    def counting_sort(values):
        sorted_row_counts.append(values.count())
        return original_sort(values)

    monkeypatch.setattr(sequences, "_middles_by_sorting", counting_sort)
    gaps_df = spark.range(1_000_003).selectExpr(
        "id < 1000000 AS is_hot", "CAST(id * id AS DECIMAL(18, 0)) * 0.000001 AS gap"
    )
    medians = {
        key: float(value)
        for key, value in exact_median(gaps_df, ["is_hot"], "gap").collect()
    }
    assert medians == {True: (499_999**2 + 500_000**2) / 2e6, False: 1_000_001**2 / 1e6}
    assert sorted_row_counts == [3]


@pytest.mark.parametrize("sorted_values", [100, 4], ids=["sorted", "narrowed"])
def test_medians_are_exact(spark, monkeypatch, sorted_values):
    monkeypatch.setattr(sequences, "SORTED_VALUES", sorted_values)
    values = {size: Random(size).choices(range(6), k=size) for size in range(1, 30)}
    pairs = [(key, value) for key in values for value in [*values[key], None]]
    medians_df = exact_median(
        table(spark, "key INT, value INT", pairs), ["key"], "value"
    )
    assert dict(medians_df.collect()) == {key: median(values[key]) for key in values}


def test_build_recovers_from_lost_shuffle_files(spark, data, warehouse):
    with losing_shuffle_files(spark):
        table_names = build_tables(data.history, warehouse)
    for name in table_names:
        expected = connect_duckdb(data.folder).sql(load_plain_sql(name))
        assert to_multiset(warehouse.table(name).read()) == to_multiset(
            expected.fetchall()
        )


def test_stash_writes_to_shared_folder_and_scope_deletes_only_its_own_files(spark):
    unscoped_path = local_path(stash(spark.range(1)).inputFiles()[0])
    with scratch_scope(spark):
        scoped_path = local_path(stash(spark.range(1)).inputFiles()[0])
    assert unscoped_path.is_relative_to(local_path(get_shared_folder(spark)))
    assert unscoped_path.exists() and not scoped_path.exists()


def test_discard_accepts_only_stashed_dataframes(spark, data):
    stashed_df = stash(spark.range(1))
    stashed_path = local_path(stashed_df.inputFiles()[0])
    discard(stashed_df)
    assert not stashed_path.exists()
    with pytest.raises(KeyError):
        discard(data.history)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
