"""Maintenance queries that repair and update stored tables without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, pmod, xxhash64

from snaptrail.functions.rows import fingerprint
from snaptrail.functions.times import GRAINS
from snaptrail.operators.balance import repartition_if_fragmented
from snaptrail.operators.changes import with_grain
from snaptrail.operators.editions import dataset_versions
from snaptrail.operators.joins import union_all
from snaptrail.plans import backfill, merges, retention
from snaptrail.plans.build import build_tables
from snaptrail.plans.models import DailyChangesModel, PeriodChangesModel
from snaptrail.plans.upkeep import dedupe_history, repair_history
from snaptrail.queries.inputs import DataFolder, create_scratch_warehouse
from snaptrail.reports.outlines import project_all_tables
from snaptrail.schema import PAYLOAD_COLUMNS, PROVENANCE_COLUMNS, PROVENANCE_SCHEMA
from snaptrail.scratch import stash
from snaptrail.sources.json_lines import import_lines
from snaptrail.sources.warehouse import Warehouse


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload in place any load that differs from its source export, and return the full history."""
    data = DataFolder(spark, data_dir)
    target = data.warehouse_with_history().history
    repair_history(data.snapshot_rows, target)
    return target.read()


def load_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract loads that no longer match the catalog, and correct the four derived tables.

    Returns each (time, id, flag) combination in the derived tables whose row count changed.
    """
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_with_history()
    build_tables(warehouse.history.read(), warehouse)
    rows_before = stash(project_all_tables(warehouse))
    retention.retract_loads(data.entries, Warehouse(spark, warehouse.location))
    return backfill.diff_row_counts(rows_before, project_all_tables(warehouse))


def history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old days not needed for weekly or monthly changes, and return both tables' rows."""
    warehouse = DataFolder(spark, data_dir).warehouse_with_history()
    retention.archive_history(Warehouse(spark, warehouse.location))
    tables = {
        "history": warehouse.history,
        "archive": warehouse.history_table(retention.ARCHIVE_TABLE),
    }
    return union_all(
        t.read().withColumn("stored_in", lit(name)) for name, t in tables.items()
    )


def history_compact(
    spark: SparkSession, data_dir: str, num_batches: int = 4
) -> DataFrame:
    """Load the history in batches, as a stream would, then compact its files.

    Returns each load's visible and stored row counts, and its file counts before and after.
    """
    warehouse = create_scratch_warehouse(spark)
    source_df = DataFolder(spark, data_dir).history
    history = warehouse.history
    for batch_id in range(num_batches):
        batch_df = source_df.filter(pmod(xxhash64("id"), lit(num_batches)) == batch_id)
        history.append_instalment(
            repartition_if_fragmented(batch_df), "loader", batch_id
        )
    counts_before = stash(retention.count_files(history.read())).toDF(
        *PROVENANCE_COLUMNS, "_", "files_before"
    )
    retention.compact_history(Warehouse(spark, warehouse.location))

    stored_rows = spark.read.schema(PROVENANCE_SCHEMA).parquet(history.path)
    counts_after = retention.count_files(stored_rows).toDF(
        *PROVENANCE_COLUMNS, "stored_rows", "files_after"
    )
    payload_count = count_distinct(fingerprint(source_df, PAYLOAD_COLUMNS)).alias(
        "payload_count"
    )
    visible_counts = (
        history.read()
        .groupBy(*PROVENANCE_COLUMNS)
        .agg(count("*").alias("row_count"), payload_count)
    )
    report = visible_counts.join(counts_after, list(PROVENANCE_COLUMNS)).join(
        counts_before, list(PROVENANCE_COLUMNS)
    )
    return report.select(
        *visible_counts.columns, "stored_rows", "files_before", "files_after"
    )


def history_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one load per day and one row per dataset; quarantine the rest."""
    warehouse = create_scratch_warehouse(spark)
    clean_table = warehouse.history_table("clean_history")
    quarantine = warehouse.history_table("rejected_history")
    dedupe_history(DataFolder(spark, data_dir).history, clean_table, quarantine)
    return clean_table.read()


def history_merge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge another instance's history from JSON Lines and return each load's row counts."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_with_history()
    incoming = import_lines(data.result_lines, warehouse.table("rejected_lines"))
    return merges.merge_history(incoming.drop("line_id"), warehouse.history)


def history_to_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily snapshots into a table with one row per dataset version."""
    table = create_scratch_warehouse(spark).table("dataset_versions")
    table.replace(dataset_versions(DataFolder(spark, data_dir).history))
    return table.read()


def lifecycle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a lifecycle table with one row per dataset, then upsert only the next load's rows."""
    data = DataFolder(spark, data_dir)
    table = create_scratch_warehouse(spark).table("dataset_lifecycle")
    merges.upsert_lifecycle(data.history, table)
    merges.upsert_lifecycle(data.pending_rows(), table)
    return table.read()


def current_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the latest load, merge in the latest daily snapshot, and return each id's action."""
    data = DataFolder(spark, data_dir)
    mirror = create_scratch_warehouse(spark).table("current_catalog")
    merges.initialize_mirror(data.history, mirror)
    return merges.merge_into_mirror(data.entries, data.snapshot_rows, mirror)


def daily_diff_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily table, backfill it with the next load's rows, and return the corrections."""
    data = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    build_tables(data.history, warehouse, [DailyChangesModel()])

    patch = backfill.compute_daily_patch(
        data.history.unionByName(data.pending_rows()), warehouse
    )
    corrections = backfill.get_row_count_corrections(patch)
    patch.apply()
    return corrections


def period_diff_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `daily_diff_backfill`, but for the weekly and monthly tables."""
    data = DataFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    period_models = [PeriodChangesModel(grain) for grain in GRAINS]
    build_tables(data.history, warehouse, [DailyChangesModel(), *period_models])

    backfill.compute_daily_patch(
        data.history.unionByName(data.pending_rows()), warehouse
    ).apply()
    corrections = []
    for model in period_models:
        patch = backfill.compute_period_patch(warehouse, model)
        corrections.append(
            with_grain(backfill.get_direction_corrections(patch), model.grain)
        )
        patch.apply()
    return union_all(corrections)
