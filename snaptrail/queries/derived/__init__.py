"""Queries that build and store the derived tables."""

import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from snaptrail.functions.times import GRAINS, Grain, timestamp_literal
from snaptrail.operators import calendar, changes, picking
from snaptrail.operators.joins import union_all
from snaptrail.plans import build
from snaptrail.plans.models import (
    DailyChangesModel,
    LifecycleModel,
    PeriodChangesModel,
    compute_coverage,
)
from snaptrail.plans.sync import ExportFailedError
from snaptrail.plans.vacuum import vacuum
from snaptrail.queries.inputs import DataFolder, create_scratch_warehouse
from snaptrail.reports.outlines import (
    project_all_tables,
    summarize_all_tables,
    summarize_rows,
)
from snaptrail.scratch import stash
from snaptrail.sources.warehouse import HISTORY_TABLE, Warehouse

DAILY_TOTALS_MODEL = Path(__file__).parent / "models" / "daily_totals.sql"

log = logging.getLogger(__name__)


def history_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history since the cutoff, which is the input to the derived tables."""
    return calendar.filter_history_since(DataFolder(spark, data_dir).history)


def observation_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed day with the day it is compared against."""
    return calendar.observation_calendar(DataFolder(spark, data_dir).history)


def entity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen and last-seen timestamps per id, including the null id."""
    return picking.compute_entity_bounds(history_since(spark, data_dir))


def entity_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each dataset's latest payload, first/last-seen times and existence flag."""
    return _build_model(DataFolder(spark, data_dir), LifecycleModel())


def daily_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the datasets added or removed between observed days."""
    return _build_model(DataFolder(spark, data_dir), DailyChangesModel())


def weekly_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the net additions and removals of each week."""
    return _build_period_changes(DataFolder(spark, data_dir), "week")


def monthly_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the net additions and removals of each month."""
    return _build_period_changes(DataFolder(spark, data_dir), "month")


def composite_key_diff(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("domain", "id"),
    since: datetime | None = None,
) -> DataFrame:
    """Return the full daily change log keyed by portal and id, to capture moves between portals."""
    return changes.daily_diff(DataFolder(spark, data_dir).history, keys, since)


def build_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four standard tables, and count the rows, ids and true flags stored in each."""
    warehouse = create_scratch_warehouse(spark)
    build.build_tables(DataFolder(spark, data_dir).history, warehouse)
    return summarize_all_tables(warehouse)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load missing snapshots, rebuild, and return the time, id and flag of every derived row."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_with_history()
    build.nightly_refresh(data.entries, data.snapshot_rows, warehouse)
    return project_all_tables(warehouse)


def nightly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `nightly_refresh` on a built warehouse, updating the change tables incrementally."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_with_history()
    build.build_tables(
        data.history, warehouse, [DailyChangesModel(), *map(PeriodChangesModel, GRAINS)]
    )
    build.nightly_refresh(data.entries, data.snapshot_rows, warehouse, incremental=True)
    return project_all_tables(warehouse)


def nightly_recovery(
    spark: SparkSession, data_dir: str, first_run_limit: int = 5
) -> DataFrame:
    """Process a backlog in three nightly runs: one capped, one with a failed export, one normal.

    Returns a summary of the history and each derived table after each run, along with the
    snapshot on which the run failed, if any.
    """
    data = DataFolder(spark, data_dir)
    location = data.warehouse_with_history().location
    reports = []
    failure_options = {"export_tasks": data.export_tasks}
    for night, options in enumerate(
        [failure_options | {"max_snapshots": first_run_limit}, failure_options, {}], 1
    ):
        warehouse = Warehouse(spark, location)
        failed_hash = None
        try:
            build.nightly_refresh(
                data.entries, data.snapshot_rows, warehouse, **options
            )
        except ExportFailedError as exc:
            log.error("Night %d failed. %s", night, exc)
            failed_hash = exc.snapshot_hash
        history_summary = summarize_rows(
            HISTORY_TABLE, warehouse.history.read().selectExpr("id", "false AS flag")
        )
        report = (
            summarize_all_tables(warehouse)
            .union(history_summary)
            .select(
                lit(night).alias("night"),
                "table_name",
                lit(failed_hash).cast("string").alias("stopped_at"),
                *history_summary.columns[1:],
            )
        )
        reports.append(stash(report))
    return union_all(reports)


def custom_model_build(
    spark: SparkSession, data_dir: str, model_file: str | Path = DAILY_TOTALS_MODEL
) -> DataFrame:
    """Build the daily table and a downstream custom SQL model, and return the model's output."""
    warehouse = create_scratch_warehouse(spark)
    history = DataFolder(spark, data_dir).history
    *_, table_name = build.build_tables(
        history, warehouse, [DailyChangesModel(), model_file]
    )
    return warehouse.table(table_name).read()


def vacuum_old_versions(
    spark: SparkSession,
    data_dir: str,
    first_build_before: datetime = datetime(2022, 3, 1),
) -> DataFrame:
    """Build the tables from older rows, rebuild from the full history, and vacuum old versions.

    Returns each table's visible row count, the row count across all its files, and the bytes freed.
    """
    warehouse = create_scratch_warehouse(spark)
    history = DataFolder(spark, data_dir).history
    older_history = history.filter(
        col("snapshot_ts") < timestamp_literal(first_build_before)
    )
    build.build_tables(older_history, warehouse)
    table_names = build.build_tables(history, warehouse)

    vacuum_results = vacuum(Warehouse(spark, warehouse.location))
    removed = [result for result in vacuum_results if result.is_removed]
    reports = []
    for name in table_names:
        table = warehouse.table(name)
        stored_rows = spark.read.schema("id STRING").parquet(
            table.path, recursiveFileLookup=True
        )
        bytes_freed = sum(
            result.size for result in removed if result.table_name == name
        )
        reports.append(
            table.read().select(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                stored_rows.select(count("*")).scalar().alias("stored_rows"),
                lit(bytes_freed).cast("bigint").alias("bytes_freed"),
            )
        )
    return union_all(reports)


def _build_model(
    data: DataFolder, model: LifecycleModel | DailyChangesModel
) -> DataFrame:
    warehouse = create_scratch_warehouse(data.spark)
    model.build(data.history, warehouse)
    return warehouse.table(model.name).read()


def _build_period_changes(data: DataFolder, grain: Grain) -> DataFrame:
    model = PeriodChangesModel(grain)
    warehouse = create_scratch_warehouse(data.spark)
    recent_history = calendar.filter_history_since(data.history)
    observed_days = calendar.Calendar.of(recent_history)
    coverage = compute_coverage(observed_days, warehouse)
    model.build_from(
        changes.compute_distinct_changes(recent_history, observed_days),
        coverage,
        warehouse,
    )
    return warehouse.table(model.name).read()
