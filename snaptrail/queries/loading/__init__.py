"""Queries that load snapshots into the history table."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snaptrail.plans.sync import (
    ExportFailedError,
    load_until_caught_up,
    get_ledger_after_load,
    plan_sync,
    sync,
)
from snaptrail.queries.inputs import DataFolder, create_scratch_warehouse
from snaptrail.schema import PROVENANCE_COLUMNS
from snaptrail.sources.listings import get_latest_entries

log = logging.getLogger(__name__)


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load: append the missing daily snapshots and return the full history."""
    data = DataFolder(spark, data_dir)
    target = data.warehouse_with_history().history
    sync(data.entries, data.snapshot_rows, target, execute=True)
    return target.read()


def initial_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the namespace and history table, then load every daily snapshot."""
    data = DataFolder(spark, data_dir)
    target = create_scratch_warehouse(
        spark, namespace=f"snaptrail_{uuid4().hex}"
    ).history
    target.create()
    sync(data.entries, data.snapshot_rows, target, execute=True)
    return target.read()


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new history from every tagged, exported snapshot, not just one per day."""
    data = DataFolder(spark, data_dir)
    target = create_scratch_warehouse(spark).history
    sync(data.entries, data.snapshot_rows, target, execute=True, daily=False)
    return target.read()


def sync_from_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots from the latest valid JSON catalog response and return the updated ledger."""
    data = DataFolder(spark, data_dir)
    entries = get_latest_entries(data.responses)
    target = data.warehouse_with_history().history
    return get_ledger_after_load(
        sync(entries, data.snapshot_rows, target, execute=True), target
    )


def sync_capped(
    spark: SparkSession, data_dir: str, max_snapshots: int | None = 5
) -> DataFrame:
    """Load up to `max_snapshots` pending snapshots, oldest first, and return the updated ledger."""
    data = DataFolder(spark, data_dir)
    target = data.warehouse_with_history().history
    plan = sync(
        data.entries,
        data.snapshot_rows,
        target,
        execute=True,
        max_snapshots=max_snapshots,
    )
    return get_ledger_after_load(plan, target)


def sync_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every tagged snapshot, not just one per day, and return the updated ledger."""
    data = DataFolder(spark, data_dir)
    target = data.warehouse_with_history().history
    plan = sync(data.entries, data.snapshot_rows, target, execute=True, daily=False)
    return get_ledger_after_load(plan, target)


def sync_until_caught_up(
    spark: SparkSession, data_dir: str, max_snapshots: int = 5
) -> DataFrame:
    """Repeat capped loads until one adds nothing, and return what each run planned and added."""
    data = DataFolder(spark, data_dir)
    target = data.warehouse_with_history().history
    return load_until_caught_up(data.entries, data.snapshot_rows, target, max_snapshots)


def sync_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load that stops at a failed export, then resume it in a second run.

    Returns each initially pending snapshot with the run that loaded it and its final row count.
    """
    data = DataFolder(spark, data_dir)
    pending_snapshots = plan_sync(data.entries, data.history).snapshots
    target = data.warehouse_with_history().history
    try:
        sync(
            data.entries,
            data.snapshot_rows,
            target,
            execute=True,
            export_tasks=data.export_tasks,
        )
    except ExportFailedError as exc:
        log.error("The first run failed. %s", exc)
    resumed_snapshots = sync(
        data.entries, data.snapshot_rows, target, execute=True
    ).snapshots
    row_counts = target.read().groupBy("snapshot_hash", "snapshot_tag").count()
    return (
        pending_snapshots.join(
            resumed_snapshots.withColumn("run_no", lit(2)),
            list(PROVENANCE_COLUMNS),
            "left",
        )
        .join(row_counts, ["snapshot_hash", "snapshot_tag"], "left")
        .selectExpr(
            *PROVENANCE_COLUMNS,
            "if(count IS NULL, NULL, ifnull(run_no, 1)) AS loaded_in_run",
            "ifnull(count, 0) AS row_count",
        )
    )
