"""Queries on the service's snapshot catalog and how it compares with the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains

from snaptrail.functions.times import timestamp_to_date
from snaptrail.operators import ledger
from snaptrail.operators.catalog import resolve_catalog
from snaptrail.plans.sync import plan_sync
from snaptrail.queries.inputs import DataFolder, create_scratch_warehouse
from snaptrail.sources.listings import scan_responses
from snaptrail.sources.snapshot_files import read_snapshot


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the saved JSON listings into snapshot and tag rows, quarantining failed responses."""
    rejected_table = create_scratch_warehouse(spark).table("rejected_responses")
    return scan_responses(DataFolder(spark, data_dir).responses, rejected_table)


def catalog_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tagged snapshot with its long tag and parsed creation time."""
    return resolve_catalog(DataFolder(spark, data_dir).entries)


def catalog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first tagged snapshot of each day."""
    daily_snapshots = resolve_catalog(DataFolder(spark, data_dir).entries, daily=True)
    return daily_snapshots.select(timestamp_to_date().alias("day"), "*")


def snapshot_scan(spark: SparkSession, data_dir: str, tag: str = "latest") -> DataFrame:
    """Read the snapshot tagged `tag` directly from the source files, using its hash."""
    data = DataFolder(spark, data_dir)
    tagged_entries = data.entries.filter(array_contains("tags", tag))
    return read_snapshot(spark, data.path("snapshot_rows"), tagged_entries)


def loaded_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load ledger: the snapshots in the history, oldest first."""
    return ledger.get_loaded_snapshots(DataFolder(spark, data_dir).history)


def load_plan(
    spark: SparkSession, data_dir: str, max_snapshots: int | None = None
) -> DataFrame:
    """Dry-run the load and return the pending snapshots, oldest first."""
    data = DataFolder(spark, data_dir)
    return ledger.with_load_order(
        plan_sync(data.entries, data.history, max_snapshots).snapshots
    )


def load_plan_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load limited to the five oldest pending snapshots."""
    return load_plan(spark, data_dir, max_snapshots=5)


def sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of how far the history lags behind the catalog's daily snapshots."""
    data = DataFolder(spark, data_dir)
    return ledger.sync_status(resolve_catalog(data.entries, daily=True), data.history)
