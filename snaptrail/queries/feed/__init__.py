"""Change feed and digest queries for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from snaptrail.plans.sync import sync
from snaptrail.queries.index import run_report
from snaptrail.queries.inputs import DataFolder
from snaptrail.reports import feed


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly changes with each dataset's last title, portal and link."""
    return feed.change_feed(DataFolder(spark, data_dir).history)


def warehouse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the missing snapshots, then return the change feed from the stored warehouse."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_with_history()
    sync(data.entries, data.snapshot_rows, warehouse.history, execute=True)
    return run_report(spark, warehouse.location, "change_feed")


def weekly_domain_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly net changes per portal, distinguishing new datasets from re-added ones."""
    return feed.weekly_digest(DataFolder(spark, data_dir).history)


def monthly_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten portals with the most net changes in each month."""
    return feed.top_portals_by_changes(DataFolder(spark, data_dir).history)


def category_change_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net changes by subject category and asset type, with subtotals."""
    return feed.category_totals(DataFolder(spark, data_dir).history)
