"""Data quality checks for the catalog, loads and scrapes."""

from pyspark.sql import DataFrame, SparkSession

from snaptrail.operators.quality import compute_load_quality, reconcile_loads
from snaptrail.queries.inputs import DataFolder
from snaptrail.reports import audits


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why the next load will include or skip each snapshot in the catalog."""
    data = DataFolder(spark, data_dir)
    return audits.audit_catalog(data.entries, data.history, data.snapshot_rows)


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each load is current, unlisted, retagged or superseded in the catalog."""
    data = DataFolder(spark, data_dir)
    return audits.audit_ledger(data.entries, data.history)


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, duplicates and invalid timestamps in each load."""
    return compute_load_quality(DataFolder(spark, data_dir).history)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loads against their source exports to find incomplete or duplicated loads."""
    data = DataFolder(spark, data_dir)
    return reconcile_loads(data.history, data.snapshot_rows)


def short_scrape_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose scrape is much smaller than recent ones and would publish false removals."""
    return audits.detect_short_scrapes(DataFolder(spark, data_dir).history)
