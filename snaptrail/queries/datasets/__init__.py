"""Queries on dataset presence, edits and lifetimes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.operators import snapshots
from snaptrail.operators.calendar import filter_history_since
from snaptrail.queries.inputs import DataFolder
from snaptrail.reports import datasets, edits, retention


def presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every continuous interval during which a dataset was listed."""
    return datasets.presence_spells(DataFolder(spark, data_dir).history)


def deleted_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deleted datasets and when each deletion was first observed."""
    return datasets.deleted_datasets(DataFolder(spark, data_dir).history)


def confirmed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily change log that counts a removal only after three observed days of absence."""
    return datasets.confirmed_changes(DataFolder(spark, data_dir).history)


def flapping_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return datasets that repeatedly disappear and reappear, so that the feed can mute them."""
    return datasets.flapping_datasets(DataFolder(spark, data_dir).history)


def link_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stale links of renamed or moved datasets, each with its redirect target."""
    return datasets.link_redirects(DataFolder(spark, data_dir).history)


def update_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's update frequency and whether it is overdue."""
    return datasets.update_cadence(DataFolder(spark, data_dir).history)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly cohort of new datasets still listed at each later week's end."""
    return retention.cohort_retention(DataFolder(spark, data_dir).history)


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long new datasets stay listed, treating those still listed as right-censored."""
    return retention.survival_curve(DataFolder(spark, data_dir).history)


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edit to a dataset's text fields, with the old and new values."""
    return edits.field_changes(DataFolder(spark, data_dir).history)


def column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: dataset columns that were added, dropped or changed type."""
    return edits.column_changes(DataFolder(spark, data_dir).history)


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON columns of each dataset's latest row into typed columns."""
    return edits.flatten_payload(DataFolder(spark, data_dir).history)


def catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalog as of the start of each month (time travel)."""
    return snapshots.get_catalog_at_month_starts(DataFolder(spark, data_dir).history)


def snapshot_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids added, removed or edited between the first and last snapshots after the cutoff."""
    recent_history = filter_history_since(DataFolder(spark, data_dir).history)
    first_ts, last_ts = recent_history.agg(
        F.min("snapshot_ts"), F.max("snapshot_ts")
    ).first()
    return snapshots.compare_snapshots(recent_history, first_ts, last_ts)
