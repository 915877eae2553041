"""Queries about the portals that list datasets."""

from pyspark.sql import DataFrame, SparkSession

from snaptrail.queries.inputs import DataFolder
from snaptrail.reports import portals


def domain_size_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portal's size, additions and removals per observed day."""
    return portals.portal_sizes(DataFolder(spark, data_dir).history)


def domain_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each portal was first and last seen, with its past and current dataset counts."""
    return portals.portal_lifecycle(DataFolder(spark, data_dir).history)


def domain_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which an entire portal was missing, and how many datasets returned."""
    return portals.portal_outages(DataFolder(spark, data_dir).history)


def domain_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dataset moves between portals and portal renames."""
    return portals.portal_moves(DataFolder(spark, data_dir).history)


def domain_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how recently each portal's current datasets were updated."""
    return portals.portal_freshness(DataFolder(spark, data_dir).history)


def discovery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between dataset creation and first appearance in the history, per portal."""
    return portals.discovery_lag(DataFolder(spark, data_dir).history)
