"""Lineage queries that link related datasets and portals."""

from pyspark.sql import DataFrame, SparkSession

from snaptrail.queries.inputs import DataFolder
from snaptrail.reports import lineage


def republish_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that belong to a single dataset that was deleted and republished."""
    return lineage.republish_groups(DataFolder(spark, data_dir).history)


def addition_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify additions as new, re-added, copies of listed datasets or replacing removed ones."""
    return lineage.classify_additions(DataFolder(spark, data_dir).history)


def derived_view_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source dataset of every chart, map or filter, and whether it is still listed."""
    return lineage.resolve_view_roots(DataFolder(spark, data_dir).history)


def domain_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group portals that are connected by renames, dataset moves or shared listings."""
    return lineage.portal_families(DataFolder(spark, data_dir).history)
