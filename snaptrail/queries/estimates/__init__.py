"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from snaptrail.queries.inputs import DataFolder, create_scratch_warehouse
from snaptrail.reports import sketches


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily catalog staleness as percentiles of the time since the last update."""
    return sketches.age_quantiles(DataFolder(spark, data_dir).history)


def approx_day_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the similarity of catalog membership for each pair of observed days."""
    return sketches.day_overlap(DataFolder(spark, data_dir).history)


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent keywords per month."""
    return sketches.frequent_keywords(DataFolder(spark, data_dir).history)


def approx_distinct_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct dataset counts per portal, week and month from stored daily sketches."""
    table = create_scratch_warehouse(spark).table("daily_sketches")
    table.replace(sketches.daily_sketches(DataFolder(spark, data_dir).history))
    return sketches.distinct_datasets(table.read())
