"""Predictions from models trained on the history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snaptrail.learning import (
    categories,
    churn_clusters,
    forecast,
    removals,
    scrape_faults,
)
from snaptrail.queries.inputs import DataFolder


def category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a subject category for every dataset, training on the labeled ones."""
    return categories.suggest_categories(DataFolder(spark, data_dir).history)


def domain_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each portal's size thirty days ahead from its growth trend."""
    return forecast.forecast_portal_sizes(DataFolder(spark, data_dir).history)


def scrape_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each portal and day by how likely its changes were caused by a faulty scrape."""
    return scrape_faults.score_scrape_faults(DataFolder(spark, data_dir).history)


def domain_churn_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster portals into four segments by their shares of new, removed and flapping datasets."""
    shares = churn_clusters.churn_shares(DataFolder(spark, data_dir).history)
    return churn_clusters.cluster_portals(shares)


def removal_risk(
    spark: SparkSession, data_dir: str, split_date: date = date(2022, 3, 1)
) -> DataFrame:
    """Return five-week removal probability and outcome for datasets listed before `split_date`."""
    return removals.removal_risk(DataFolder(spark, data_dir).history, split_date)
