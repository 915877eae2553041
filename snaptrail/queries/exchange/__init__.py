"""Export and import queries. Each export reads its output files back and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from snaptrail.operators.lifecycle import entity_lifecycle
from snaptrail.queries.inputs import DataFolder, create_scratch_warehouse
from snaptrail.scratch import new_scratch_path
from snaptrail.sources.exports import (
    export,
    export_by_snapshot,
    read_export,
    read_snapshot_folders,
)
from snaptrail.sources.json_lines import import_lines


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot rows as CSV with headers, distinguishing nulls from empty strings."""
    return _round_trip_export(DataFolder(spark, data_dir).snapshot_rows, "csv")


def export_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lifecycle table as JSON Lines, the format consumers receive query results in."""
    return _round_trip_export(
        entity_lifecycle(DataFolder(spark, data_dir).history), "json"
    )


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as one Parquet directory per snapshot, so each can be fetched alone."""
    export_dir = new_scratch_path(spark, "export")
    export_by_snapshot(DataFolder(spark, data_dir).history, export_dir)
    return read_snapshot_folders(spark, export_dir)


def import_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a JSON Lines query result into typed history rows, quarantining invalid lines."""
    quarantine = create_scratch_warehouse(spark).table("rejected_lines")
    return import_lines(DataFolder(spark, data_dir).result_lines, quarantine)


def _round_trip_export(df: DataFrame, file_format: str) -> DataFrame:
    export_dir = new_scratch_path(df.sparkSession, "export")
    export(df, export_dir, file_format)
    return read_export(df.sparkSession, export_dir, df.schema, file_format)
