"""Read snapshot exports: Parquet files with the payload and a `snapshot_hash` column or partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from snaptrail.operators.joins import filter_by_keys
from snaptrail.schema import PAYLOAD_SCHEMA

# Spark fills a column missing from a file with its default value, normally null, which would be
# indistinguishable from real data. These sentinel defaults never occur in real rows.
_MISSING_COLUMN_SENTINELS = {
    StringType(): "'column not in file 5c1e0d7b'",
    TimestampNTZType(): "TIMESTAMP_NTZ '0001-02-03 04:05:06.070809'",
}


class MissingColumnsError(ValueError):
    """Raised when snapshot files or rows are missing columns of the history schema."""


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise `MissingColumnsError` unless `df` has every column in `schema`."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"The snapshot rows lack these columns: {', '.join(missing)}"
        )


def build_file_schema(payload_schema: StructType = PAYLOAD_SCHEMA) -> StructType:
    """Build the read schema for snapshot files. Validate the rows with `reject_incomplete_files`."""
    schema = StructType([StructField("snapshot_hash", StringType())])
    for field in payload_schema:
        sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType)
        schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinel} if sentinel else None,
        )
    return schema


def reject_incomplete_files(df: DataFrame) -> DataFrame:
    """Add a lazy check that fails the job if a file lacks a string or timestamp payload column."""
    columns = [col("snapshot_hash")]
    for field in df.drop("snapshot_hash").schema:
        column = col(field.name)
        if sentinel := field.metadata.get("EXISTS_DEFAULT"):
            error_message_sql = (
                f"'Snapshot ' || snapshot_hash || ' lacks the column {field.name}'"
            )
            column = expr(
                f"if(`{field.name}` = {sentinel}, raise_error({error_message_sql}), `{field.name}`)"
            )
        columns.append(column.alias(field.name))
    return df.select(columns)


def read_snapshots(
    spark: SparkSession, path: str, payload_schema: StructType = PAYLOAD_SCHEMA
) -> DataFrame:
    """Read `snapshot_hash` and the payload columns, matched by name, from all files in `path`."""
    schema = build_file_schema(payload_schema)
    require_columns(spark.read.parquet(path), schema)
    return reject_incomplete_files(spark.read.schema(schema).parquet(path))


def read_snapshot(
    spark: SparkSession,
    path: str,
    snapshot_hash: str | DataFrame,
    payload_schema: StructType = PAYLOAD_SCHEMA,
) -> DataFrame:
    """Read snapshots in place, filtered by one hash or by a DataFrame's `snapshot_hash` column."""
    df = read_snapshots(spark, path, payload_schema)
    if isinstance(snapshot_hash, str):
        return df.filter(col("snapshot_hash") == snapshot_hash)
    return filter_by_keys(df, snapshot_hash, "snapshot_hash")
