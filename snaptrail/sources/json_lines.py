"""Parse history rows from a JSON Lines query result with columns `line_id` and `line_text`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import TimestampNTZType

from snaptrail.functions.json_values import parse_json_objects
from snaptrail.functions.times import parse_timestamp
from snaptrail.schema import HISTORY_SCHEMA, PROVENANCE_COLUMNS
from snaptrail.scratch import stash
from snaptrail.sources.table import Table

_TIMESTAMP_COLUMNS = [
    field.name for field in HISTORY_SCHEMA if field.dataType == TimestampNTZType()
]


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, with IDs that are unique but not consecutive."""
    lines_df = spark.read.text(path)
    return lines_df.selectExpr(
        "monotonically_increasing_id() AS line_id", "value AS line_text"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the history columns and a `problem` column, null for valid lines. Drop blank lines.

    A valid line is a single JSON object in which each history column is a string, null or absent,
    no provenance column is null, and every timestamp can be parsed. Other keys are ignored.
    """
    columns = HISTORY_SCHEMA.names
    variant_df = parse_json_objects(
        lines_df.filter(col("line_text").rlike(r"(?U)\S")), line="line_text"
    )
    variant_df = variant_df.selectExpr(
        "line_id",
        "line_text",
        "line IS NULL AS is_malformed",
        *(f"variant_get(line, '$.{name}') AS {name}" for name in columns),
    )
    has_non_string = " OR ".join(
        f"schema_of_variant({name}) NOT IN ('STRING', 'VOID')" for name in columns
    )
    string_df = variant_df.selectExpr(
        "line_id",
        "line_text",
        "is_malformed",
        f"{has_non_string} AS is_mistyped",
        *(f"CAST({name} AS STRING) AS {name}" for name in columns),
        *(f"CAST({name} AS STRING) AS {name}_text" for name in _TIMESTAMP_COLUMNS),
    )
    has_null_provenance = " OR ".join(f"{name} IS NULL" for name in PROVENANCE_COLUMNS)
    has_invalid_timestamp = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in _TIMESTAMP_COLUMNS
    )
    return string_df.withColumns(
        {name: parse_timestamp(col(name)) for name in _TIMESTAMP_COLUMNS}
    ).selectExpr(
        "line_id",
        "line_text",
        *columns,
        f"""CASE WHEN is_malformed THEN 'not a JSON object'
                 WHEN is_mistyped THEN 'value is not text'
                 WHEN {has_invalid_timestamp} THEN 'unreadable time'
                 WHEN {has_null_provenance} THEN 'incomplete provenance' END AS problem""",
    )


def import_lines(lines_df: DataFrame, quarantine: Table) -> DataFrame:
    """Return valid lines as `line_id` and history columns. Overwrite `quarantine` with the rest."""
    parsed_df = parse_lines(lines_df)
    invalid_line_text = when(col("problem").isNotNull(), col("line_text"))
    parsed_df = stash(parsed_df.withColumn("line_text", invalid_line_text))
    quarantine.replace(
        parsed_df.filter("problem IS NOT NULL").drop(*HISTORY_SCHEMA.names)
    )
    return parsed_df.filter("problem IS NULL").drop("line_text", "problem")
