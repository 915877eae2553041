"""Export query results to files for other systems, with a lossless round trip."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StructType

from snaptrail.operators.balance import repartition_if_fragmented
from snaptrail.schema import HISTORY_SCHEMA
from snaptrail.sources.partitions import write_partitions

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Options shared by the writer and reader. In CSV, null is an empty field and an empty string is "".
FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": _TIME_FORMAT,
    },
    "json": {"ignoreNullFields": False, "timestampNTZFormat": _TIME_FORMAT},
    "parquet": {},
}

# Multiline CSV is not splittable across tasks, so limit the size of each file.
ROWS_PER_FILE = 250_000


def export(df: DataFrame, folder: str, file_format: str = "csv") -> None:
    r"""Write `df` to a new folder as `csv`, `json` (JSON Lines) or `parquet`.

    In a single-column CSV, a null would be a blank line, which readers skip. It is written as `\N`
    instead, and strings of one or more backslashes followed by N are escaped with an extra backslash.
    """
    if file_format == "csv" and len(df.columns) == 1:
        df = _replace_in_single_column(df, r"\A(\\+N)\z", r"\\$1")
    writer = df.write.format(file_format).options(
        **_get_format_options(file_format, df.schema)
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).save(folder)


def read_export(
    spark: SparkSession, folder: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read the output of `export`. A malformed file fails the job."""
    options = _get_format_options(file_format, schema)
    if file_format == "csv":
        # By default "" is also read as null. With an unused null marker, only empty fields are null.
        options = {"nullValue": uuid4().hex} | options
    df = spark.read.load(folder, file_format, schema, **options, mode="FAILFAST")
    if file_format == "csv" and len(schema) == 1:
        return _replace_in_single_column(df, r"\A\\(\\+N)\z", "$1")
    return df


def export_by_snapshot(history: DataFrame, folder: str) -> None:
    """Write one Parquet partition `snapshot=<hash>` per snapshot, overwriting matching partitions.

    The files keep every column, so each partition can be downloaded and read independently.
    """
    df = repartition_if_fragmented(history, "snapshot_hash")
    write_partitions(
        df.withColumn("snapshot", col("snapshot_hash")), folder, ["snapshot"]
    )


def read_snapshot_folders(
    spark: SparkSession, folder: str, schema: StructType = HISTORY_SCHEMA
) -> DataFrame:
    """Read the output of `export_by_snapshot`."""
    partitioned_schema = StructType(list(schema)).add("snapshot", "string")
    return spark.read.schema(partitioned_schema).parquet(folder).drop("snapshot")


def _get_format_options(file_format: str, schema: StructType) -> dict[str, object]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; use one of {list(FORMAT_OPTIONS)}"
        )
    needs_null_marker = file_format == "csv" and len(schema) == 1
    return FORMAT_OPTIONS[file_format] | (
        {"nullValue": r"\N"} if needs_null_marker else {}
    )


def _replace_in_single_column(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    [(column_name, data_type)] = df.dtypes
    if data_type != "string":
        return df
    return (
        df.toDF("text")
        .select(regexp_replace("text", pattern, replacement))
        .toDF(column_name)
    )
