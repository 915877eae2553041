"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from threading import Timer

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaptrail.schema import HISTORY_SCHEMA, PAYLOAD_COLUMNS
from tests.hostile_tables import SCHEMAS


def parse_timestamp(text: str) -> datetime:
    """Parse a string such as `03-01` or `03-01 12:00` as a timestamp in 2022."""
    return datetime.fromisoformat(f"2022-{text}")


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def load(
    time: str, datasets: Iterable[str | dict | None], **provenance: str
) -> list[dict]:
    """Build history rows for the snapshot at `time` from dataset IDs or payload column dicts."""
    metadata = {
        "snapshot_hash": make_image_hash(time),
        "snapshot_tag": make_image_tag(time),
        "snapshot_ts": parse_timestamp(time),
    }
    payloads = (
        dataset if isinstance(dataset, dict) else {"id": dataset}
        for dataset in datasets
    )
    return [{**payload, **metadata, **provenance} for payload in payloads]


def make_image_hash(time: str) -> str:
    return f"{parse_timestamp(time):%m%d%H%M}"


def make_image_tag(time: str) -> str:
    return f"{parse_timestamp(time):%Y%m%d-%H%M%S}"


def create_history_df(spark: SparkSession, *snapshots: list[dict]) -> DataFrame:
    return table(spark, HISTORY_SCHEMA, [row for rows in snapshots for row in rows])


def create_exports_df(spark: SparkSession, *snapshots: list[dict]) -> DataFrame:
    """Create a DataFrame of exported snapshots from history rows."""
    return create_history_df(spark, *snapshots).select(
        "snapshot_hash", *PAYLOAD_COLUMNS
    )


def entries_of(spark: SparkSession, *entries: str | tuple) -> DataFrame:
    """Create a catalog DataFrame from regular snapshot times or (hash, created, tags) tuples."""
    rows = [
        (
            (
                make_image_hash(entry),
                parse_timestamp(entry).isoformat(),
                [make_image_tag(entry)],
            )
            if isinstance(entry, str)
            else entry
        )
        for entry in entries
    ]
    return table(
        spark, "snapshot_hash STRING, created STRING, tags ARRAY<STRING>", rows
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-independent comparison, rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def connect_duckdb(data_dir: str | Path):
    """Open an in-process DuckDB connection with a view for each input table."""
    # Import lazily: streaming callbacks can keep this module alive at exit, which DuckDB would
    # report as a leak.
    import duckdb

    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def list_parquet_files(location: str) -> set[Path]:
    return set(local_path(location).rglob("*.parquet"))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss three times, staying within Spark's limit of four stage attempts."""
    spark_env = spark.sparkContext._jsc.sc().env()

    def unregister_shuffle_outputs():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    timers = [Timer(delay, unregister_shuffle_outputs) for delay in (0.8, 1.6, 2.4)]
    for timer in timers:
        timer.start()
    yield
    for timer in timers:
        timer.join()
