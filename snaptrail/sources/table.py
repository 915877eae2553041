"""Derived tables with blue/green publishing.

    <table>/blue/    Parquet files and _version-000003.json
    <table>/green/   Parquet files and _version-000004.json   <- current

A new version is written to the inactive directory and is committed by creating its version file.
As a result, a failed job leaves the old table intact, in-flight reads can finish, a table can be
computed from its own previous version, and at most two versions are ever stored.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaptrail.files import FileStore
from snaptrail.operators.balance import (
    ROWS_PER_TASK,
    sort_with_salt,
    estimate_task_count,
)
from snaptrail.sources.partitions import write_empty_partition, write_partitions
from snaptrail.sources.sql_name import ExternalTable

COLOURS = ("blue", "green")
COLOUR_PATTERN = "{blue,green}"


@dataclass(frozen=True)
class _Version:
    number: int
    colour: str
    schema: Mapping[str, Any]
    partition_by: str | None
    properties: Mapping[str, Any]


class Table:
    """A derived table stored under `path`. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        file_store: FileStore,
        path: str,
        external_table: ExternalTable | None,
    ):
        self.spark = spark
        self.path = path
        self._files = file_store
        self._sql_name = external_table

    def exists(self) -> bool:
        return self._current() is not None

    @property
    def folder(self) -> str:
        """The Parquet directory of the current version."""
        return f"{self.path}/{self._published().colour}"

    @property
    def idle_folder(self) -> str:
        """The directory of the previous or uncommitted version, reused by the next overwrite."""
        return f"{self.path}/{self._idle_colour()}"

    @property
    def properties(self) -> Mapping[str, Any]:
        """The metadata committed with the current version, or empty if the table does not exist."""
        current = self._current()
        return current.properties if current else {}

    def read(self) -> DataFrame:
        version = self._published()
        schema = StructType.fromJson(version.schema)
        df = self.spark.read.schema(schema).parquet(f"{self.path}/{version.colour}")
        return df.select(*schema.names) if version.partition_by else df

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        order_by: Sequence[Column | str] = (),
        properties: Mapping[str, Any] | None = None,
        n_rows: int | None = None,
    ) -> None:
        """Create or replace the table. Files are sorted by `order_by` and sized using `n_rows`."""
        colour = self._idle_colour()
        folder = f"{self.path}/{colour}"
        if not self._files.exists(folder):
            self._files.note_own(folder)
        output_df = (
            sort_with_salt(df, order_by, estimate_task_count(df, n_rows))
            if order_by
            else df
        )
        output_df.write.option("partitionOverwriteMode", "static").parquet(
            folder, mode="overwrite", partitionBy=partition_by
        )
        self._files.note_own(folder)
        self._publish(colour, df.schema, partition_by, properties)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Iterable[object],
        order_by: Sequence[Column | str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions in `partition_values` in place with the materialized `df`.

        `properties` are committed last, so they only ever describe a completed update.
        """
        version = self._published()
        folder = f"{self.path}/{version.colour}"
        partition_col = version.partition_by
        row_counts = dict(df.groupBy(partition_col).count().collect())
        # Incremental updates are small, so one file per core would be far too many on a large cluster.
        n_rows = sum(row_counts.values())
        n_files = min(
            1 + len(row_counts) + n_rows // ROWS_PER_TASK,
            estimate_task_count(df, n_rows),
        )
        write_partitions(
            sort_with_salt(df, order_by or [partition_col], n_files),
            folder,
            [partition_col],
        )
        for value in set(partition_values) - set(row_counts):
            write_empty_partition(df, folder, {partition_col: value})
        self._publish(version.colour, df.schema, partition_col, properties)

    def _current(self) -> _Version | None:
        version_files = self._files.glob(
            f"{self.path}/{COLOUR_PATTERN}/_version-*.json"
        )
        if not version_files:
            return None
        latest_file = max(
            version_files,
            key=lambda path: int(path.rsplit("-", 1)[1].removesuffix(".json")),
        )
        return _Version(**json.loads(self._files.read_text(latest_file)))

    def _published(self) -> _Version:
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"No table has been built at {self.path}")
        return current

    def _idle_colour(self) -> str:
        current = self._current()
        return COLOURS[1] if current and current.colour == COLOURS[0] else COLOURS[0]

    def _publish(
        self,
        colour: str,
        schema: StructType,
        partition_by: str | None,
        properties: Mapping[str, Any] | None,
    ) -> None:
        current = self._current()
        number = current.number + 1 if current else 1
        version = _Version(
            number, colour, schema.jsonValue(), partition_by, properties or {}
        )
        folder = f"{self.path}/{colour}"
        self._files.create_text(
            f"{folder}/_version-{number:06}.json", json.dumps(vars(version))
        )
        if self._sql_name:
            self._sql_name.register(
                folder, schema, [partition_by] if partition_by else []
            )
