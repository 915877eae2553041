"""The warehouse that all jobs write to: a directory holding the history and its derived tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snaptrail.files import FileStore
from snaptrail.sources.history_table import PartitionedTable, HistoryTable
from snaptrail.sources.sql_name import ExternalTable
from snaptrail.sources.table import COLOUR_PATTERN, Table

HISTORY_TABLE = "dataset_history"

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_STAGING_GLOB = ".spark-staging-*"


class Warehouse:
    """The tables under `location`, also registered in the Spark catalog if `namespace` is set."""

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ):
        self.spark = spark
        self.files = FileStore(spark, location)
        self.location = self.files.qualify(location)
        self.namespace = namespace

    @property
    def history(self) -> HistoryTable:
        return self.history_table(HISTORY_TABLE)

    def history_table(self, name: str) -> HistoryTable:
        """Return a table with the same storage layout as the history."""
        return HistoryTable(self.spark, self.path(name), self._sql_name(name))

    def table(self, name: str) -> Table:
        """Return a handle to a derived table, which may not exist yet."""
        if name.lower() == HISTORY_TABLE:
            raise ValueError(
                f"{HISTORY_TABLE} is append-only and cannot be a derived table"
            )
        return Table(self.spark, self.files, self.path(name), self._sql_name(name))

    def working_table(self, name: str, partition_by: Sequence[str]) -> PartitionedTable:
        """Return a partitioned table for storing a streaming job's state."""
        return PartitionedTable(self.spark, self.path(name), partition_by)

    def table_names(self) -> list[str]:
        """List the names of the existing derived tables."""
        version_files = self.files.glob(f"{self.location}/*/*/_version-*.json")
        return sorted({path.split("/")[-3] for path in version_files})

    def unused_folders(self) -> list[tuple[str, str]]:
        """Return `(table name, path)` for each directory that no current table version reads."""
        unused = []
        for pattern in (
            COLOUR_PATTERN,
            _STAGING_GLOB,
            f"{COLOUR_PATTERN}/{_STAGING_GLOB}",
        ):
            for folder in self.files.glob(f"{self.location}/[^_]*/{pattern}"):
                name = folder.removeprefix(f"{self.location}/").split("/")[0]
                if pattern != COLOUR_PATTERN or folder == self.table(name).idle_folder:
                    unused.append((name, folder))
        for schema_file in self.files.glob(f"{self.location}/[^_]*/_schema.json"):
            name = schema_file.split("/")[-2]
            unused += [
                (name, folder) for folder in self.history_table(name).unused_folders()
            ]
        return unused

    def sql(self, query: str, history: DataFrame | None = None) -> DataFrame:
        """Run a `SELECT` against the warehouse's tables. `history` overrides the history table."""
        query = query.strip().rstrip(";")
        tokens = set(_VALID_NAME_PATTERN.findall(query.lower()))
        referenced_names = [
            name for name in self.table_names() if name.lower() in tokens
        ]
        tables = {name: self.table(name).read() for name in referenced_names}
        if HISTORY_TABLE in tokens:
            tables[HISTORY_TABLE] = self.history.read() if history is None else history
        if not tables:
            return self.spark.sql(query)
        # Bind the tables as CTEs to avoid overwriting the session's temporary views.
        ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{_{name}}})" for name in tables)
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        format_args = {f"_{name}": df for name, df in tables.items()}
        return self.spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **format_args)

    def progress_folder(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, which is kept alongside its tables."""
        return f"{self.location}/_progress/{_validate_name(job_name)}"

    def path(self, name: str) -> str:
        """Return the root directory of a table."""
        return f"{self.location}/{_validate_name(name)}"

    def _sql_name(self, name: str) -> ExternalTable | None:
        return (
            ExternalTable(self.spark, self.location, self.namespace, name)
            if self.namespace
            else None
        )


def _validate_name(name: str) -> str:
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name
