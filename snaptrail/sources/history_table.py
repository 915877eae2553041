"""Partitioned Parquet tables that are written one partition at a time, including the history."""

import json
import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from snaptrail.files import FileStore, CommitLog
from snaptrail.functions.rows import collect_distinct_strings, create_df_from_strings
from snaptrail.operators.joins import broadcast_if_small, filter_by_keys
from snaptrail.schema import HISTORY_SCHEMA, PROVENANCE_COLUMNS, PROVENANCE_SCHEMA
from snaptrail.sources.partitions import write_empty_partition, write_partitions
from snaptrail.sources.snapshot_files import require_columns
from snaptrail.sources.sql_name import ExternalTable

# Matches the suffix of a part name, which is the ID of the revision it was written under.
_REVISION_PATTERN = r"\.(\w+)$"


class PartitionedTable:
    """A partitioned Parquet table with a fixed schema and idempotent writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        external_table: ExternalTable | None = None,
    ):
        self.spark = spark
        self.path = path
        self._files = FileStore(spark, path)
        self._partition_by = partition_by
        self._schema_file = f"{path}/_schema.json"
        self._sql_name = external_table

    def exists(self) -> bool:
        return self._files.exists(self._schema_file)

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been loaded into {self.path}")
        return StructType.fromJson(json.loads(self._files.read_text(self._schema_file)))

    def create(self, schema: StructType) -> None:
        """Create the table and its SQL namespace if missing. An existing table is not altered."""
        if not self.exists():
            if self._files.glob(f"{self.path}/[^_.]*"):
                raise FileExistsError(
                    f"{self.path} holds files that are not part of this table"
                )
            self._files.create_text(self._schema_file, schema.toNullable().json())
        if self._sql_name and not self._sql_name.is_registered():
            self._sql_name.register(self.path, self.schema, self._partition_by)

    def read(self) -> DataFrame:
        """Read the table as of this call. Partitions written later are not included."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def write(self, df: DataFrame) -> None:
        """Add or overwrite the partitions present in `df`. Columns are matched by name."""
        self.create(df.schema)
        schema = self.schema
        require_columns(df, schema)
        existing_folders = self.folders()
        write_partitions(df.to(schema), self.path, self._partition_by)
        for folder in self.folders() - existing_folders:
            self._files.note_own(folder)

    def folders(self) -> set[str]:
        """Return the paths of all partition directories."""
        return set(
            self._files.glob(
                "/".join([self.path, *(f"{c}=*" for c in self._partition_by)])
            )
        )

    def clear(self, df: DataFrame) -> None:
        """Truncate the partitions present in `df`."""
        partition_cols = (col(name).cast("string") for name in self._partition_by)
        for partition in df.select(*partition_cols).distinct().collect():
            write_empty_partition(self.read(), self.path, partition.asDict())


class HistoryTable:
    """The history table, with one `snapshot_ts=<time>/part=<name>` partition per load.

    Filters on the snapshot timestamp prune partitions. Hashes and tags can be arbitrary strings,
    so they are stored in the data files and only their digest appears in the part name. A load
    that arrives in batches, as from a stream, has one part per batch (instalment).

    Stored parts are immutable. To replace or delete loads, a *revision* writes new parts under an
    ID that readers still ignore. A single commit then accepts the new parts and retires the old.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        external_table: ExternalTable | None = None,
    ):
        self.spark = spark
        self.path = path
        self._parts = PartitionedTable(
            spark, path, ("snapshot_ts", "part"), external_table
        )
        self._revisions = CommitLog(FileStore(spark, path), f"{path}/_revisions")
        self._sql_name = external_table

    def exists(self) -> bool:
        return self._parts.exists()

    def create(self, schema: StructType = HISTORY_SCHEMA) -> None:
        """Create an empty history table if it does not exist."""
        self._parts.create(StructType(list(schema)).add("part", "string"))
        self._update_catalog()

    def read(self) -> DataFrame:
        """Read the table as of this call."""
        return self._current().drop("part")

    def read_instalments(self, writer_id: str) -> DataFrame:
        """Read the batches appended by one writer, excluding any that a revision has retired."""
        return (
            self._current().filter(col("part").contains(f"-{writer_id}-")).drop("part")
        )

    def read_loads(self, loads_df: DataFrame) -> DataFrame:
        """Read the rows of the loads in the materialized `loads_df`, adding its extra columns."""
        return self._of_loads(loads_df).drop("part")

    def ledger(self) -> DataFrame:
        """Return the provenance of all stored and archived loads, without deduplicating."""
        stored_df = self.read().select(*PROVENANCE_COLUMNS)
        if not (archived := self.archived_loads()):
            return stored_df
        return stored_df.union(
            create_df_from_strings(self.spark, archived, PROVENANCE_SCHEMA)
        )

    def archived_loads(self) -> list[list[str]]:
        return self._revision()["archived"]

    def parts(self) -> set[str]:
        """Return the `<time>/<name>` keys of the partitions that are visible to readers."""
        return set(
            map(
                _parse_partition_key, self._parts.folders() - set(self.unused_folders())
            )
        )

    def tags_of(self, parts: Collection[str]) -> dict[str, str]:
        """Map each partition key in `parts` to its snapshot tag, scanning only those partitions."""
        return dict(
            collect_distinct_strings(
                _filter_by_partition_keys(self._current(), parts),
                _partition_key_column(),
                "snapshot_tag",
            )
        )

    def revised_days(self) -> dict[str, int]:
        """Map each revised date to the number of the latest revision that changed its rows."""
        return self._revision()["days"]

    def append(self, df: DataFrame) -> None:
        """Append complete loads without a shuffle. Each load becomes visible atomically.

        Each task writes one file per load it holds; `repartition_if_fragmented` limits the count.
        """
        self._write(
            df,
            "".join(
                f".{revision_id}" for revision_id in self._revision()["accepted"][-1:]
            ),
        )
        self._update_catalog()

    def append_instalment(
        self, df: DataFrame, writer_id: str, batch_id: int | str
    ) -> None:
        """Append a batch of partial loads. Idempotent for a given `writer_id` and `batch_id`."""
        self._write(df, f"-{writer_id}-{batch_id}")
        self._update_catalog()

    def replace_loads(
        self, loads_df: DataFrame, df: DataFrame, same_rows: bool = False
    ) -> None:
        """Atomically replace all rows of the loads in the materialized `loads_df` with `df`."""
        revision_id = uuid4().hex[:12]
        self._write(df, f".{revision_id}")
        self._revise(revision_id, loads_df, changes_rows=not same_rows)

    def withdraw_loads(self, loads_df: DataFrame, archived: bool = False) -> None:
        """Atomically soft-delete the materialized `loads_df`. Archived loads stay in the ledger."""
        self._revise(uuid4().hex[:12], loads_df, archived=archived)

    def unused_folders(self) -> list[str]:
        """Return the partition directories that are retired or from an uncommitted revision."""
        revision = self._revision()
        accepted = set(revision["accepted"])
        retired = set(revision["retired"])
        return sorted(
            folder
            for folder in self._parts.folders()
            if _parse_partition_key(folder) in retired
            or not accepted.issuperset(re.findall(_REVISION_PATTERN, folder))
        )

    def _revision(self) -> dict:
        empty_revision = {"accepted": [], "retired": [], "days": {}, "archived": []}
        return self._revisions.latest() or empty_revision

    def _current(self) -> DataFrame:
        revision = self._revision()
        df = self._parts.read().select(*self._parts.schema.names)
        df = df.filter(
            regexp_extract("part", _REVISION_PATTERN, 1).isin("", *revision["accepted"])
        )
        return (
            _filter_by_partition_keys(df, revision["retired"], "NOT IN")
            if revision["retired"]
            else df
        )

    def _of_loads(self, loads_df: DataFrame) -> DataFrame:
        df = filter_by_keys(self._current(), loads_df, "snapshot_ts")
        joined_df = df.join(broadcast_if_small(loads_df), list(PROVENANCE_COLUMNS))
        return joined_df.select(
            *df.columns, *loads_df.drop(*PROVENANCE_COLUMNS).columns
        )

    def _write(self, df: DataFrame, suffix: str) -> None:
        digest = F.hex(xxhash64("snapshot_hash", "snapshot_tag"))
        self._parts.write(df.withColumn("part", concat(digest, lit(suffix))))

    def _revise(
        self,
        revision_id: str,
        loads_df: DataFrame,
        changes_rows: bool = True,
        archived: bool = False,
    ) -> None:
        revision = self._revision()
        loads_df = loads_df.select(*PROVENANCE_COLUMNS)
        revision["accepted"].append(revision_id)
        for [key] in collect_distinct_strings(
            self._of_loads(loads_df), _partition_key_column()
        ):
            revision["retired"].append(key)
            if changes_rows:
                revision["days"][key.split()[0]] = len(revision["accepted"])
        if archived:
            revision["archived"] += collect_distinct_strings(
                loads_df, *PROVENANCE_COLUMNS
            )
        self._revisions.add(revision)
        self._update_catalog()

    def _update_catalog(self) -> None:
        if self._sql_name:
            self._parts.create(self._parts.schema)
            self._sql_name.find_partitions(
                map(_parse_partition_values, self.unused_folders())
            )


def _partition_key_column() -> Column:
    return concat_ws("/", col("snapshot_ts").cast("string"), "part")


def _filter_by_partition_keys(
    df: DataFrame, keys: Collection[str], operator: str = "IN"
) -> DataFrame:
    keys_sql = ", ".join(f"'{key}'" for key in keys)
    return (
        df.withColumn("_key", _partition_key_column())
        .filter(f"_key {operator} ({keys_sql})")
        .drop("_key")
    )


def _parse_partition_key(folder: str) -> str:
    return "/".join(_parse_partition_values(folder).values())


def _parse_partition_values(folder: str) -> dict[str, str]:
    return dict(unquote(segment).split("=") for segment in folder.split("/")[-2:])
