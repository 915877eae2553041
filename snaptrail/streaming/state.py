"""Persistent streaming state, sharded so that a batch reads and writes only the affected shards."""

from collections.abc import Iterable, Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from snaptrail.files import CommitLog
from snaptrail.sources.warehouse import Warehouse

_COMMIT_LOG_DIR = "_batches"


class ShardedState:
    """Copy-on-write state partitioned into shards, such as days.

    A batch writes new directories for the shards it changes, then commits the mapping from shard
    to directory. An interrupted write therefore leaves the state unchanged, and a replayed batch
    can detect that it has already been committed.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._files = warehouse.files
        self.path = warehouse.path(name)
        self._notes = CommitLog(self._files, f"{self.path}/{_COMMIT_LOG_DIR}")

    @property
    def properties(self) -> Mapping[str, Any]:
        return self._notes.latest().get("properties", {})

    def includes(self, batch_id: int) -> bool:
        return self._notes.latest().get("batch_no", -1) >= batch_id

    def last_written(self) -> list[str]:
        """Return the shards modified by the last committed batch."""
        return self._notes.latest()["written"]

    def read(self, shards: Iterable[str] | None = None) -> DataFrame:
        """Read the given shards (all by default) without listing other shards' directories."""
        if not (commit := self._notes.latest()):
            raise FileNotFoundError(f"No batch has been written to {self.path}")
        selected_shards = (
            commit["shards"]
            if shards is None
            else commit["shards"].keys() & set(shards)
        )
        paths = [
            self._folder(shard, commit["shards"][shard]) for shard in selected_shards
        ]
        return self._spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            *paths
        )

    def joined_by(self, df: DataFrame, shards: Iterable[str]) -> DataFrame:
        """Union `df` with the existing rows of `shards`, if any."""
        return df.unionByName(self.read(shards)) if self.includes(0) else df

    def write(self, df: DataFrame, batch_id: int, **properties: Any) -> None:
        """Overwrite the shards in the `shard` column of `df`, which must hold dates or numbers."""
        last_commit = self._notes.latest()
        attempt_id = f"{batch_id}-{uuid4().hex[:8]}"
        df.hint("rebalance", "shard").write.parquet(
            f"{self.path}/{attempt_id}", partitionBy="shard"
        )
        written_shards = [
            path.rsplit("=", 1)[1]
            for path in self._files.glob(self._folder("*", attempt_id))
        ]
        for shard in written_shards:
            self._files.note_own(self._folder(shard, attempt_id))
        previous_shards = last_commit.get("shards", {})
        self._notes.add(
            {
                "batch_no": batch_id,
                "schema": df.drop("shard").schema.jsonValue(),
                "shards": previous_shards | dict.fromkeys(written_shards, attempt_id),
                "written": written_shards,
                "replaced": {
                    shard: previous_shards[shard]
                    for shard in written_shards
                    if shard in previous_shards
                },
                "properties": properties,
            }
        )
        # Delete superseded versions one batch later to give in-flight readers time to finish.
        for stale_version in last_commit.get("replaced", {}).items():
            self._files.remove_if_own(self._folder(*stale_version))

    def unused_folders(self) -> list[str]:
        """Return shard directories that were superseded or written by an uncommitted batch."""
        active_paths = {
            self._folder(*version)
            for version in self._notes.latest().get("shards", {}).items()
        }
        return sorted(set(self._files.glob(self._folder("*", "*"))) - active_paths)

    def _folder(self, shard: str, attempt_id: str) -> str:
        return f"{self.path}/{attempt_id}/shard={shard}"


def find_unused_state_folders(warehouse: Warehouse) -> list[tuple[str, str]]:
    """Return (table name, path) pairs for the `unused_folders` of all streaming jobs."""
    commit_log_paths = warehouse.files.glob(f"{warehouse.location}/*/{_COMMIT_LOG_DIR}")
    table_names = [path.split("/")[-2] for path in commit_log_paths]
    return [
        (name, folder)
        for name in table_names
        for folder in ShardedState(warehouse, name).unused_folders()
    ]
