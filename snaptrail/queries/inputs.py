"""Input tables that queries read and scratch warehouses that they write to."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaptrail.operators.balance import repartition_if_fragmented
from snaptrail.operators.ledger import add_provenance
from snaptrail.plans.sync import plan_sync
from snaptrail.schema import HISTORY_SCHEMA
from snaptrail.scratch import new_scratch_path
from snaptrail.sources.listings import CATALOG_SCHEMA, RESPONSE_SCHEMA, catalog_entries
from snaptrail.sources.snapshot_files import read_snapshots
from snaptrail.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DataFolder:
    """Input tables stored as `<folder>/<name>.parquet`, each a single file or a directory.

    `folder` may also be a warehouse location, in which case only the history is available.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def history(self) -> DataFrame:
        """The history before the next load."""
        if (history_table := Warehouse(self.spark, self.folder).history).exists():
            return history_table.read()
        return self._read("dataset_history", HISTORY_SCHEMA).select(
            HISTORY_SCHEMA.names
        )

    @cached_property
    def snapshot_rows(self) -> DataFrame:
        """The rows of the exported snapshots."""
        return read_snapshots(self.spark, self.path("snapshot_rows"))

    @property
    def catalog(self) -> DataFrame:
        """The source service's current snapshot catalog."""
        return self._read("snapshot_catalog", CATALOG_SCHEMA)

    @property
    def entries(self) -> DataFrame:
        """The entries of `catalog`."""
        return catalog_entries(self.catalog)

    @property
    def responses(self) -> DataFrame:
        """The saved JSON catalog responses from the source service."""
        return self._read("catalog_responses", RESPONSE_SCHEMA)

    @property
    def export_tasks(self) -> DataFrame:
        """The snapshot export attempts and their statuses."""
        schema = (
            "task_id STRING, snapshot_hash STRING, started TIMESTAMP_NTZ, status STRING"
        )
        return self._read("export_tasks", schema)

    @property
    def result_lines(self) -> DataFrame:
        """Another instance's history, as JSON Lines."""
        return self._read("result_lines", "line_id BIGINT, line_text STRING")

    def pending_rows(self) -> DataFrame:
        """Return the history rows that the next load would append."""
        return add_provenance(
            self.snapshot_rows, plan_sync(self.entries, self.history).snapshots
        )

    def warehouse_with_history(self) -> Warehouse:
        """Create a scratch warehouse seeded with a copy of `history`."""
        warehouse = create_scratch_warehouse(self.spark)
        warehouse.history.append(repartition_if_fragmented(self.history))
        return warehouse

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))


def create_scratch_warehouse(
    spark: SparkSession, namespace: str | None = None
) -> Warehouse:
    """Create an empty temporary warehouse that lasts until the application ends."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), namespace)
