"""Register external tables in the Spark catalog so that they can be queried with SQL."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# The table property that records which warehouse owns a catalog entry.
_OWNER_PROPERTY = "snaptrail.warehouse"


@dataclass(frozen=True)
class ExternalTable:
    """The external table `namespace.table`, which must be unregistered or owned by `warehouse`."""

    spark: SparkSession
    warehouse: str
    namespace: str
    table: str

    def __str__(self) -> str:
        return f"{self.namespace}.{self.table}"

    def is_registered(self) -> bool:
        if not self.spark.catalog.tableExists(str(self)):
            return False
        properties_df = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(?)", args=[str(self)]
        )
        if dict(properties_df.collect()).get(_OWNER_PROPERTY) != self.warehouse:
            raise ValueError(
                f"{self} is not a table of {self.warehouse}; use another namespace"
            )
        return True

    def register(
        self, folder: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        """Register the table at `folder`, creating the namespace if needed. No data is modified."""
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            args=[self.namespace, f"{self.warehouse}/_namespace"],
        )
        if self.is_registered():
            self.spark.sql("DROP TABLE IDENTIFIER(?)", args=[str(self)])
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(?) ({schema.toNullable().toDDL()}) USING parquet"
            f" {partition_clause} LOCATION ? TBLPROPERTIES ('{_OWNER_PROPERTY}' = ?)",
            args=[str(self), folder, self.warehouse],
        )
        if partition_by:
            self.find_partitions()

    def find_partitions(self, excluded: Iterable[Mapping[str, str]] = ()) -> None:
        """Recover partitions written by path into the catalog, then drop the `excluded` ones."""
        self.spark.catalog.recoverPartitions(str(self))
        specs = [
            ", ".join(f"{name} = '{value}'" for name, value in p.items())
            for p in excluded
        ]
        if specs:
            partitions_sql = ", ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(?) DROP IF EXISTS {partitions_sql}",
                args=[str(self)],
            )
