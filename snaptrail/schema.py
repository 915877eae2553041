"""Schemas and defaults shared by all jobs."""

from datetime import datetime

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

# Attributes of one dataset in a snapshot. Ties between rows are broken in this column order.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("domain", StringType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("created_at", TimestampNTZType()),
        StructField("resource", StringType()),
        StructField("classification", StringType()),
        StructField("metadata", StringType()),
        StructField("permalink", StringType()),
        StructField("link", StringType()),
        StructField("owner", StringType()),
    ]
)

# The source snapshot of a history row. Each distinct combination identifies one *load*.
PROVENANCE_SCHEMA = StructType(
    [
        StructField("snapshot_hash", StringType()),
        StructField("snapshot_tag", StringType()),
        StructField("snapshot_ts", TimestampNTZType()),
    ]
)

HISTORY_SCHEMA = StructType([*PAYLOAD_SCHEMA, *PROVENANCE_SCHEMA])

PAYLOAD_COLUMNS = tuple(PAYLOAD_SCHEMA.names)
PROVENANCE_COLUMNS = tuple(PROVENANCE_SCHEMA.names)

# The key excludes `domain`, so a dataset keeps its identity when it moves to another portal.
KEY_COLUMNS = ("id",)

# Snapshots taken at or before this time are loaded, but excluded from the derived tables.
CUTOFF = datetime(2022, 1, 1)
