"""Parse the service's snapshot catalog and select the snapshots to load.

A catalog *entry* has `snapshot_hash`, `created` (string) and `tags` (array of strings).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    col,
    format_string,
    length,
    raise_error,
    row_number,
    when,
)

from snaptrail.functions.times import timestamp_to_date, parse_timestamp

# A completed scrape gets a tag like 20220112-002530. Only its length is validated.
LONG_TAG_LENGTH = 15


def parse_catalog_entries(entries: DataFrame) -> DataFrame:
    """Add `snapshot_tag` (the maximum long tag) and `snapshot_ts` (the parsed creation time).

    Both are null for an entry with no long tag. The timestamp is also null if it cannot be parsed.
    """
    snapshot_tag = array_max(
        F.filter("tags", lambda tag: length(tag) == LONG_TAG_LENGTH)
    )
    snapshot_ts = when(col("snapshot_tag").isNotNull(), parse_timestamp(col("created")))
    return entries.withColumn("snapshot_tag", snapshot_tag).withColumn(
        "snapshot_ts", snapshot_ts
    )


def resolve_catalog(entries: DataFrame, daily: bool = False) -> DataFrame:
    """Return each tagged entry's hash, tag and timestamp; with `daily`, only the earliest per date.

    A tagged entry with an unparseable timestamp fails the job, since it could be the earliest
    snapshot of its date.
    """
    error_message = format_string(
        "Snapshot %s has an unreadable creation time: %s", "snapshot_hash", "created"
    )
    is_valid = (
        when(col("snapshot_tag").isNull(), False)
        .when(col("snapshot_ts").isNull(), raise_error(error_message))
        .otherwise(True)
    )
    resolved = parse_catalog_entries(entries).filter(is_valid).drop("created", "tags")
    return select_daily_snapshots(resolved) if daily else resolved


def flag_daily_snapshots(
    snapshots: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add `is_pick`, true for the earliest snapshot of each date in each `partition_by` group.

    Using the earliest keeps the selection stable when later scrapes arrive.
    """
    date_window = Window.partitionBy(*partition_by, timestamp_to_date()).orderBy(
        "snapshot_ts", asc_nulls_last("snapshot_hash"), "snapshot_tag"
    )
    return snapshots.withColumn("is_pick", row_number().over(date_window) == 1)


def select_daily_snapshots(
    snapshots: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the snapshots flagged by `flag_daily_snapshots`."""
    return (
        flag_daily_snapshots(snapshots, partition_by).filter("is_pick").drop("is_pick")
    )
