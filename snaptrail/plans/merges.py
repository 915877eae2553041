"""Merge and upsert jobs that keep tables up to date with new rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from snaptrail.functions.times import timestamp_literal
from snaptrail.operators.balance import repartition_if_fragmented
from snaptrail.operators.calendar import filter_history_since, newest_snapshot
from snaptrail.operators.catalog import resolve_catalog
from snaptrail.operators.joins import broadcast_if_small
from snaptrail.operators.ledger import count_rows_per_load
from snaptrail.operators.lifecycle import merge_lifecycle
from snaptrail.operators.snapshots import (
    compare_states,
    deduplicate_by_id,
    get_snapshot_at,
)
from snaptrail.schema import CUTOFF, PROVENANCE_COLUMNS
from snaptrail.scratch import stash
from snaptrail.sources.history_table import HistoryTable
from snaptrail.sources.table import Table

# Table property holding the timestamp of the latest merged snapshot. It cannot be derived from
# the rows, since that snapshot may have had only null ids.
LATEST_SNAPSHOT_PROPERTY = "newest_snapshot"


def upsert_lifecycle(
    new_rows: DataFrame, table: Table, since: datetime | None = CUTOFF
) -> None:
    """Upsert history rows into a lifecycle table with one row per id, creating it if missing."""
    recent_rows = filter_history_since(new_rows, since)
    latest_ts = max(
        filter(None, [_read_latest_snapshot_time(table), newest_snapshot(recent_rows)]),
        default=None,
    )
    existing_df = table.read() if table.exists() else None
    merged_df = merge_lifecycle(existing_df, recent_rows, timestamp_literal(latest_ts))
    table.replace(merged_df, properties=_latest_snapshot_properties(latest_ts))


def initialize_mirror(history: DataFrame, mirror: Table) -> None:
    """Overwrite `mirror` with the latest snapshot in `history`, deduplicated by id."""
    latest_ts = newest_snapshot(history)
    mirror.replace(
        deduplicate_by_id(get_snapshot_at(history, latest_ts)),
        properties=_latest_snapshot_properties(latest_ts),
    )


def merge_into_mirror(
    entries: DataFrame, snapshot_rows: DataFrame, mirror: Table
) -> DataFrame:
    """Update `mirror` to the latest non-empty daily snapshot, if it is newer than the mirror.

    Returns every id from either side with the `action` taken.
    """
    newer_snapshots = filter_history_since(
        resolve_catalog(entries, daily=True), _read_latest_snapshot_time(mirror)
    )
    exported_hashes = snapshot_rows.select("snapshot_hash").distinct()
    latest_snapshot = (
        newer_snapshots.join(exported_hashes, "snapshot_hash")
        .orderBy(desc("snapshot_ts"))
        .first()
    )
    if latest_snapshot is None:
        return stash(mirror.read().withColumn("action", lit("unchanged")))

    source_df = deduplicate_by_id(
        snapshot_rows.filter(col("snapshot_hash") == latest_snapshot.snapshot_hash)
    )
    actions_df = stash(compare_states(mirror.read(), source_df).drop("changed_columns"))
    merged_df = actions_df.filter("action <> 'deleted'").drop("action")
    mirror.replace(
        merged_df, properties=_latest_snapshot_properties(latest_snapshot.snapshot_ts)
    )
    return actions_df


def merge_history(source_df: DataFrame, target: HistoryTable) -> DataFrame:
    """Append the loads from another history whose tags are not yet in `target`.

    Returns every load from either side with `rows_before`, `rows_offered` and `rows_after`.
    """
    target.create(source_df.schema)
    counts_before = stash(count_rows_per_load(target.read(), "rows_before"))
    loaded_tags = broadcast_if_small(
        stash(target.ledger().select("snapshot_tag").distinct())
    )
    target.append(
        repartition_if_fragmented(
            source_df.join(loaded_tags, "snapshot_tag", "left_anti")
        )
    )
    return (
        counts_before.join(
            count_rows_per_load(source_df, "rows_offered"),
            list(PROVENANCE_COLUMNS),
            "full",
        )
        .join(
            count_rows_per_load(target.read(), "rows_after"),
            list(PROVENANCE_COLUMNS),
            "left",
        )
        .fillna(0)
    )


def _read_latest_snapshot_time(table: Table) -> datetime | None:
    iso_timestamp = table.properties.get(LATEST_SNAPSHOT_PROPERTY)
    return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def _latest_snapshot_properties(latest_ts: datetime | None) -> dict[str, str]:
    return {LATEST_SNAPSHOT_PROPERTY: latest_ts.isoformat()} if latest_ts else {}
