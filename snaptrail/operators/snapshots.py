"""Snapshot comparison and point-in-time lookups on a history."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    explode,
    expr,
    lead,
    struct,
    trunc,
    when,
)

from snaptrail.functions.times import timestamp_to_date, start_of_day, timestamp_literal
from snaptrail.operators.joins import filter_by_keys
from snaptrail.operators.picking import get_min_row_per_key, get_payload_columns
from snaptrail.schema import KEY_COLUMNS
from snaptrail.scratch import stash


def filter_by_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Filter `history` to the hashes and timestamps in `snapshots`, skipping other data on read.

    The timestamp filter prunes partitions. Spark cannot push TIMESTAMP_NTZ predicates down to
    Parquet, so the hash filter is what skips row groups in an unpartitioned history.
    """
    return filter_by_keys(history, snapshots, "snapshot_hash", "snapshot_ts")


def get_snapshot_at(history: DataFrame, timestamp: datetime | None) -> DataFrame:
    """Return the rows of the snapshot taken exactly at `timestamp`, or no rows if it is `None`."""
    return filter_by_snapshots(
        history, history.filter(col("snapshot_ts") == timestamp_literal(timestamp))
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Return one row per non-null id, keeping the payload that sorts first."""
    return get_min_row_per_key(
        df.filter("id IS NOT NULL").select(*get_payload_columns(df)), KEY_COLUMNS
    )


def compare_states(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two DataFrames that each have one row per id, using a full outer join.

    Returns each id with its new payload, or its old one if deleted; an `action` of `inserted`,
    `deleted`, `updated` or `unchanged`; and the list of `changed_columns` if it is on both sides.
    """
    value_columns = [name for name in old_df.columns if name != "id"]
    changed_columns_sql = ", ".join(
        f"if(old.`{name}` <=> new.`{name}`, NULL, '{name}')" for name in value_columns
    )
    return (
        old_df.select("id", struct(*value_columns).alias("old"))
        .join(new_df.select("id", struct(*value_columns).alias("new")), "id", "full")
        .selectExpr(
            "id",
            "coalesce(new, old) AS shown",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'deleted'
                    WHEN old <=> new THEN 'unchanged'
                    ELSE 'updated' END AS action""",
            f"""CASE WHEN old IS NOT NULL AND new IS NOT NULL
                     THEN array_compact(array({changed_columns_sql})) END AS changed_columns""",
        )
        .select("id", "shown.*", "action", "changed_columns")
    )


def compare_snapshots(
    history: DataFrame, old_time: datetime | None, new_time: datetime | None
) -> DataFrame:
    """Return the ids `added`, `removed` or `edited` between two snapshots, with changed columns."""
    old_df, new_df = (
        deduplicate_by_id(get_snapshot_at(history, timestamp))
        for timestamp in (old_time, new_time)
    )
    return (
        compare_states(old_df, new_df)
        .filter("action <> 'unchanged'")
        .selectExpr(
            "id",
            "decode(action, 'inserted', 'added', 'deleted', 'removed', 'edited') AS change",
            "array_join(changed_columns, ',') AS changed_columns",
            "domain",
            "name",
        )
    )


def get_catalog_at_month_starts(history: DataFrame) -> DataFrame:
    """Return the distinct payloads as of midnight on each month start that `history` spans."""
    snapshots = stash(history.select("snapshot_hash", "snapshot_ts").distinct())
    # Safe to broadcast: there is only one row per month.
    as_of_times = broadcast(_get_month_start_snapshot_times(snapshots))
    payload_columns = get_payload_columns(history)
    return (
        filter_by_snapshots(history, snapshots.join(as_of_times, "snapshot_ts"))
        .filter("id IS NOT NULL")
        .select("snapshot_ts", *payload_columns)
        .distinct()
        .join(as_of_times, "snapshot_ts")
        .select("as_of", "snapshot_ts", *payload_columns)
    )


def _get_month_start_snapshot_times(snapshots: DataFrame) -> DataFrame:
    """Map each month start (`as_of`) to the timestamp of the latest snapshot at or before it."""
    month = trunc(timestamp_to_date(), "month")
    is_month_start = col("snapshot_ts") == start_of_day(month)
    effective_month = when(is_month_start, month).otherwise(add_months(month, 1))
    latest_per_month = (
        snapshots.groupBy(effective_month.alias("due"))
        .agg(F.max("snapshot_ts").alias("snapshot_ts"))
        .withColumn("next_due", lead("due").over(Window.orderBy("due")))
    )
    # Forward-fill months that have no snapshot, but emit no month start after the latest snapshot.
    months = expr(
        "sequence(due, ifnull(add_months(next_due, -1), due), INTERVAL 1 MONTH)"
    )
    return (
        latest_per_month.filter(col("next_due").isNotNull() | is_month_start)
        .select(explode(months).alias("month"), "snapshot_ts")
        .select(start_of_day(col("month")).alias("as_of"), "snapshot_ts")
    )
