"""Track loaded and pending snapshots. Load state is derived solely from the history table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, row_number

from snaptrail.operators.joins import broadcast_if_small, filter_by_keys
from snaptrail.schema import PROVENANCE_COLUMNS

# Maximum number of export requests to the service before a load fails.
MAX_EXPORT_ATTEMPTS = 3


def get_loaded_snapshots(history: DataFrame) -> DataFrame:
    """Return the snapshots loaded into `history`, oldest first."""
    return (
        history.select(*PROVENANCE_COLUMNS)
        .distinct()
        .orderBy("snapshot_ts", *PROVENANCE_COLUMNS[:2])
    )


def count_rows_per_load(
    history: DataFrame, count_column: str = "row_count"
) -> DataFrame:
    """Return the row count of each load in `history`."""
    return history.groupBy(*PROVENANCE_COLUMNS).agg(count("*").alias(count_column))


def plan_load(
    snapshots: DataFrame, history: DataFrame, max_snapshots: int | None = None
) -> DataFrame:
    """Return the resolved `snapshots` whose tag is not yet in `history`.

    Timestamps are not compared, so gaps of any age are backfilled. `max_snapshots` limits the
    result to the oldest snapshots; `None` and 0 mean no limit.
    """
    if max_snapshots is not None and max_snapshots < 0:
        raise ValueError(f"max_snapshots cannot be negative, got {max_snapshots}")
    loaded_tags = history.select("snapshot_tag").distinct()
    pending = snapshots.join(loaded_tags, "snapshot_tag", "left_anti").select(
        *PROVENANCE_COLUMNS
    )
    if not max_snapshots:
        return pending
    return pending.orderBy("snapshot_ts", *PROVENANCE_COLUMNS[:2]).limit(max_snapshots)


def with_load_order(plan: DataFrame) -> DataFrame:
    """Add `load_order`, numbering the plan's snapshots from 1, oldest first."""
    # An unpartitioned window is safe here because there is only one row per pending snapshot.
    oldest_first = Window.orderBy("snapshot_ts", *PROVENANCE_COLUMNS[:2])
    return plan.select(
        row_number().over(oldest_first).alias("load_order"), *PROVENANCE_COLUMNS
    )


def add_provenance(snapshot_rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Return rows of the snapshots in the materialized `plan`, with provenance columns added."""
    payload_columns = [
        name for name in snapshot_rows.columns if name not in PROVENANCE_COLUMNS
    ]
    return (
        filter_by_keys(snapshot_rows, plan, "snapshot_hash")
        .select("snapshot_hash", *payload_columns)
        .join(broadcast_if_small(plan), "snapshot_hash")
        .select(*payload_columns, *PROVENANCE_COLUMNS)
    )


def find_failed_exports(
    export_tasks: DataFrame, max_attempts: int = MAX_EXPORT_ATTEMPTS
) -> DataFrame:
    """Return the `snapshot_hash` of each snapshot whose first `max_attempts` exports all failed."""
    attempt_window = Window.partitionBy("snapshot_hash").orderBy(
        asc_nulls_last("started"), "task_id"
    )
    return (
        export_tasks.withColumn("attempt", row_number().over(attempt_window))
        .filter(col("attempt") <= max_attempts)
        .filter("status IS DISTINCT FROM 'SUCCESS'")
        .groupBy("snapshot_hash")
        .count()
        .filter(col("count") == max_attempts)
        .drop("count")
    )


def sync_status(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Return a one-row summary of how far `history` lags behind the resolved `snapshots`."""
    listed = snapshots.select("snapshot_tag", col("snapshot_ts").alias("listed_ts"))
    loaded = history.select(*PROVENANCE_COLUMNS).distinct().drop("snapshot_hash")
    by_tag = (
        listed.unionByName(loaded, allowMissingColumns=True)
        .groupBy("snapshot_tag")
        .agg(
            count("listed_ts").alias("listings"),
            F.min("listed_ts").alias("first_listed"),
            F.max("listed_ts").alias("last_listed"),
            count("snapshot_ts").alias("loads"),
            F.max("snapshot_ts").alias("last_loaded"),
        )
    )
    return by_tag.selectExpr(
        "ifnull(sum(listings), 0) AS available",
        "ifnull(sum(loads), 0) AS loaded",
        "max_by(snapshot_tag, (last_loaded, snapshot_tag))"
        " FILTER (WHERE loads > 0) AS latest_loaded_tag",
        "max(last_loaded) AS latest_loaded_ts",
        "ifnull(sum(listings) FILTER (WHERE loads = 0), 0) AS pending",
        "min_by(snapshot_tag, (first_listed, snapshot_tag))"
        " FILTER (WHERE loads = 0) AS first_pending_tag",
        "max_by(snapshot_tag, (last_listed, snapshot_tag))"
        " FILTER (WHERE loads = 0) AS last_pending_tag",
    )
