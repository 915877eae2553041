"""Dataset-level reports on presence, deletions and update frequency."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from snaptrail.functions.times import descending_time_key, seconds_between
from snaptrail.operators.calendar import (
    Calendar,
    filter_history_since,
    max_time_subquery,
)
from snaptrail.operators.joins import join_skewed_lookup, estimate_narrow_row_count
from snaptrail.operators.picking import (
    compute_entity_bounds,
    get_min_row_per_key,
    join_rows_at_bound,
    select_columns_through,
)
from snaptrail.operators.presence import compute_presence_intervals
from snaptrail.operators.sequences import exact_median, with_previous_time
from snaptrail.schema import CUTOFF, KEY_COLUMNS
from snaptrail.scratch import stash


def presence_spells(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Return each interval of consecutive observed days on which a dataset was listed."""
    intervals, calendar = _get_id_presence_intervals(history, since)
    return intervals.select(
        "id",
        "spell_no",
        calendar.day_at(col("start_no")).alias("first_day"),
        calendar.day_at(col("end_no") - 1).alias("last_day"),
        expr("bigint(end_no - start_no) AS days_present"),
        calendar.day_at(col("end_no")).alias("removed_on"),
    )


def confirmed_changes(
    history: DataFrame, min_absent_days: int = 3, since: datetime | None = CUTOFF
) -> DataFrame:
    """Return the daily change log, ignoring gaps of fewer than `min_absent_days` observed days."""
    intervals, calendar = _get_id_presence_intervals(history, since)
    addition_confirmed = (
        f"start_no > 0 AND ifnull(start_no - prev_end_no >= {min_absent_days}, true)"
    )
    removal_confirmed = (
        f"ifnull(next_start_no, {len(calendar.days)}) - end_no >= {min_absent_days}"
    )
    return (
        intervals.selectExpr(
            "id",
            f"stack(2, start_no, true, {addition_confirmed}, end_no, false, {removal_confirmed})"
            " AS (day_no, is_added, is_confirmed)",
        )
        .filter("is_confirmed")
        .select(calendar.day_at(col("day_no")).alias("day"), "id", "is_added")
    )


def flapping_datasets(
    history: DataFrame, min_gaps: int = 3, since: datetime | None = CUTOFF
) -> DataFrame:
    """Find datasets removed and re-added at least `min_gaps` times. Durations are observed days."""
    intervals, calendar = _get_id_presence_intervals(history, since)
    return (
        intervals.withColumn("gap", expr("bigint(start_no - prev_end_no)"))
        .groupBy("id")
        .agg(
            count("gap").alias("gap_count"),
            F.sum("gap").alias("days_missed"),
            F.max("gap").alias("longest_gap"),
            expr("sum(end_no - start_no) AS days_present"),
            calendar.day_at(F.max("start_no")).alias("last_return"),
        )
        .filter(col("gap_count") >= min_gaps)
    )


def deleted_datasets(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Return datasets missing from the latest snapshot, with the snapshot that deleted them."""
    recent_history = filter_history_since(history, since)
    snapshots = recent_history.groupBy("snapshot_ts").agg(
        F.min("snapshot_tag").alias("deleted_in_tag")
    )
    next_snapshots = stash(
        with_previous_time(snapshots, [], "snapshot_ts", "last_seen").selectExpr(
            "last_seen", "snapshot_ts AS deleted_at", "deleted_in_tag"
        )
    )
    bounds = compute_entity_bounds(recent_history.filter("id IS NOT NULL"))
    deleted = stash(
        join_skewed_lookup(bounds, next_snapshots, "last_seen", next_snapshots.count())
    )
    return join_rows_at_bound(
        select_columns_through(recent_history, "permalink"), deleted, "last_seen"
    ).select(
        "id",
        "domain",
        "name",
        "permalink",
        "first_seen",
        "last_seen",
        "deleted_at",
        "deleted_in_tag",
    )


def link_redirects(history: DataFrame) -> DataFrame:
    """Map each dataset's outdated links to its latest link.

    Links change with a dataset's title and portal, so those in older feed entries go stale.
    """
    links = stash(
        history.filter("id IS NOT NULL AND link IS NOT NULL")
        .groupBy("id", "link")
        .agg(F.max("snapshot_ts").alias("last_used"))
    )
    latest_links = stash(
        get_min_row_per_key(links, KEY_COLUMNS, descending_time_key("last_used")).toDF(
            "id", "new_link", "last_seen"
        )
    )
    return (
        join_skewed_lookup(
            links, latest_links, "id", estimate_narrow_row_count(latest_links)
        )
        .filter("last_used < last_seen")
        .selectExpr("id", "link AS old_link", "new_link", "last_used")
    )


def update_cadence(history: DataFrame, min_updates: int = 3) -> DataFrame:
    """Return each dataset's median time between updates and whether it is overdue.

    A dataset is overdue if it is still listed and has been idle for more than twice its median.
    An update is a distinct `updated_at` that is no later than the snapshot it appeared in.
    """
    valid_updated_at = when(expr("updated_at <= snapshot_ts"), col("updated_at"))
    observations = stash(
        history.filter("id IS NOT NULL")
        .groupBy("id", valid_updated_at.alias("updated_at"))
        .agg(F.max("snapshot_ts").alias("last_seen"))
    )
    dataset_stats = observations.groupBy("id").agg(
        count("updated_at").alias("update_count"),
        F.max("updated_at").alias("last_update"),
        F.max("last_seen").alias("last_seen"),
    )
    updates = observations.filter("updated_at IS NOT NULL").drop("last_seen")
    gaps = with_previous_time(updates, KEY_COLUMNS, "updated_at", "previous").select(
        "id", seconds_between(col("previous"), col("updated_at")).alias("gap")
    )
    idle_seconds = seconds_between(col("last_update"), col("last_seen"))
    is_listed = col("last_seen") == max_time_subquery(history)
    return (
        dataset_stats.filter(col("update_count") >= min_updates)
        .join(exact_median(gaps, KEY_COLUMNS, "gap"), "id")
        .select(
            "id",
            "update_count",
            "last_update",
            col("median").cast("double").alias("median_gap_seconds"),
            (is_listed & (idle_seconds > col("median") * 2)).alias("is_overdue"),
        )
    )


def _get_id_presence_intervals(
    history: DataFrame, since: datetime | None
) -> tuple[DataFrame, Calendar]:
    recent_history = filter_history_since(history, since)
    calendar = Calendar.of(recent_history)
    return compute_presence_intervals(recent_history, KEY_COLUMNS, calendar), calendar
