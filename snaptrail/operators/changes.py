"""Change logs of added and removed keys, by day or as net changes per week or month."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, min_by

from snaptrail.functions.rows import all_not_null
from snaptrail.functions.times import (
    Grain,
    timestamp_to_date,
    start_of_day,
    period_start,
)
from snaptrail.operators.balance import expand_copies
from snaptrail.operators.calendar import Calendar, filter_history_since
from snaptrail.operators.presence import compute_day_over_day_counts
from snaptrail.schema import CUTOFF, KEY_COLUMNS


def compute_change_counts(
    history: DataFrame, calendar: Calendar, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the daily change log as one row per distinct change, with its count in `copies`."""
    has_null_key = ~all_not_null(keys)
    return (
        compute_day_over_day_counts(history, keys, calendar)
        .filter(f"day_no BETWEEN 1 AND {calendar.last_no}")
        .filter(has_null_key | expr("before = 0 OR after = 0"))
        .select(
            start_of_day(calendar.day_at(col("day_no"))).alias("day"),
            *keys,
            (has_null_key | expr("after > 0")).alias("is_added"),
            expr("before + after AS copies"),
        )
    )


def compute_distinct_changes(
    history: DataFrame, calendar: Calendar, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the deduplicated daily change log, excluding rows with a null in any key column."""
    return compute_change_counts(
        history.filter(all_not_null(keys)), calendar, keys
    ).drop("copies")


def daily_diff(
    history: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    since: datetime | None = CUTOFF,
) -> DataFrame:
    """Return rows added or removed since the previous observed day: `day`, keys, `is_added`.

    Snapshots from the same date are combined, and the first day is only a baseline. A key added
    or removed with k duplicate rows produces k rows; a change in the duplicate count alone
    produces none. A key containing a null never matches, so it is reported as added on both its
    own day and the next.
    """
    recent_history = filter_history_since(history, since)
    return expand_copies(
        compute_change_counts(recent_history, Calendar.of(recent_history), keys)
    )


def period_diff(
    changes: DataFrame, grain: Grain, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return net changes per week or month: a column named after `grain`, keys, `is_added`.

    A key is reported if its first and last change in the period have the same direction, so an
    addition and a removal within the period cancel out. Keys containing a null are excluded.
    """
    return (
        changes.filter(all_not_null(keys))
        .groupBy(
            start_of_day(period_start(timestamp_to_date("day"), grain)).alias(grain),
            *keys,
        )
        .agg(
            min_by("is_added", "day").alias("_opening"),
            max_by("is_added", "day").alias("is_added"),
        )
        .filter("_opening = is_added")
        .drop("_opening")
    )


def with_grain(changes: DataFrame, grain: str) -> DataFrame:
    """Rename the period column to `period_start` and add `grain`, so grains can be unioned."""
    renamed = changes.withColumnRenamed(grain, "period_start")
    return renamed.select(lit(grain).alias("grain"), "*")
