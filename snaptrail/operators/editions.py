"""Collapse daily snapshots into dataset versions with validity intervals (SCD Type 2)."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, row_number, struct

from snaptrail.functions.rows import fingerprint
from snaptrail.functions.times import (
    timestamp_to_date,
    start_of_day,
    descending_time_key,
)
from snaptrail.operators.calendar import Calendar
from snaptrail.operators.picking import get_min_row_per_key, get_payload_columns
from snaptrail.operators.presence import transitions
from snaptrail.operators.sieve import sieve
from snaptrail.scratch import stash


def build_daily_versions(
    history: DataFrame,
    calendar: Calendar,
    tracked_columns: Sequence[str],
    row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return each id's `tracked_columns` per interval of observed days [`start_no`, `end_no`).

    A day's values come from the id's latest row that day among those that pass `row_filter`,
    which must depend only on the tracked columns. Consecutive versions may have equal values.

    Fingerprints identify the days on which a change may have occurred. Only the rows for those
    days are then fetched, passed to `row_filter` and shuffled.
    """
    df = history.filter("id IS NOT NULL").select(
        *get_payload_columns(history), "snapshot_ts"
    )
    intervals = stash(_find_unchanged_intervals(df, calendar, tracked_columns))
    candidates = sieve(
        df.withColumn("day", timestamp_to_date()),
        intervals.withColumn("snapshot_ts", start_of_day(col("day"))),
        ["id", "day"],
    )
    latest_rows = get_min_row_per_key(
        row_filter(candidates), ["id", "day"], descending_time_key("snapshot_ts")
    )
    return latest_rows.join(intervals, ["id", "day"]).select(
        "id", *tracked_columns, "start_no", "end_no"
    )


def dataset_versions(history: DataFrame) -> DataFrame:
    """Return one row per maximal interval of observed days in which an id's payload is unchanged.

    `valid_to` is the first observed day after the interval, or null for the current version.
    """
    calendar = Calendar.of(history)
    payload_columns = get_payload_columns(history)
    id_window = Window.partitionBy("id").orderBy("start_no")
    unbounded_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = (
        build_daily_versions(
            history, calendar, [name for name in payload_columns if name != "id"]
        )
        .select("id", "start_no", "end_no", struct(*payload_columns).alias("payload"))
        .withColumns(
            {
                "prev_payload": lag("payload").over(id_window),
                "prev_end_no": lag("end_no").over(id_window),
                "final_end_no": F.max("end_no").over(unbounded_window),
            }
        )
        .filter("NOT (prev_end_no <=> start_no AND prev_payload <=> payload)")
    )
    # A version ends with its last interval, the one just before the next version's start.
    end_no = coalesce(lead("prev_end_no").over(id_window), "final_end_no")
    return version_starts.select(
        "payload.*",
        row_number().over(id_window).alias("version_no"),
        calendar.day_at(col("start_no")).alias("valid_from"),
        calendar.day_at(end_no).alias("valid_to"),
    )


def _find_unchanged_intervals(
    df: DataFrame, calendar: Calendar, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return intervals where all of an id's rows match, and one-day intervals where they differ."""
    fingerprints = df.select(
        "id", fingerprint(df, tracked_columns).alias("content"), "snapshot_ts"
    )
    id_window = Window.partitionBy("id").orderBy("day_no")
    intervals = (
        transitions(fingerprints, ["id", "content"], calendar)
        .groupBy("id", "day_no")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "next_no": lead("day_no").over(id_window),
                "variants": F.sum("step").over(id_window),
            }
        )
    )
    return (
        intervals.filter("variants > 0")
        .selectExpr("*", "if(variants = 1, next_no - day_no, 1) AS length")
        .selectExpr("*", "explode(sequence(day_no, next_no - 1, length)) AS start_no")
        .select(
            "id",
            calendar.day_at(col("start_no")).alias("day"),
            "start_no",
            expr("start_no + length AS end_no"),
        )
    )
