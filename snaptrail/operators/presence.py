"""Track when keys are added and removed. All membership queries build on this module.

The history table is too large to self-join and may be heavily skewed toward one key. Instead, a
single aggregation groups by key and block of days, with one counter per day. Duplicates are
partially aggregated before the shuffle, and consecutive days are then compared within one row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, count_if, expr, first, lag, lead

from snaptrail.functions.rows import all_not_null
from snaptrail.functions.times import timestamp_to_date
from snaptrail.operators.calendar import Calendar

BLOCK_DAYS = 16


def compute_day_over_day_counts(
    history: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return each key's row count on a day (`after`) and on the previous observed day (`before`).

    A row is emitted when either count is positive. `day_no` ranges from 0, where `before` is 0, to
    one past the last observed day, where `after` is 0. Null keys are grouped like any other key.
    """
    # A block's last day is also slot 0 of the next block, so no pair of days spans two blocks.
    # The broadcast table therefore has at most two slots per observed day.
    slots = (
        calendar.frame(history.sparkSession)
        .selectExpr(
            "*",
            f"explode(sequence(day_no DIV {BLOCK_DAYS}, (day_no + 1) DIV {BLOCK_DAYS})) AS _block",
        )
        .selectExpr(
            "day AS _day", "_block", f"day_no + 1 - _block * {BLOCK_DAYS} AS _slot"
        )
    )
    slot_counts_sql = ", ".join(
        f"count_if(_slot = {slot})" for slot in range(BLOCK_DAYS + 1)
    )
    block_counts = (
        history.select(*keys, timestamp_to_date().alias("_day"))
        .join(broadcast(slots), "_day")
        .groupBy(*keys, "_block")
        .agg(expr(f"array({slot_counts_sql})").alias("_counts"))
    )
    return (
        block_counts.selectExpr("*", f"explode(sequence(0, {BLOCK_DAYS - 1})) AS _slot")
        .select(
            *keys,
            expr(f"int(_block * {BLOCK_DAYS} + _slot) AS day_no"),
            expr("_counts[_slot] AS before"),
            expr("_counts[_slot + 1] AS after"),
        )
        .filter("before > 0 OR after > 0")
    )


def transitions(
    history: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return the days on which a key is added (`step` 1) or first absent (`step` -1).

    Keys present on the first day are added on day 0, and keys present on the last day are removed
    one day past it, so a key's steps alternate and sum to 0. Keys containing a null are excluded.
    """
    return (
        compute_day_over_day_counts(history.filter(all_not_null(keys)), keys, calendar)
        .filter("before = 0 OR after = 0")
        .select(*keys, "day_no", expr("if(after > 0, 1, -1) AS step"))
    )


def compute_presence_intervals(
    history: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return each interval of consecutive observed days on which a key is present.

    `start_no` is inclusive and `end_no` is exclusive. `prev_end_no` and `next_start_no` refer to
    the key's adjacent intervals, and `first_no` is the start of its first interval.
    """
    # A key has at most one transition per day, so the calendar size bounds each window partition.
    key_window = Window.partitionBy(*keys).orderBy("day_no")
    return (
        transitions(history, keys, calendar)
        .select(
            *keys,
            "step",
            count_if(col("step") == 1).over(key_window).cast("int").alias("spell_no"),
            first("day_no").over(key_window).alias("first_no"),
            lag("day_no").over(key_window).alias("prev_end_no"),
            col("day_no").alias("start_no"),
            lead("day_no").over(key_window).alias("end_no"),
            lead("day_no", 2).over(key_window).alias("next_start_no"),
        )
        .filter("step = 1")
        .drop("step")
    )
