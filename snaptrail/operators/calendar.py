"""The observed days of a history table, i.e. the dates that have at least one row."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    datediff,
    get,
    lag,
    posexplode,
)

from snaptrail.functions.times import (
    date_array,
    timestamp_to_date,
    is_on_dates,
    start_of_day,
    timestamp_literal,
)
from snaptrail.schema import CUTOFF


def filter_history_since(
    history: DataFrame, since: datetime | None = CUTOFF
) -> DataFrame:
    """Return rows from snapshots taken strictly after `since`, or all rows if it is `None`."""
    return (
        history
        if since is None
        else history.filter(col("snapshot_ts") > timestamp_literal(since))
    )


def on_days(
    rows: DataFrame, days: Collection[date], column: str = "snapshot_ts"
) -> DataFrame:
    """Return rows whose `column` falls on one of `days`. Other date partitions are pruned."""
    return rows.filter(is_on_dates(days, column))


def newest_snapshot(history: DataFrame) -> datetime | None:
    """Return the latest snapshot time, collected eagerly so a filter on it can prune the scan."""
    return history.agg(F.max("snapshot_ts")).first()[0]


def max_time_subquery(rows: DataFrame, column: str = "snapshot_ts") -> Column:
    """Return the maximum of `column` as a scalar subquery."""
    return rows.agg(F.max(column)).scalar()


@dataclass(frozen=True)
class Calendar:
    """The observed days, indexed from 0, with their row counts and the latest snapshot time.

    There is one entry per date regardless of history size, so the calendar is collected once and
    embedded in query plans as literals. Consecutive indexes are consecutive *observed* days, even
    if there is a gap between their dates.
    """

    days: tuple[date, ...] = ()
    row_counts: tuple[int, ...] = ()
    newest: datetime | None = None

    @classmethod
    def of(cls, history: DataFrame) -> Self:
        daily_stats = (
            history.groupBy(timestamp_to_date())
            .agg(count("*"), F.max("snapshot_ts"))
            .collect()
        )
        if not daily_stats:
            return cls()
        days, row_counts, max_timestamps = zip(*sorted(daily_stats))
        return cls(days, row_counts, max_timestamps[-1])

    @property
    def last_no(self) -> int:
        """The index of the last observed day, or -1 if the calendar is empty."""
        return len(self.days) - 1

    def day_at(self, day_no: Column) -> Column:
        """Return the date at index `day_no`, or null if the index is out of range."""
        return get(date_array(self.days), day_no)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per observed day: `day_no`, `day`."""
        indexed_days = posexplode(date_array(self.days)).alias("day_no", "day")
        return spark.range(1, numPartitions=1).select(indexed_days)

    def number(self, rows: DataFrame) -> DataFrame:
        """Add `day_no` by joining on `day`. Rows whose day was not observed are dropped."""
        return rows.join(broadcast(self.frame(rows.sparkSession)), "day")


def observation_calendar(
    history: DataFrame, since: datetime | None = CUTOFF
) -> DataFrame:
    """Pair each observed day with the previous one to show gaps and multi-snapshot days."""
    daily_counts = (
        filter_history_since(history, since)
        .groupBy(timestamp_to_date().alias("date"))
        .agg(count_distinct("snapshot_hash").alias("snapshot_count"))
    )
    # An unpartitioned window is safe here because there is only one row per date.
    with_prev_date = daily_counts.withColumn(
        "prev_date", lag("date").over(Window.orderBy("date"))
    )
    return with_prev_date.select(
        start_of_day(col("date")).alias("day"),
        start_of_day(col("prev_date")).alias("prev_day"),
        datediff("date", "prev_date").alias("gap_days"),
        "snapshot_count",
    )
