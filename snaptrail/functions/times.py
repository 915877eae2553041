"""Helpers for dates and timezone-naive timestamps (`timestamp_ntz`).

`date_trunc`, `timestampdiff` and `lit(datetime)` convert through a time zone, which shifts values
that fall in a daylight saving time gap. These expressions avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, trunc, when

Grain = Literal["week", "month"]
GRAINS: tuple[Grain, ...] = ("week", "month")

# ISO 8601 timestamp without a time zone, with up to six fractional digits.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def timestamp_literal(ts: datetime | None) -> Column:
    """Return `ts` as a `timestamp_ntz` literal."""
    return lit(ts.isoformat() if ts else None).cast("timestamp_ntz")


def date_array(dates: Iterable[date]) -> Column:
    """Return `dates` as an array literal."""
    return expr(f"CAST(array({_format_date_literals(dates)}) AS ARRAY<DATE>)")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp such as `2022-01-12T00:24:51.4442`. Other formats return null."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_to_date(ts_col: str = "snapshot_ts") -> Column:
    """Cast a timestamp column to a date."""
    return col(ts_col).cast("date")


def is_on_dates(dates: Iterable[date], ts_col: str = "snapshot_ts") -> Column:
    """Return true if `ts_col` falls on one of `dates`."""
    date_literals = _format_date_literals(sorted(dates))
    return expr(
        f"CAST(`{ts_col}` AS DATE) IN ({date_literals})" if date_literals else "false"
    )


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz`."""
    return day.cast("timestamp_ntz")


def period_start(day: Column, grain: Grain) -> Column:
    """Truncate `day` to the start of its week (Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; use one of {GRAINS}")
    return trunc(day, grain)


def get_period_start_date(day: date, grain: Grain) -> date:
    """Truncate a Python `date` to the start of its week or month, like `period_start`."""
    return (
        day - timedelta(days=day.weekday()) if grain == "week" else day.replace(day=1)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal, with 86,400 seconds per day."""
    return (end - start).cast("decimal(18, 6)")


def descending_time_key(ts_col: str) -> Column:
    """Return a key whose ascending order sorts by `ts_col` descending, nulls last."""
    return expr(f"struct(`{ts_col}` IS NULL, TIMESTAMP_NTZ '1970-01-01' - `{ts_col}`)")


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in dates)
