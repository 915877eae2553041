"""Incrementally update the stored change tables after new or late-arriving snapshots.

A change table records each day's history row count at build time, along with the last revision
(repair or withdrawal) that affected the day. Days where either value has since changed are stale
and get recomputed, so an update needs no state from the load job and is safe to rerun after an
interruption. Only the stale days and their neighbours are read from the history.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from snaptrail.functions.times import get_period_start_date
from snaptrail.operators.calendar import Calendar, filter_history_since, on_days
from snaptrail.operators.changes import period_diff
from snaptrail.plans.models import (
    COVERAGE_PROPERTY,
    Coverage,
    DailyChangesModel,
    Model,
    PeriodChangesModel,
    compute_coverage,
)
from snaptrail.scratch import stash
from snaptrail.sources.table import Table
from snaptrail.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Patch:
    """Replacement `rows` for some partitions of a change table, computed but not yet applied."""

    table: Table
    period_column: str
    periods: frozenset[date]
    rows: DataFrame
    order: Sequence[Column]
    coverage: Coverage

    def stored_rows(self) -> DataFrame:
        """Return the rows currently stored in the table for these periods."""
        return on_days(self.table.read(), self.periods, self.period_column)

    def apply(self) -> None:
        period_starts = [datetime.combine(period, time.min) for period in self.periods]
        self.table.replace_partitions(
            self.rows, period_starts, self.order, {COVERAGE_PROPERTY: self.coverage}
        )


def compute_daily_patch(
    history: DataFrame,
    warehouse: Warehouse,
    model: DailyChangesModel = DailyChangesModel(),
) -> Patch:
    """Compute the patch that brings the stored daily table up to date with `history`."""
    recent_history = filter_history_since(history, model.since)
    return compute_daily_patch_from_reader(
        partial(on_days, recent_history), Calendar.of(recent_history), warehouse, model
    )


def compute_daily_patch_from_reader(
    read_days: Callable[[frozenset[date]], DataFrame],
    calendar: Calendar,
    warehouse: Warehouse,
    model: DailyChangesModel,
) -> Patch:
    """Compute the daily patch from a known calendar and a function that reads selected days."""
    table = warehouse.table(model.name)
    coverage = compute_coverage(calendar, warehouse)
    stale_days = _find_stale_days(table.properties[COVERAGE_PROPERTY], coverage)
    days_to_read = stale_days | {
        prev_day for prev_day, day in pairwise(calendar.days) if day in stale_days
    }
    changes, _ = model.changes(read_days(days_to_read), calendar)
    return Patch(
        table,
        "day",
        stale_days,
        stash(on_days(changes, stale_days, "day")),
        model.order,
        coverage,
    )


def compute_period_patch(warehouse: Warehouse, model: PeriodChangesModel) -> Patch:
    """Compute the patch that brings a weekly or monthly table up to date with the daily table."""
    table = warehouse.table(model.name)
    daily_table = warehouse.table(model.daily.name)
    coverage = daily_table.properties[COVERAGE_PROPERTY]
    stale_days = _find_stale_days(table.properties[COVERAGE_PROPERTY], coverage)
    stale_periods = frozenset(
        get_period_start_date(day, model.grain) for day in stale_days
    )
    observed_days = map(date.fromisoformat, coverage)
    days_to_read = [
        day
        for day in observed_days
        if get_period_start_date(day, model.grain) in stale_periods
    ]
    net_changes = period_diff(
        on_days(daily_table.read(), days_to_read, "day"), model.grain, model.daily.keys
    )
    return Patch(
        table, model.grain, stale_periods, stash(net_changes), model.order, coverage
    )


def update_table(history: DataFrame, warehouse: Warehouse, model: Model) -> None:
    """Patch the model's table if it is an existing change table; otherwise build it in full."""
    table_exists = warehouse.table(model.name).exists()
    if table_exists and isinstance(model, DailyChangesModel):
        compute_daily_patch(history, warehouse, model).apply()
    elif table_exists and isinstance(model, PeriodChangesModel):
        compute_period_patch(warehouse, model).apply()
    else:
        model.build(history, warehouse)


def get_row_count_corrections(patch: Patch) -> DataFrame:
    """Return the rows whose count `patch` will change, with `rows_before` and `rows_after`."""
    return stash(diff_row_counts(patch.stored_rows(), patch.rows))


def diff_row_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the rows whose count differs between the inputs, with `rows_before` and `rows_after`."""
    count_exprs = expr("count_if(NOT is_new) AS rows_before"), expr(
        "count_if(is_new) AS rows_after"
    )
    row_counts = (
        _union_before_after(before_df, after_df)
        .groupBy(*after_df.columns)
        .agg(*count_exprs)
    )
    return row_counts.filter("rows_before <> rows_after")


def get_direction_corrections(patch: Patch) -> DataFrame:
    """Return the net changes `patch` will add, flip or remove, with `old_is_added` and `new_is_added`."""
    directions = (
        _union_before_after(patch.stored_rows(), patch.rows)
        .groupBy(*patch.rows.drop("is_added").columns)
        .agg(
            expr("max(is_added) FILTER (WHERE NOT is_new) AS old_is_added"),
            expr("max(is_added) FILTER (WHERE is_new) AS new_is_added"),
        )
    )
    return stash(directions.filter("old_is_added IS DISTINCT FROM new_is_added"))


def _union_before_after(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    old_df = before_df.withColumn("is_new", lit(False))
    return old_df.unionByName(after_df.withColumn("is_new", lit(True)))


def _find_stale_days(
    stored_coverage: Coverage, current_coverage: Coverage
) -> frozenset[date]:
    """Return the days whose diff is stale because the day or the previous observed day changed."""
    before = _pair_consecutive_days(stored_coverage)
    after = _pair_consecutive_days(current_coverage)
    stale_days = (
        day for day in before.keys() | after.keys() if before.get(day) != after.get(day)
    )
    return frozenset(map(date.fromisoformat, stale_days))


def _pair_consecutive_days(coverage: Coverage) -> dict[str, tuple]:
    return {
        day: (prev_day, coverage[prev_day], coverage[day])
        for prev_day, day in pairwise(sorted(coverage))
    }
