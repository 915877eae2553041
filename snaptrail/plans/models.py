"""Model definitions for derived tables. Each reads the history or previously built tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last

from snaptrail.functions.times import Grain
from snaptrail.operators.balance import expand_copies, get_copy_stats
from snaptrail.operators.calendar import Calendar, filter_history_since
from snaptrail.operators.changes import (
    compute_change_counts,
    compute_distinct_changes,
    period_diff,
)
from snaptrail.operators.lifecycle import build_lifecycle_with_size
from snaptrail.schema import CUTOFF, KEY_COLUMNS
from snaptrail.scratch import stash
from snaptrail.sources.warehouse import Warehouse

# Table property recording the state of the history that a change table was built from.
COVERAGE_PROPERTY = "history_rows_by_day"
Coverage = dict[str, list[int]]


class Model(Protocol):
    @property
    def name(self) -> str:
        """The name of the table."""

    def build(self, history: DataFrame, warehouse: Warehouse) -> None:
        """Create or fully replace the table."""


@dataclass(frozen=True)
class LifecycleModel:
    """Builds `entity_lifecycle`, sorted by `order_by`."""

    keys: Sequence[str] = KEY_COLUMNS
    since: datetime | None = CUTOFF
    order_by: Sequence[str] = ("domain", "name")
    name: str = "entity_lifecycle"

    @property
    def order(self) -> list[Column]:
        return [asc_nulls_last(column) for column in self.order_by]

    def build(self, history: DataFrame, warehouse: Warehouse) -> None:
        lifecycle_df, n_rows = build_lifecycle_with_size(history, self.keys, self.since)
        warehouse.table(self.name).replace(
            lifecycle_df, order_by=self.order, n_rows=n_rows
        )


@dataclass(frozen=True)
class DailyChangesModel:
    """Builds `daily_diff`, partitioned by day so that individual days can be backfilled."""

    keys: Sequence[str] = KEY_COLUMNS
    since: datetime | None = CUTOFF
    name: str = "daily_diff"
    # If true, deduplicate changes and drop null keys.
    distinct: bool = False

    @property
    def order(self) -> list[Column]:
        return _period_sort_order("day", self.keys)

    def changes(self, history: DataFrame, calendar: Calendar) -> tuple[DataFrame, int]:
        """Return the daily changes, backed by materialized data for reuse, and their row count."""
        if self.distinct:
            changes_df = stash(compute_distinct_changes(history, calendar, self.keys))
            return changes_df, changes_df.count()
        change_counts = stash(compute_change_counts(history, calendar, self.keys))
        n_rows, max_copies = get_copy_stats(change_counts)
        return expand_copies(change_counts, n_rows, max_copies), n_rows

    def build(self, history: DataFrame, warehouse: Warehouse) -> None:
        recent_history = filter_history_since(history, self.since)
        calendar = Calendar.of(recent_history)
        changes_df, n_rows = self.changes(recent_history, calendar)
        properties = {COVERAGE_PROPERTY: compute_coverage(calendar, warehouse)}
        warehouse.table(self.name).replace(
            changes_df, "day", self.order, properties, n_rows
        )


@dataclass(frozen=True)
class PeriodChangesModel:
    """Builds `weekly_diff` or `monthly_diff` as the net changes of the stored daily table."""

    grain: Grain
    daily: DailyChangesModel = DailyChangesModel()
    prefix: str = ""

    @property
    def name(self) -> str:
        return f"{self.prefix}{self.grain}ly_diff"

    @property
    def order(self) -> list[Column]:
        return _period_sort_order(self.grain, self.daily.keys)

    def build(self, history: DataFrame, warehouse: Warehouse) -> None:
        daily_table = warehouse.table(self.daily.name)
        self.build_from(
            daily_table.read(), daily_table.properties[COVERAGE_PROPERTY], warehouse
        )

    def build_from(
        self, daily_changes: DataFrame, coverage: Coverage, warehouse: Warehouse
    ) -> None:
        """Build the table from a daily change log, which does not have to be a stored table."""
        net_changes = stash(period_diff(daily_changes, self.grain, self.daily.keys))
        properties = {COVERAGE_PROPERTY: coverage}
        warehouse.table(self.name).replace(
            net_changes, self.grain, self.order, properties, net_changes.count()
        )


@dataclass(frozen=True)
class SqlModel:
    """A user-defined `SELECT` query that can reference `dataset_history` and any warehouse table."""

    name: str
    query: str

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a model from a SQL file, using the file's stem as the table name."""
        path = Path(path)
        query = path.read_text(encoding="utf-8").strip()
        if not query:
            raise ValueError(f"The model file {path} is empty")
        return cls(path.stem, query)

    def build(self, history: DataFrame, warehouse: Warehouse) -> None:
        warehouse.table(self.name).replace(warehouse.sql(self.query, history))


def get_standard_models(
    keys: Sequence[str] = KEY_COLUMNS, since: datetime | None = CUTOFF
) -> list[Model]:
    """Return the lifecycle model and the daily, monthly and weekly change models, in build order."""
    daily = DailyChangesModel(keys, since)
    monthly = PeriodChangesModel("month", daily)
    weekly = PeriodChangesModel("week", daily)
    return [LifecycleModel(keys, since), daily, monthly, weekly]


def compute_coverage(calendar: Calendar, warehouse: Warehouse) -> Coverage:
    """Compute the `COVERAGE_PROPERTY` value: each day's row count and last revision (0 if none)."""
    revisions = warehouse.history.revised_days()
    days = map(date.isoformat, calendar.days)
    return {
        day: [row_count, revisions.get(day, 0)]
        for day, row_count in zip(days, calendar.row_counts)
    }


def _period_sort_order(period_column: str, keys: Sequence[str]) -> list[Column]:
    return [asc(period_column), *map(asc_nulls_last, keys)]
