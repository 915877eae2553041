"""Derived tables updated incrementally from a stream of history rows, which may be out of order.

Each micro-batch reads and rewrites only the days or ID buckets that it has rows for.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from snaptrail.functions.rows import collect_distinct_strings
from snaptrail.functions.times import GRAINS, Grain, timestamp_to_date, start_of_day
from snaptrail.operators.calendar import Calendar, filter_history_since
from snaptrail.operators.changes import with_grain
from snaptrail.operators.joins import union_all
from snaptrail.operators.lifecycle import merge_lifecycle
from snaptrail.plans.backfill import compute_daily_patch_from_reader, update_table
from snaptrail.plans.models import DailyChangesModel, PeriodChangesModel
from snaptrail.schema import CUTOFF, PROVENANCE_COLUMNS
from snaptrail.scratch import stash
from snaptrail.sources.warehouse import Warehouse
from snaptrail.streaming.arrivals import start_foreach_batch
from snaptrail.streaming.state import ShardedState


class StreamingLifecycle:
    """Track when each ID was seen and whether it still exists, with its latest `detail_columns`.

    State is hash-partitioned by ID into `buckets` buckets, a count fixed by the first micro-batch.
    `exists_in_latest` is computed on read, so IDs absent from a new snapshot need no update.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        detail_columns: Sequence[str] = ("domain", "name"),
        since: datetime | None = CUTOFF,
        name: str = "live_lifecycle",
        buckets: int = 32,
    ):
        self._state = ShardedState(warehouse, name)
        self._columns = ["id", *detail_columns, *PROVENANCE_COLUMNS]
        self._since = since
        self._buckets = buckets
        self._progress = warehouse.progress_folder(name)

    def start(self, history_df: DataFrame, every: str | None = None) -> StreamingQuery:
        projected_df = filter_history_since(history_df, self._since).select(
            *self._columns
        )
        return start_foreach_batch(projected_df, self.add_batch, self._progress, every)

    def read(self) -> DataFrame:
        latest_ts = lit(self._state.properties.get("newest")).cast("timestamp_ntz")
        return self._state.read().withColumn(
            "exists_in_latest", col("last_seen") == latest_ts
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._state.includes(batch_id):
            return
        properties = self._state.properties
        buckets = properties.get("buckets", self._buckets)
        bucket_col = expr(
            f"if(id IS NULL, NULL, string(pmod(xxhash64(id), {buckets})))"
        )
        latest_ts = greatest(
            F.max("snapshot_ts"), lit(properties.get("newest")).cast("timestamp_ntz")
        )
        affected_buckets, latest_ts = batch_df.agg(
            collect_set(bucket_col), latest_ts.cast("string")
        ).first()
        existing_df = self._state.read(affected_buckets) if properties else None
        merged_df = merge_lifecycle(existing_df, batch_df, lit(None)).drop(
            "exists_in_latest"
        )
        sharded_df = merged_df.withColumn("shard", bucket_col)
        self._state.write(sharded_df, batch_id, newest=latest_ts, buckets=buckets)


class StreamingChanges:
    """Maintain a deduplicated daily change log without null IDs, and its net changes for `grains`.

    Each micro-batch is reduced to its distinct IDs per day. The affected and adjacent days and
    periods are then recomputed, which retracts or redates changes invalidated by a late snapshot.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        grains: Sequence[Grain] = GRAINS,
        since: datetime | None = CUTOFF,
        prefix: str = "live_",
    ):
        self.warehouse = warehouse
        self._since = since
        self._daily = DailyChangesModel(
            since=None, name=f"{prefix}daily_diff", distinct=True
        )
        self._periods = [
            PeriodChangesModel(grain, self._daily, prefix) for grain in grains
        ]
        self._sightings = ShardedState(warehouse, f"{prefix}sightings")

    def start(self, history_df: DataFrame, every: str | None = None) -> StreamingQuery:
        projected_df = filter_history_since(history_df, self._since).select(
            "id", "snapshot_ts"
        )
        checkpoint_location = self.warehouse.progress_folder(self._daily.name)
        return start_foreach_batch(
            projected_df, self.add_batch, checkpoint_location, every
        )

    def read(self) -> DataFrame:
        """Read the daily change log."""
        return self.warehouse.table(self._daily.name).read()

    def read_periods(self) -> DataFrame:
        """Read the net changes for all grains, labelled by `grain` and `period_start`."""
        return union_all(
            with_grain(self.warehouse.table(model.name).read(), model.grain)
            for model in self._periods
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._sightings.includes(batch_id):
            self._note_sightings(batch_df, batch_id)
        row_counts = dict(sorted(self._sightings.properties["sizes"].items()))
        calendar = Calendar(
            tuple(map(date.fromisoformat, row_counts)), tuple(row_counts.values())
        )
        if self.warehouse.table(self._daily.name).exists():
            compute_daily_patch_from_reader(
                self._read_days, calendar, self.warehouse, self._daily
            ).apply()
        else:
            self._daily.build(self._sightings.read(), self.warehouse)
        for model in self._periods:
            update_table(batch_df, self.warehouse, model)

    def _note_sightings(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch into the distinct IDs per day, keeping the row counts of other days."""
        new_df = batch_df.select(
            "id", start_of_day(timestamp_to_date()).alias("snapshot_ts")
        )
        merged_df = stash(
            self._sightings.joined_by(new_df, _collect_distinct_days(new_df)).distinct()
        )
        batch_calendar = Calendar.of(merged_df)
        row_counts = self._sightings.properties.get("sizes", {})
        row_counts |= dict(
            zip(map(date.isoformat, batch_calendar.days), batch_calendar.row_counts)
        )
        self._sightings.write(
            merged_df.withColumn("shard", timestamp_to_date()),
            batch_id,
            sizes=row_counts,
        )

    def _read_days(self, days: frozenset[date]) -> DataFrame:
        return self._sightings.read(map(date.isoformat, days))


class StreamingDomainCounts:
    """Maintain exact counts of rows, null IDs and distinct IDs per day and domain."""

    def __init__(self, warehouse: Warehouse, name: str = "live_domain_counts"):
        self._counts = ShardedState(warehouse, name)
        self._sightings = ShardedState(warehouse, f"{name}_sightings")
        self._progress = warehouse.progress_folder(name)

    def start(self, history_df: DataFrame, every: str | None = None) -> StreamingQuery:
        projected_df = history_df.select("domain", "id", "snapshot_ts")
        return start_foreach_batch(projected_df, self.add_batch, self._progress, every)

    def read(self) -> DataFrame:
        return self._counts.read()

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._sightings.includes(batch_id):
            new_df = batch_df.select(
                timestamp_to_date().alias("day"), "domain", "id", expr("1L AS copies")
            )
            grouped = self._sightings.joined_by(
                new_df, _collect_distinct_days(batch_df)
            ).groupBy("day", "domain", "id")
            id_counts_df = grouped.agg(F.sum("copies").alias("copies"))
            self._sightings.write(
                id_counts_df.withColumn("shard", col("day")), batch_id
            )
        if not self._counts.includes(batch_id):
            domain_counts_df = (
                self._sightings.read(self._sightings.last_written())
                .groupBy("day", "domain")
                .agg(
                    expr("sum(copies) AS row_count"),
                    expr("sum(if(id IS NULL, copies, 0)) AS null_id_rows"),
                    expr("count(id) AS datasets"),
                )
            )
            self._counts.write(
                domain_counts_df.withColumn("shard", col("day")), batch_id
            )


def _collect_distinct_days(df: DataFrame) -> list[str]:
    return [day for [day] in collect_distinct_strings(df, timestamp_to_date())]
