"""Incremental load: find the snapshots missing from the history and append them."""

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, min_by, struct

from snaptrail.functions.times import timestamp_literal
from snaptrail.operators.balance import FILES_PER_TASK, repartition_if_fragmented
from snaptrail.operators.catalog import resolve_catalog
from snaptrail.operators.joins import union_all, filter_by_keys
from snaptrail.operators.ledger import (
    find_failed_exports,
    count_rows_per_load,
    plan_load,
    add_provenance,
)
from snaptrail.schema import PROVENANCE_COLUMNS
from snaptrail.scratch import stash
from snaptrail.sources.history_table import HistoryTable

log = logging.getLogger(__name__)


class ExportFailedError(RuntimeError):
    """Raised when a load stops at a snapshot that the service could not export."""

    def __init__(self, snapshot_hash: str, snapshot_tag: str):
        super().__init__(
            f"Stopped at snapshot {snapshot_tag} ({snapshot_hash}): its export failed"
        )
        self.snapshot_hash = snapshot_hash
        self.snapshot_tag = snapshot_tag


@dataclass(frozen=True)
class LoadPlan:
    """The snapshots to load in one run, materialized so that loading does not change the plan."""

    snapshots: DataFrame
    size: int
    first_tag: str | None
    last_tag: str | None

    def __str__(self) -> str:
        if not self.size:
            return "nothing"
        return f"{self.size} snapshot(s), from {self.first_tag} to {self.last_tag}"


def plan_sync(
    entries: DataFrame,
    history: DataFrame | None,
    max_snapshots: int | None = None,
    daily: bool = True,
) -> LoadPlan:
    """Determine and log which catalog entries to load. A `history` of `None` is treated as empty."""
    available = resolve_catalog(entries, daily)
    loaded = available.limit(0) if history is None else history
    snapshots = stash(plan_load(available, loaded, max_snapshots))
    sort_key = struct("snapshot_ts", "snapshot_hash")
    summary = snapshots.agg(
        F.count("*"), min_by("snapshot_tag", sort_key), max_by("snapshot_tag", sort_key)
    )
    plan = LoadPlan(snapshots, *summary.first())
    log.info("Pending: %s", plan)
    return plan


def sync(
    entries: DataFrame,
    snapshot_rows: DataFrame,
    target: HistoryTable,
    *,
    execute: bool = False,
    max_snapshots: int | None = None,
    daily: bool = True,
    export_tasks: DataFrame | None = None,
) -> LoadPlan:
    """Plan a load and, if `execute` is true, append all planned snapshots in one job.

    With `export_tasks`, the load stops before the first snapshot whose export kept failing, and
    raises `ExportFailedError` after writing the older ones. The next run resumes from there.
    """
    plan = plan_sync(
        entries, target.ledger() if target.exists() else None, max_snapshots, daily
    )
    if not execute:
        return plan

    snapshots_to_load = plan.snapshots
    first_failure = None
    if export_tasks is not None:
        failed_snapshots = snapshots_to_load.join(
            find_failed_exports(export_tasks), "snapshot_hash"
        )
        first_failure = failed_snapshots.orderBy("snapshot_ts", "snapshot_hash").first()
    if first_failure:
        upper_bound = struct(
            timestamp_literal(first_failure.snapshot_ts),
            lit(first_failure.snapshot_hash),
        )
        snapshots_to_load = snapshots_to_load.filter(
            struct("snapshot_ts", "snapshot_hash") < upper_bound
        )

    if plan.size or not target.exists():
        new_rows = add_provenance(snapshot_rows, snapshots_to_load)
        target.append(
            repartition_if_fragmented(new_rows)
            if plan.size > FILES_PER_TASK
            else new_rows
        )
    if first_failure:
        raise ExportFailedError(first_failure.snapshot_hash, first_failure.snapshot_tag)
    return plan


def with_stored_row_counts(
    snapshots: DataFrame, target: HistoryTable, count_column: str
) -> DataFrame:
    """Add `count_column` to `snapshots` with each snapshot's current row count in `target`."""
    row_counts = count_rows_per_load(
        filter_by_keys(target.read(), snapshots, "snapshot_ts"), count_column
    )
    return snapshots.join(row_counts, list(PROVENANCE_COLUMNS), "left").fillna(
        0, count_column
    )


def get_ledger_after_load(plan: LoadPlan, target: HistoryTable) -> DataFrame:
    """Return every load in `target` with its `row_count` and an `is_new` flag for those in `plan`."""
    planned_loads = plan.snapshots.distinct().withColumn("is_new", lit(True))
    return (
        count_rows_per_load(target.read())
        .join(planned_loads, list(PROVENANCE_COLUMNS), "left")
        .fillna(False, "is_new")
    )


def load_until_caught_up(
    entries: DataFrame,
    snapshot_rows: DataFrame,
    target: HistoryTable,
    max_snapshots: int,
) -> DataFrame:
    """Run capped loads until one adds no rows, and return each run's snapshots with `rows_added`.

    An empty snapshot writes no rows to the history, so every run plans it again.
    """
    run_results = []
    for run_no in count(1):
        plan = sync(
            entries, snapshot_rows, target, execute=True, max_snapshots=max_snapshots
        )
        added_counts = stash(
            with_stored_row_counts(plan.snapshots, target, "rows_added")
        )
        run_results.append(added_counts.select(lit(run_no).alias("run_no"), "*"))
        if added_counts.filter("rows_added > 0").isEmpty():
            return union_all(run_results)
