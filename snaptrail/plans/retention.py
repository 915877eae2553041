"""Retraction, archival and small-file compaction for a stored history.

Each job writes the rows to their new location first and then switches readers over atomically, so
a rerun after an interruption neither loses nor duplicates rows.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, input_file_name, lit

from snaptrail.functions.rows import (
    all_not_null,
    collect_distinct_strings,
    create_df_from_strings,
)
from snaptrail.functions.times import GRAINS, get_period_start_date
from snaptrail.operators.balance import ROWS_PER_TASK
from snaptrail.operators.calendar import Calendar, filter_history_since, on_days
from snaptrail.operators.joins import union_all
from snaptrail.plans.build import build_tables
from snaptrail.plans.models import Model
from snaptrail.plans.vacuum import VacuumCandidate, vacuum
from snaptrail.reports.audits import audit_ledger
from snaptrail.schema import CUTOFF, PROVENANCE_COLUMNS, PROVENANCE_SCHEMA
from snaptrail.scratch import stash
from snaptrail.session import overriding
from snaptrail.sources.warehouse import HISTORY_TABLE, Warehouse

ARCHIVE_TABLE = "archived_history"
QUARANTINE_TABLE = "retracted_history"
RETENTION_DAYS = 30
# Compaction uses one scan per load, so this batch size bounds the size of the query plan.
LOADS_PER_REVISION = 100


def retract_loads(
    entries: DataFrame,
    warehouse: Warehouse,
    models: Iterable[Model | str] | None = None,
) -> DataFrame:
    """Retract the loads that no longer match the catalog, and return them with their `status`.

    Their rows are moved to the `retracted_history` table, and the derived tables are updated.
    """
    history = warehouse.history
    audit_df = audit_ledger(entries, history.read())
    invalid_loads = stash(
        audit_df.filter("status <> 'current'").select(*PROVENANCE_COLUMNS, "status")
    )
    if not invalid_loads.isEmpty():
        warehouse.history_table(QUARANTINE_TABLE).replace_loads(
            invalid_loads, history.read_loads(invalid_loads)
        )
        history.withdraw_loads(invalid_loads)
    build_tables(history.read(), warehouse, models, incremental=True)
    return invalid_loads


def archive_history(
    warehouse: Warehouse,
    recent_days: int = RETENTION_DAYS,
    since: datetime | None = CUTOFF,
) -> DataFrame:
    """Move expired loads to the `archived_history` table and return them.

    The history retains its last day, the `recent_days` before it, and the boundary days needed to
    compute weekly and monthly changes. Archived loads are not reloaded.
    """
    if recent_days < 0:
        raise ValueError(f"recent_days cannot be negative, got {recent_days}")
    history = warehouse.history
    archive = warehouse.history_table(ARCHIVE_TABLE)
    loads = stash(history.read().select(*PROVENANCE_COLUMNS).distinct())
    loads_since_cutoff = filter_history_since(loads, since)
    retained_loads = on_days(
        loads_since_cutoff,
        _get_retained_days(Calendar.of(loads_since_cutoff).days, recent_days),
    )
    expired_loads = stash(
        loads.join(retained_loads, list(PROVENANCE_COLUMNS), "left_anti")
    )
    archive.create(history.read().schema)
    if not expired_loads.isEmpty():
        archive.replace_loads(expired_loads, history.read_loads(expired_loads))
        history.withdraw_loads(expired_loads, archived=True)
    return expired_loads


def compact_history(
    warehouse: Warehouse, rows_per_file: int = ROWS_PER_TASK
) -> list[VacuumCandidate]:
    """Compact loads with at least twice their target file count, then vacuum the replaced files.

    Readers see the same rows throughout, and no derived table becomes stale. A load's files are
    co-located, so they are coalesced by the tasks that read them, without a shuffle.
    """
    history = warehouse.history
    spark = warehouse.spark
    history_df = history.read()
    target_files = ceil(col("row_count") / rows_per_file)
    fragmented_loads = count_files(history_df).filter(
        all_not_null(PROVENANCE_COLUMNS) & (col("files") >= 2 * target_files)
    )
    pending_loads = collect_distinct_strings(
        fragmented_loads, *PROVENANCE_COLUMNS, target_files
    )
    for start in range(0, len(pending_loads), LOADS_PER_REVISION):
        batch = pending_loads[start : start + LOADS_PER_REVISION]
        compacted_df = union_all(
            _filter_by_load(history_df, load).coalesce(int(num_files))
            for *load, num_files in batch
        )
        # Spark would otherwise run a union of single partitions as one task.
        with overriding(spark, "spark.sql.unionOutputPartitioning", "false"):
            replaced_loads = stash(
                create_df_from_strings(spark, batch, PROVENANCE_SCHEMA)
            )
            history.replace_loads(replaced_loads, compacted_df, same_rows=True)
    return vacuum(warehouse, HISTORY_TABLE)


def count_files(df: DataFrame) -> DataFrame:
    """Return each load's `row_count` and number of `files`. `df` must be a scan of stored rows."""
    file_row_counts = (
        df.withColumn("file", input_file_name())
        .groupBy(*PROVENANCE_COLUMNS, "file")
        .count()
    )
    agg_exprs = F.sum("count").alias("row_count"), count("*").alias("files")
    return file_row_counts.groupBy(*PROVENANCE_COLUMNS).agg(*agg_exprs)


def _filter_by_load(df: DataFrame, provenance: Sequence[str]) -> DataFrame:
    for field, value in zip(PROVENANCE_SCHEMA, provenance):
        df = df.filter(col(field.name) == lit(value).cast(field.dataType))
    return df


def _get_retained_days(days: Sequence[date], recent_days: int) -> set[date]:
    period_ends = {
        (grain, get_period_start_date(day, grain)): day
        for grain in GRAINS
        for day in days
    }
    days_in_window = (
        day for day in days if days[-1] - day <= timedelta(days=recent_days)
    )
    return {*days[:1], *period_ends.values(), *days_in_window}
