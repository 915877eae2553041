"""Maintenance jobs that repair and deduplicate a history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from snaptrail.functions.times import timestamp_to_date, descending_time_key
from snaptrail.operators.balance import repartition_if_fragmented, sort_with_salt
from snaptrail.operators.joins import broadcast_if_small
from snaptrail.operators.ledger import add_provenance
from snaptrail.operators.picking import get_min_row_per_key
from snaptrail.operators.quality import reconcile_loads
from snaptrail.operators.sieve import flag_candidates
from snaptrail.operators.snapshots import filter_by_snapshots
from snaptrail.schema import PROVENANCE_COLUMNS
from snaptrail.scratch import stash
from snaptrail.sources.history_table import HistoryTable

_DEDUPE_KEYS = ("snapshot_ts", "id")


def repair_history(snapshot_rows: DataFrame, target: HistoryTable) -> DataFrame:
    """Reload the loads that differ from their source export, and return them."""
    reconciliation = reconcile_loads(target.read(), snapshot_rows)
    mismatched_loads = stash(
        reconciliation.filter("NOT is_equal").select(*PROVENANCE_COLUMNS)
    )
    if not mismatched_loads.isEmpty():
        target.replace_loads(
            mismatched_loads, add_provenance(snapshot_rows, mismatched_loads)
        )
    return mismatched_loads


def dedupe_history(
    history: DataFrame, clean_table: HistoryTable, quarantine_table: HistoryTable
) -> None:
    """Deduplicate `history` by splitting it into two new tables, without dropping any rows.

    `clean_table` gets the most recently updated row per id from the earliest load of each date.
    `quarantine_table` gets the rest, with a `reason`: `other load`, `null id` or `repeated id`.

    Most ids occur once per load. Their rows are written directly from the scan, and only
    potential duplicates are shuffled.
    """
    ranked_loads = stash(_rank_loads_by_date(history))
    first_load_rows = _filter_by_loads(history, ranked_loads.filter("place = 1"))
    other_load_rows = _filter_by_loads(history, ranked_loads.filter("place > 1"))
    non_null_df = first_load_rows.filter("id IS NOT NULL")
    duplicate_keys = stash(
        non_null_df.groupBy(*_DEDUPE_KEYS).count().filter("count > 1")
    )

    flagged_df = flag_candidates(first_load_rows, duplicate_keys, _DEDUPE_KEYS)
    needs_dedupe = expr("is_candidate OR id IS NULL")
    deduped_df, rejected_df = _split_duplicates(
        flagged_df.filter(needs_dedupe).drop("is_candidate")
    )
    unique_df = flagged_df.filter(~needs_dedupe).drop("is_candidate")
    clean_table.append(repartition_if_fragmented(unique_df).unionByName(deduped_df))
    rejected_load_rows = repartition_if_fragmented(other_load_rows).withColumn(
        "reason", lit("other load")
    )
    reason = expr("if(id IS NULL, 'null id', 'repeated id')")
    quarantine_table.append(
        rejected_load_rows.unionByName(rejected_df.withColumn("reason", reason))
    )


def _rank_loads_by_date(history: DataFrame) -> DataFrame:
    """Return each load with its rank (`place`) within its date, earliest first."""
    date_window = Window.partitionBy(timestamp_to_date()).orderBy(
        "snapshot_ts", "snapshot_hash", desc("snapshot_tag")
    )
    return (
        history.select(*PROVENANCE_COLUMNS)
        .distinct()
        .withColumn("place", row_number().over(date_window))
    )


def _filter_by_loads(history: DataFrame, loads: DataFrame) -> DataFrame:
    matched_df = filter_by_snapshots(history, loads).join(
        broadcast_if_small(loads), list(PROVENANCE_COLUMNS), "left_semi"
    )
    return matched_df.select(*history.columns)


def _split_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the latest row per id and load, and the rest (duplicates and null ids)."""
    # Materialize so the row numbers are stable. They distinguish duplicates and give a skew-free join key.
    numbered_df = stash(df.withColumn("row_no", monotonically_increasing_id()))
    non_null_df = numbered_df.filter("id IS NOT NULL")
    deduped_df = stash(
        get_min_row_per_key(
            non_null_df, _DEDUPE_KEYS, descending_time_key("updated_at")
        )
    )
    rejected_df = numbered_df.join(deduped_df, "row_no", "left_anti")
    return _repartition_by_load(deduped_df), _repartition_by_load(rejected_df)


def _repartition_by_load(numbered_df: DataFrame) -> DataFrame:
    """Cluster rows by load so that each task does not write a small file for every load."""
    return sort_with_salt(numbered_df, ["snapshot_ts", "row_no"]).drop("row_no")
