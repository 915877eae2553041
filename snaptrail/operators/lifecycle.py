"""Build the lifecycle table: each key's latest payload and when it was first and last seen."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from snaptrail.functions.rows import nulls_last_struct
from snaptrail.functions.times import descending_time_key
from snaptrail.operators.balance import (
    MAX_COPIES_WITHOUT_SHUFFLE,
    count_duplicates,
    expand_copies,
    get_copy_stats,
)
from snaptrail.operators.calendar import filter_history_since, max_time_subquery
from snaptrail.operators.picking import (
    compute_entity_bounds,
    get_payload_columns,
    prefilter_rows_at_bound,
)
from snaptrail.schema import CUTOFF, KEY_COLUMNS, PROVENANCE_COLUMNS
from snaptrail.scratch import stash

FIRST_LAST_SEEN_COLUMNS = (
    "first_seen",
    "last_seen",
    "first_seen_in_tag",
    "last_seen_in_tag",
    "first_seen_in_image",
    "last_seen_in_image",
)


def entity_lifecycle(
    history: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    since: datetime | None = CUTOFF,
) -> DataFrame:
    """Return each non-null key's latest payload, first/last seen columns and `exists_in_latest`.

    Rows are not deduplicated: a key with m rows when first seen and n when last seen produces
    m * n rows. Duplicates are carried through the join as counts and expanded afterwards. For
    exactly one row per key, use `merge_lifecycle`.
    """
    return build_lifecycle_with_size(history, keys, since)[0]


def build_lifecycle_with_size(
    history: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    since: datetime | None = CUTOFF,
) -> tuple[DataFrame, int]:
    """Return `entity_lifecycle` and its estimated row count, shuffling the payload at most once."""
    recent_history = filter_history_since(history, since)
    bounds = stash(compute_entity_bounds(recent_history, keys))
    first_rows = prefilter_rows_at_bound(
        recent_history.select(*keys, *PROVENANCE_COLUMNS), bounds, "first_seen", keys
    )
    # One row per key and load at `first_seen`, regardless of how many duplicates the load has.
    first_seen_counts = stash(
        count_duplicates(_rename_provenance_for_bound(first_rows, "first_seen"))
        .join(bounds, [*keys, "first_seen"])
        .withColumn(
            "exists_in_latest",
            col("last_seen") == max_time_subquery(bounds, "last_seen"),
        )
    )
    n_rows, max_copies = get_copy_stats(first_seen_counts)
    last_rows = _rename_provenance_for_bound(
        prefilter_rows_at_bound(recent_history, bounds, "last_seen", keys), "last_seen"
    )
    with_counts = last_rows.join(first_seen_counts, [*keys, "last_seen"]).select(
        *get_payload_columns(recent_history),
        *FIRST_LAST_SEEN_COLUMNS,
        "exists_in_latest",
        "copies",
    )
    expanded = expand_copies(
        with_counts.filter(col("copies") <= MAX_COPIES_WITHOUT_SHUFFLE),
        n_rows,
        MAX_COPIES_WITHOUT_SHUFFLE,
    )
    if max_copies <= MAX_COPIES_WITHOUT_SHUFFLE:
        return expanded, n_rows
    high_fanout = stash(with_counts.filter(col("copies") > MAX_COPIES_WITHOUT_SHUFFLE))
    n_fanout_rows, _ = get_copy_stats(high_fanout)
    return (
        expanded.unionByName(expand_copies(high_fanout, n_fanout_rows)),
        n_rows + n_fanout_rows,
    )


def merge_lifecycle(
    existing: DataFrame | None,
    new_rows: DataFrame,
    latest_ts: Column,
    keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Upsert history rows into a lifecycle table with one row per key, creating it if needed.

    `latest_ts` is the maximum snapshot time across existing and new rows. Every column is a
    minimum under some ordering, so the merge is idempotent and handles late or out-of-order rows.
    """
    payload_columns = get_payload_columns(new_rows)
    non_key_columns = [name for name in payload_columns if name not in keys]
    bounds = stash(compute_entity_bounds(new_rows, keys))
    first_rows = prefilter_rows_at_bound(
        new_rows.select(*keys, *PROVENANCE_COLUMNS), bounds, "first_seen", keys
    )
    last_rows = prefilter_rows_at_bound(new_rows, bounds, "last_seen", keys)
    candidates = _rename_provenance_for_bound(first_rows, "first_seen").unionByName(
        _rename_provenance_for_bound(last_rows, "last_seen"), allowMissingColumns=True
    )
    if existing is not None:
        candidates = candidates.unionByName(existing.drop("exists_in_latest"))

    first_struct = nulls_last_struct(
        ["first_seen", "first_seen_in_image", "first_seen_in_tag"]
    )
    last_struct = nulls_last_struct(
        ["last_seen", *non_key_columns, "last_seen_in_image", "last_seen_in_tag"]
    )
    return (
        candidates.groupBy(*keys)
        .agg(
            F.min(first_struct).alias("_first"),
            F.min(
                struct(descending_time_key("last_seen"), last_struct.alias("row"))
            ).alias("_last"),
        )
        .select(*keys, "_first.*", "_last.row.*")
        .select(
            *payload_columns,
            *FIRST_LAST_SEEN_COLUMNS,
            (col("last_seen") == latest_ts).alias("exists_in_latest"),
        )
    )


def _rename_provenance_for_bound(df: DataFrame, bound: str) -> DataFrame:
    return df.withColumnsRenamed(
        {
            "snapshot_ts": bound,
            "snapshot_tag": f"{bound}_in_tag",
            "snapshot_hash": f"{bound}_in_image",
        }
    )
