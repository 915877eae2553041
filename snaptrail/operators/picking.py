"""Deterministic deduplication to one row per key.

Ties are broken by taking the *minimum* row, comparing columns in schema order with nulls last.
Using an aggregation instead of a window lets each task reduce its share of a hot key to one row
before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from snaptrail.functions.rows import all_not_null, nulls_last_struct
from snaptrail.functions.times import descending_time_key
from snaptrail.operators.sieve import sieve
from snaptrail.schema import KEY_COLUMNS, PROVENANCE_COLUMNS
from snaptrail.scratch import stash


def get_payload_columns(history: DataFrame) -> list[str]:
    """Return the names of all non-provenance columns."""
    return [name for name in history.columns if name not in PROVENANCE_COLUMNS]


def select_columns_through(history: DataFrame, last_column: str) -> DataFrame:
    """Select the columns up to and including `last_column`, plus `snapshot_ts`.

    Later columns cannot affect the minimum row's values in these columns, so they can be pruned.
    """
    return history.select(
        *history.columns[: history.columns.index(last_column) + 1], "snapshot_ts"
    )


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | None = None
) -> DataFrame:
    """Return the row with the lowest `order_by` per key, breaking ties on the remaining columns."""
    non_key_columns = [name for name in df.columns if name not in keys]
    if not non_key_columns:
        return df.distinct()
    sort_prefix = [] if order_by is None else [order_by.alias("preference")]
    min_row = F.min(
        struct(*sort_prefix, nulls_last_struct(non_key_columns).alias("row"))
    )
    return (
        df.groupBy(*keys)
        .agg(min_row.alias("_least"))
        .select(*keys, "_least.row.*")
        .select(*df.columns)
    )


def compute_entity_bounds(
    history: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return each key's `first_seen` and `last_seen` snapshot time, including null keys."""
    return history.groupBy(*keys).agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
    )


def prefilter_rows_at_bound(
    history: DataFrame, bounds: DataFrame, bound: str, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return each key's rows at its `bound` timestamp in the materialized `bounds`.

    The result may include a few false positives.
    """
    lookup_keys = bounds.filter(all_not_null(keys)).select(
        *keys, col(bound).alias("snapshot_ts")
    )
    # Most keys are first seen on the first day and last seen on the last day.
    full_day_index = 0 if bound == "first_seen" else -1
    return sieve(
        history.filter(all_not_null(keys)),
        lookup_keys,
        [*keys, "snapshot_ts"],
        full_day_index,
    )


def join_rows_at_bound(
    history: DataFrame, bounds: DataFrame, bound: str, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Join the materialized `bounds` to each key's row at `bound` (`first_seen` or `last_seen`)."""
    order_by = (
        col("snapshot_ts")
        if bound == "first_seen"
        else descending_time_key("snapshot_ts")
    )
    deduplicated = get_min_row_per_key(
        prefilter_rows_at_bound(history, bounds, bound, keys), keys, order_by
    )
    return deduplicated.drop("snapshot_ts").join(bounds, list(keys))


def get_latest_rows(history: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Return one row per non-null key, from the latest snapshot that contains it."""
    bounds = stash(compute_entity_bounds(history, keys).drop("first_seen"))
    candidates = prefilter_rows_at_bound(history, bounds, "last_seen", keys)
    return get_min_row_per_key(candidates, keys, descending_time_key("snapshot_ts"))
