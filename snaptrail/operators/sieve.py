"""Pre-filter history rows with a Bloom filter during the scan to reduce shuffle volume.

Most jobs first use narrow columns to identify the rows they need, such as each dataset's latest
row. That key set is too large to broadcast, and joining on it would shuffle every payload. Instead
it is hashed into a Bloom filter of bounded size. The filter has no false negatives, and its false
positives are removed by the exact join or aggregation that follows.

Spark's own runtime Bloom filters do not apply here, as they need a small, filtered build side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from snaptrail.functions.times import is_on_dates
from snaptrail.operators.calendar import Calendar, on_days

# The filter is a table of blocks, each of eight 64-bit words. A key sets six bits of one word.
WORDS_PER_BLOCK = 8
# Cap the broadcast bit array at 64 MB. The first 1 MB is cheap enough to always allocate.
MAX_BLOCKS, FREE_BLOCKS = 1_000_000, 16_000
# At this load factor the false positive rate is about 1 in 7. It scales with the cube of the load.
MAX_KEYS_PER_BLOCK = 95


def sieve(
    history: DataFrame,
    lookup_df: DataFrame,
    key_columns: Sequence[str],
    bypass_day_index: int | None = None,
) -> DataFrame:
    """Return the history rows that match `lookup_df` on `key_columns`, plus some false positives.

    `lookup_df` must be materialized with `stash`, and its `snapshot_ts` must fall on the same date
    as the rows to match. Other dates are not read. Set `bypass_day_index` to 0 or -1 if nearly all
    rows of the first or last lookup date are needed, so that date bypasses the filter.
    """
    calendar = Calendar.of(lookup_df)
    flagged = _flag_with_bloom_filter(
        on_days(history, calendar.days),
        lookup_df,
        key_columns,
        calendar,
        bypass_day_index,
    )
    return flagged.filter("is_candidate").drop("is_candidate")


def flag_candidates(
    history: DataFrame, lookup_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add an `is_candidate` column to `history` that is true for the rows `sieve` would keep."""
    return _flag_with_bloom_filter(
        history, lookup_df, key_columns, Calendar.of(lookup_df), None
    )


def _flag_with_bloom_filter(
    history: DataFrame,
    lookup_df: DataFrame,
    key_columns: Sequence[str],
    days: Calendar,
    bypass_day_index: int | None,
) -> DataFrame:
    # If the keys exceed the filter's capacity, the days with the most keys bypass it: they benefit least.
    key_counts = {
        day: row_count for row_count, day in sorted(zip(days.row_counts, days.days))
    }
    if key_counts and bypass_day_index is not None:
        del key_counts[days.days[bypass_day_index]]
    while sum(key_counts.values()) > MAX_BLOCKS * MAX_KEYS_PER_BLOCK:
        key_counts.popitem()
    is_bypassed = is_on_dates(set(days.days) - set(key_counts))
    if not key_counts:
        return history.withColumn("is_candidate", is_bypassed)

    # Each key is probed once per day, so use a lower load factor when there are more days.
    keys_per_block = MAX_KEYS_PER_BLOCK / len(key_counts) ** (1 / 3)
    num_blocks = min(
        int(sum(key_counts.values()) / keys_per_block) + FREE_BLOCKS, MAX_BLOCKS
    )
    words_sql = ", ".join(
        f"bit_or(if(_word = {word}, _mask, 0))" for word in range(WORDS_PER_BLOCK)
    )
    bloom_filter = (
        _with_bloom_position(lookup_df.filter(~is_bypassed), key_columns, num_blocks)
        .groupBy("_block")
        .agg(expr(f"array({words_sql}) AS _words"))
    )
    is_in_filter = expr("(ifnull(_words[_word], 0) & _mask) = _mask")
    return (
        _with_bloom_position(history, key_columns, num_blocks)
        .join(broadcast(bloom_filter), "_block", "left")
        .select(*history.columns, (is_in_filter | is_bypassed).alias("is_candidate"))
    )


def _with_bloom_position(
    df: DataFrame, key_columns: Sequence[str], num_blocks: int
) -> DataFrame:
    """Derive each row's block index, word index and bitmask from the hash of its key."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
        for offset in range(0, 36, 6)
    )
    return df.withColumn("_hash", xxhash64(*key_columns)).selectExpr(
        "*",
        f"{mask_sql} AS _mask",
        f"int(shiftrightunsigned(_hash, 36) % {WORDS_PER_BLOCK}) AS _word",
        f"shiftrightunsigned(_hash, 39) % {num_blocks} AS _block",
    )
