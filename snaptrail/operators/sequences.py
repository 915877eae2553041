"""Exact per-key order statistics that handle keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    hour,
    lag,
    row_number,
    struct,
)

from snaptrail.functions.times import timestamp_to_date
from snaptrail.operators.joins import join_skewed_lookup
from snaptrail.scratch import stash

# Keys with more values than this are never sorted in a single task.
SORTED_VALUES = 100_000
MEDIAN_BUCKETS = 1_024


def with_previous_time(
    df: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    """Add the key's previous `time` as column `name`. Timestamps must be unique within a key.

    Rows are sorted within hourly buckets, and the first row of each bucket takes the last
    timestamp of the preceding bucket.
    """
    bucket_keys = [*keys, "_date", "_hour"]
    bucketed = df.withColumns({"_date": timestamp_to_date(time), "_hour": hour(time)})
    key_window = Window.partitionBy(*keys).orderBy("_date", "_hour")
    prev_bucket_times = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.max(time).alias("_last"))
        .select(*bucket_keys, lag("_last").over(key_window).alias("_carried"))
    )
    prev_time_in_bucket = lag(time).over(Window.partitionBy(*bucket_keys).orderBy(time))
    return bucketed.join(prev_bucket_times, bucket_keys).select(
        *df.columns, coalesce(prev_time_in_bucket, "_carried").alias(name)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the `median` of each key's non-null values, averaging the middle two if needed."""
    keyed = df.select(struct(*keys).alias("key"), col(value).alias("value"))
    values = stash(keyed.filter("value IS NOT NULL"))
    key_stats = values.groupBy("key").agg(
        count("*").alias("size"), *_min_max_aggregates()
    )
    hot_keys = stash(key_stats.filter(col("size") > SORTED_VALUES))
    if n_hot_keys := hot_keys.count():
        with_hot_key_size = join_skewed_lookup(
            values, hot_keys.select("key", "size"), "key", n_hot_keys, "left"
        )
        middle_values = _middles_by_sorting(
            with_hot_key_size.filter("size IS NULL")
        ).unionByName(_find_medians_by_bucketing(values, hot_keys, n_hot_keys))
    else:
        middle_values = _middles_by_sorting(values)
    return (
        middle_values.groupBy("key")
        .agg(avg("value").alias("median"))
        .select("key.*", "median")
    )


def _middles_by_sorting(values: DataFrame) -> DataFrame:
    key_window = Window.partitionBy("key")
    rank = row_number().over(key_window.orderBy("value"))
    ranked = values.withColumn("beyond", 2 * rank - count("*").over(key_window))
    return ranked.filter("beyond BETWEEN 0 AND 2").select("key", "value")


def _find_medians_by_bucketing(
    values: DataFrame, hot_keys: DataFrame, n_hot_keys: int
) -> DataFrame:
    """Find each hot key's middle values by iterative histogram refinement.

    Each iteration counts values per bucket and narrows the range to the bucket containing the
    target rank, until a single distinct value remains.
    """
    search_ranges = hot_keys.selectExpr(
        "key", "low", "high", "size", "explode(array(1, 2)) AS side"
    )
    search_ranges = search_ranges.withColumn("rank", expr("(size + side) DIV 2")).drop(
        "size"
    )
    normalized_value_sql = (
        "ifnull(try_divide(double(value - low), double(high - low)), 0)"
    )
    cumulative_window = Window.partitionBy("key", "side").orderBy("low")
    while not search_ranges.filter("low < high").isEmpty():
        search_ranges = stash(
            join_skewed_lookup(values, search_ranges, "key", 2 * n_hot_keys)
            .filter("value BETWEEN low AND high")
            .groupBy(
                "key",
                "side",
                "rank",
                floor(expr(normalized_value_sql) * MEDIAN_BUCKETS),
            )
            .agg(count("*").alias("size"), *_min_max_aggregates())
            .withColumn(
                "rank",
                col("rank") + col("size") - F.sum("size").over(cumulative_window),
            )
            .filter("rank BETWEEN 1 AND size")
            .select("key", "side", "rank", "low", "high")
        )
    return search_ranges.selectExpr("key", "low AS value")


def _min_max_aggregates() -> tuple[Column, Column]:
    return F.min("value").alias("low"), F.max("value").alias("high")
