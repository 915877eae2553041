"""Approximate reports based on sketches built during the scan, which avoids shuffling ids."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from snaptrail.functions.json_values import (
    get_json_array,
    get_json_string,
    parse_json_objects,
)
from snaptrail.functions.text import normalize_label
from snaptrail.functions.times import (
    GRAINS,
    date_array,
    timestamp_to_date,
    period_start,
)
from snaptrail.operators.calendar import filter_history_since
from snaptrail.schema import CUTOFF
from snaptrail.scratch import stash

# Log2 of the sketch sizes. The standard error is at most 0.8% for a distinct count and
# 0.006 for a similarity.
HLL_LOG_SIZE = 14
THETA_LOG_SIZE = 13
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def daily_sketches(history: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of the ids per `day` and `domain`."""
    # Hash the id first, because the sketch ignores empty strings.
    return (
        history.filter("id IS NOT NULL AND domain IS NOT NULL")
        .groupBy(timestamp_to_date().alias("day"), "domain")
        .agg(hll_sketch_agg(xxhash64("id"), HLL_LOG_SIZE).alias("sketch"))
    )


def distinct_datasets(sketches: DataFrame) -> DataFrame:
    """Estimate each portal's distinct id count per week and month from `daily_sketches`."""
    day = col("day")
    periods = (
        struct(
            lit(grain).alias("grain"), period_start(day, grain).alias("period_start")
        )
        for grain in GRAINS
    )
    return (
        sketches.select(inline(array(*periods)), "domain", "sketch")
        .groupBy("grain", "period_start", "domain")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("datasets_estimate"))
    )


def age_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily percentiles of the time since each row's last update, in whole seconds."""
    age_seconds = expr("CAST(snapshot_ts - updated_at AS BIGINT)")
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        history.filter("updated_at <= snapshot_ts")
        .groupBy(timestamp_to_date().alias("day"))
        .agg(
            count("*").alias("row_count"),
            percentile_approx(age_seconds, quantiles, PERCENTILE_ACCURACY).alias(
                "age_seconds"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select("day", "row_count", inline(arrays_zip("percentile", "age_seconds")))
        .select("day", "percentile", "row_count", "age_seconds")
    )


def day_overlap(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Estimate the Jaccard similarity of the id sets for every pair of observed days.

    Each day is aggregated into a theta sketch. Only the sketches are joined, so the cost of the
    pairwise comparison depends on the number of days rather than the number of datasets.
    """
    sketches = stash(
        filter_history_since(history, since)
        .filter("id IS NOT NULL")
        .groupBy(timestamp_to_date().alias("day"))
        .agg(theta_sketch_agg(xxhash64("id"), THETA_LOG_SIZE).alias("sketch"))
    )
    days = [day for (day,) in sketches.select("day").collect()]
    day_pairs = (
        sketches.select(
            col("day").alias("day_a"), explode(date_array(days)).alias("day_b")
        )
        .filter("day_a < day_b")
        .repartition(history.sparkSession.sparkContext.defaultParallelism, "day_a")
    )
    # These three estimates share one sampling threshold, which a direct union estimate would not.
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    only_a_size = theta_sketch_estimate(theta_difference("a", "b"))
    only_b_size = theta_sketch_estimate(theta_difference("b", "a"))
    return (
        day_pairs.join(sketches.toDF("day_a", "a"), "day_a")
        .join(sketches.toDF("day_b", "b"), "day_b")
        .select(
            "day_a",
            "day_b",
            datediff("day_b", "day_a").alias("gap_days"),
            (intersection_size / (intersection_size + only_a_size + only_b_size)).alias(
                "similarity"
            ),
        )
    )


def frequent_keywords(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the keywords that make up at least `min_share` of each month's keyword occurrences.

    Instead of using a sketch, this pre-aggregates by distinct classification, so counts are exact.
    A dataset's classification stays the same for weeks, so this avoids most of the JSON parsing,
    which is the main cost.
    """
    month = period_start(timestamp_to_date(), "month").alias("month")
    classification_counts = history.groupBy(month, "classification").count()
    keyword_counts = stash(
        parse_json_objects(classification_counts, subject="classification")
        .select(
            "month",
            "count",
            explode(get_json_array(col("subject"), "$.keywords")).alias("entry"),
        )
        .groupBy(
            "month", normalize_label(get_json_string(col("entry"))).alias("keyword")
        )
        .agg(F.sum("count").alias("count_estimate"))
        .filter("keyword <> ''")
    )
    monthly_totals = keyword_counts.groupBy("month").agg(
        F.sum("count_estimate").alias("month_total")
    )
    # `monthly_totals` has one row per month, so it is safe to broadcast.
    return keyword_counts.join(broadcast(monthly_totals), "month").filter(
        col("count_estimate") / col("month_total") >= min_share
    )
