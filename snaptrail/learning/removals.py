"""Predict which listed datasets are likely to be removed, so they can be archived first."""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    when,
)

from snaptrail.functions.json_values import get_json_string, parse_json_objects
from snaptrail.functions.text import distinct_words
from snaptrail.functions.times import date_array, timestamp_to_date, descending_time_key
from snaptrail.learning.convergence import MAX_ITERATIONS, warn_if_not_converged
from snaptrail.operators.calendar import Calendar, on_days
from snaptrail.operators.picking import get_min_row_per_key, select_columns_through
from snaptrail.operators.snapshots import filter_by_snapshots
from snaptrail.scratch import stash

NUM_FEATURE_BUCKETS = 1 << 14
# Precision of the Gaussian prior on each weight. Regularization weakens as the training set grows.
PRIOR_PRECISION = 12.0
NEW_DATASET_DAYS = 30


def removal_risk(
    history_df: DataFrame, split_date: date, horizon_days: int = 35
) -> DataFrame:
    """Predict the `risk` of removal within `horizon_days` for IDs on the last day before the split.

    The logistic regression is trained only on features and outcomes from before `split_date`. Later
    rows are used only for `was_removed`, which is true if the ID is absent on the history's last day.
    """
    all_days = Calendar.of(history_df).days
    past_days = all_days[: bisect_left(all_days, split_date)]
    train_windows = _build_training_windows(past_days, timedelta(days=horizon_days))
    scoring_window = {past_days[-1]: all_days[-1]} if past_days else {}
    examples_df = stash(
        _build_examples(
            history_df.filter("id IS NOT NULL"), train_windows | scoring_window
        )
    )
    train_df = on_days(examples_df, train_windows, "day")
    scoring_df = on_days(examples_df, scoring_window, "day")

    num_examples, num_removed = train_df.agg(
        count("*"), count_if("was_removed")
    ).first()
    if num_removed in (0, num_examples):
        return scoring_df.select(
            "id",
            lit((num_removed + 1) / (num_examples + 2)).alias("risk"),
            "was_removed",
        )

    classifier = LogisticRegression(
        regParam=PRIOR_PRECISION / num_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURE_BUCKETS
    )
    labelled_df = train_df.withColumn("label", col("was_removed").cast("double"))
    model = Pipeline(stages=[hashing_tf, classifier]).fit(labelled_df)
    warn_if_not_converged(
        "removal model", model.stages[-1].summary.totalIterations, MAX_ITERATIONS
    )
    # Round because floating-point summation order changes the last digits between runs.
    risk = F.round(vector_to_array(col("probability"))[1], 4)
    return model.transform(scoring_df).select("id", risk.alias("risk"), "was_removed")


def _build_training_windows(
    days: Sequence[date], horizon: timedelta
) -> dict[date, date]:
    """Split `days` into consecutive windows of about `horizon`, returned as `{start: end}`."""
    windows = {}
    end_idx = len(days) - 1
    while end_idx > 0:
        start_idx = max(bisect_right(days, days[end_idx] - horizon) - 1, 0)
        if windows and days[end_idx] - days[start_idx] < horizon / 2:
            break
        windows[days[start_idx]] = days[end_idx]
        end_idx = start_idx
    return windows


def _build_examples(history_df: DataFrame, windows: Mapping[date, date]) -> DataFrame:
    """Build one labelled example for each ID present on a window's start `day`.

    `traits` holds the features as of that day. `was_removed` is true if the ID is absent on the
    window's end day.
    """
    start_rows_df = select_columns_through(
        filter_by_snapshots(history_df, on_days(history_df, windows)), "resource"
    ).withColumn("day", timestamp_to_date())
    latest_df = get_min_row_per_key(
        start_rows_df, ["id", "day"], descending_time_key("snapshot_ts")
    )
    features_df = parse_json_objects(latest_df, asset="resource").select(
        "id", "day", _extract_features()
    )

    window_bounds = arrays_zip(
        date_array(windows).alias("day"), date_array(windows.values()).alias("end")
    )
    # Safe to broadcast: there are fewer windows than observed days.
    windows_df = broadcast(
        history_df.sparkSession.range(1, numPartitions=1).select(inline(window_bounds))
    )
    retained_df = (
        on_days(history_df, windows.values())
        .select("id", timestamp_to_date().alias("end"))
        .join(windows_df, "end")
        .select("id", "day", lit(False).alias("was_removed"))
        .distinct()
    )
    return features_df.join(retained_df, ["id", "day"], "left").fillna(
        True, "was_removed"
    )


def _extract_features() -> Column:
    """Return an array of feature tokens: `name=value` pairs and the words in the dataset's title."""
    age_days = datediff("day", timestamp_to_date("created_at"))
    features = {
        "portal": col("domain"),
        "type": get_json_string(col("asset"), "$.type"),
        "is_view": get_json_string(col("asset"), "$.parent_id").isNotNull(),
        "is_described": expr("ifnull(trim(description), '') NOT IN ('', 'NULL')"),
        "is_young": age_days <= NEW_DATASET_DAYS,
        "age": _log_bucket(age_days),
        "idle": _log_bucket(datediff("day", timestamp_to_date("updated_at"))),
    }
    tokens = (
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    )
    return concat(array(*tokens), distinct_words(col("name"))).alias("traits")


def _log_bucket(num_days: Column) -> Column:
    """Bucket a day count on a base-4 log scale: 0 for 0-3 days, 1 for 4-15 days, and so on."""
    return when(num_days >= 0, floor(log(4.0, greatest(num_days, lit(1)))))
