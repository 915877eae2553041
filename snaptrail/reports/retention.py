"""Retention and survival reports for new datasets. Datasets present on the first observed day are
excluded because their start date is unknown."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, product

from snaptrail.functions.times import (
    date_array,
    timestamp_to_date,
    get_period_start_date,
    period_start,
)
from snaptrail.operators.calendar import Calendar, filter_history_since
from snaptrail.operators.picking import compute_entity_bounds
from snaptrail.operators.presence import transitions
from snaptrail.schema import CUTOFF, KEY_COLUMNS


def cohort_retention(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Group datasets into cohorts by first-seen week and return the share listed at each week's end."""
    recent_history = filter_history_since(history, since)
    calendar = Calendar.of(recent_history)
    week_ends = {
        get_period_start_date(day, "week"): day for day in calendar.days
    }.values()
    cohort_changes = (
        transitions(recent_history, KEY_COLUMNS, calendar)
        .withColumn("first_no", F.min("day_no").over(Window.partitionBy("id")))
        .filter("first_no > 0")
        .groupBy(
            period_start(calendar.day_at(col("first_no")), "week").alias("cohort_week"),
            calendar.day_at(col("day_no")).alias("day"),
        )
        .agg(
            F.sum("step").alias("step"),
            expr("count_if(day_no = first_no) AS newcomers"),
        )
    )
    # From here on, the row count is bounded by the calendar alone: cohorts x days x weeks.
    return (
        cohort_changes.withColumn("week_end", explode(date_array(week_ends)))
        .filter("week_end >= cohort_week")
        .groupBy("cohort_week", period_start(col("week_end"), "week").alias("week"))
        .agg(
            F.sum("newcomers").alias("cohort_size"),
            expr("sum(if(day <= week_end, step, 0)) AS retained"),
        )
        .withColumn("retention", expr("retained / cohort_size"))
    )


def survival_curve(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the probability of staying listed, by age in days.

    A dataset is removed on the next observed day after it was last seen, or censored if there is none.
    """
    recent_history = filter_history_since(history, since)
    calendar = Calendar.of(recent_history)
    lifetimes = (
        compute_entity_bounds(recent_history.filter("id IS NOT NULL"))
        .select(
            timestamp_to_date("first_seen").alias("first_day"),
            timestamp_to_date("last_seen").alias("day"),
        )
        .filter(col("first_day") > calendar.day_at(lit(0)))
    )
    counts_by_age = (
        calendar.number(lifetimes)
        .withColumn("removed_on", calendar.day_at(col("day_no") + 1))
        .groupBy(expr("datediff(ifnull(removed_on, day), first_day) AS age_days"))
        .agg(count("removed_on").alias("removed"), count("*").alias("ended"))
    )
    # Unpartitioned windows are safe here because the input has only one row per age in days.
    at_risk = F.sum("ended").over(Window.orderBy(desc("age_days")))
    survival = product(expr("1 - removed / at_risk")).over(Window.orderBy("age_days"))
    return counts_by_age.withColumn("at_risk", at_risk).select(
        "age_days",
        "at_risk",
        "removed",
        expr("ended - removed AS censored"),
        survival.alias("survival"),
    )
