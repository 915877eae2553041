"""User-facing reports of additions and removals, enriched with each dataset's latest attributes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, row_number

from snaptrail.functions.json_values import get_json_string, parse_json_objects
from snaptrail.functions.times import (
    GRAINS,
    timestamp_to_date,
    start_of_day,
    period_start,
    timestamp_literal,
)
from snaptrail.operators.calendar import Calendar, filter_history_since
from snaptrail.operators.changes import (
    compute_distinct_changes,
    period_diff,
    with_grain,
)
from snaptrail.operators.joins import union_all
from snaptrail.operators.picking import (
    compute_entity_bounds,
    get_latest_rows,
    join_rows_at_bound,
    select_columns_through,
)
from snaptrail.schema import CUTOFF
from snaptrail.scratch import stash

_TOTALS_EXPRS = ("count_if(is_added) AS added", "count_if(NOT is_added) AS removed")


def change_feed(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Return daily, weekly and monthly changes with the dataset's latest portal, title and link."""
    recent_history = filter_history_since(history, since)
    calendar = Calendar.of(recent_history)
    daily_changes = stash(compute_distinct_changes(recent_history, calendar))
    changes = union_all(
        with_grain(
            daily_changes if grain == "day" else period_diff(daily_changes, grain),
            grain,
        )
        for grain in ("day", *GRAINS)
    )
    return changes.join(
        _get_latest_rows_for_changes(daily_changes, recent_history, "permalink"), "id"
    ).select(
        *changes.columns,
        "domain",
        "name",
        "description",
        "permalink",
        (col("last_seen") == timestamp_literal(calendar.newest)).alias(
            "exists_in_latest"
        ),
    )


def weekly_digest(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Count weekly net changes per portal. Additions that are not `first_time` are relistings."""
    recent_history = filter_history_since(history, since)
    weekly_changes = period_diff(
        compute_distinct_changes(recent_history, Calendar.of(recent_history)), "week"
    )
    latest_rows = join_rows_at_bound(
        select_columns_through(recent_history, "domain"),
        stash(compute_entity_bounds(recent_history)),
        "last_seen",
    )
    first_week = start_of_day(period_start(timestamp_to_date("first_seen"), "week"))
    return (
        weekly_changes.join(latest_rows, "id")
        .groupBy("week", "domain")
        .agg(
            count_if("is_added").alias("added"),
            count_if(col("is_added") & (col("week") == first_week)).alias("first_time"),
            count_if(~col("is_added")).alias("removed"),
        )
        .withColumn("net_change", expr("added - removed"))
    )


def top_portals_by_changes(
    history: DataFrame, top: int = 10, since: datetime | None = CUTOFF
) -> DataFrame:
    """Return each month's `top` portals by net changes, with their share of the monthly total."""
    recent_history = filter_history_since(history, since)
    portal_totals = stash(
        _compute_monthly_changes(recent_history)
        .join(get_latest_rows(select_columns_through(recent_history, "domain")), "id")
        .groupBy("month", "domain")
        .agg(*map(expr, _TOTALS_EXPRS), count("*").alias("changes"))
    )
    monthly_totals = portal_totals.groupBy("month").agg(
        F.sum("changes").alias("all_changes")
    )
    # Spark also applies the limit before the shuffle, so each task emits at most `top` rows per month.
    rank_window = Window.partitionBy("month").orderBy(desc("changes"), "domain")
    return (
        portal_totals.filter("domain IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top)
        .join(monthly_totals, "month")
        .withColumn("share", expr("changes / all_changes"))
        .select("month", "place", "domain", "added", "removed", "share")
    )


def category_totals(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Count monthly net changes by category and asset type, at all four levels of the cube."""
    recent_history = filter_history_since(history, since)
    monthly_changes = stash(_compute_monthly_changes(recent_history))
    enriched_changes = monthly_changes.join(
        _get_latest_rows_for_changes(monthly_changes, recent_history, "classification"),
        "id",
    )
    categorized_changes = parse_json_objects(
        enriched_changes, subject="classification", asset="resource"
    ).select(
        "month",
        "is_added",
        get_json_string(col("subject"), "$.category").alias("category"),
        get_json_string(col("asset"), "$.type").alias("asset_type"),
    )
    grouping_sets = [["category", "asset_type"], ["category"], ["asset_type"], []]
    level_sql = """CASE WHEN grouping(category) = 0 AND grouping(asset_type) = 0 THEN 'both'
                    WHEN grouping(category) = 0 THEN 'category'
                    WHEN grouping(asset_type) = 0 THEN 'type'
                    ELSE 'all' END AS level"""
    return (
        categorized_changes.groupingSets(
            [["month", *columns] for columns in grouping_sets],
            "month",
            "category",
            "asset_type",
        )
        .agg(expr(level_sql), *map(expr, _TOTALS_EXPRS))
        .select("month", "level", "category", "asset_type", "added", "removed")
    )


def _get_latest_rows_for_changes(
    changes: DataFrame, recent_history: DataFrame, last_column: str
) -> DataFrame:
    """Return the latest row for each id in `changes`, which should already be materialized.

    Most datasets never change, so the ids are filtered before their rows are looked up.
    """
    bounds = stash(
        compute_entity_bounds(recent_history).join(changes, "id", "left_semi")
    )
    return join_rows_at_bound(
        select_columns_through(recent_history, last_column), bounds, "last_seen"
    )


def _compute_monthly_changes(recent_history: DataFrame) -> DataFrame:
    return period_diff(
        compute_distinct_changes(recent_history, Calendar.of(recent_history)), "month"
    )
