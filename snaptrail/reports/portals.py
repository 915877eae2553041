"""Per-portal reports. One portal may list a large share of all datasets, so each report aggregates
by dataset before aggregating by portal to limit skew."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lead,
    median,
    row_number,
    when,
)

from snaptrail.functions.times import timestamp_to_date
from snaptrail.operators.calendar import (
    Calendar,
    filter_history_since,
    newest_snapshot,
    max_time_subquery,
)
from snaptrail.operators.joins import join_many_to_many
from snaptrail.operators.picking import (
    compute_entity_bounds,
    join_rows_at_bound,
    select_columns_through,
)
from snaptrail.operators.presence import compute_presence_intervals, transitions
from snaptrail.operators.snapshots import get_snapshot_at
from snaptrail.schema import CUTOFF
from snaptrail.scratch import stash

# Composite key of a listing (one dataset on one portal). An id on two portals counts for both.
LISTING_KEYS = ("domain", "id")


def portal_sizes(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Count each portal's `members`, `added` and `removed` per observed day, including zeros."""
    recent_history = filter_history_since(history, since)
    calendar = Calendar.of(recent_history)
    return compute_size_series(
        transitions(recent_history, LISTING_KEYS, calendar), calendar
    ).select(
        calendar.day_at(col("day_no")).alias("day"),
        "domain",
        "members",
        "added",
        "removed",
    )


def compute_size_series(
    listing_transitions: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute `portal_sizes` keyed by `day_no`, from a running total of listing transitions."""
    daily_changes = listing_transitions.groupBy(
        "domain", col("day_no").alias("move_no")
    ).agg(expr("count_if(step = 1) AS added"), expr("count_if(step = -1) AS removed"))
    # Forward-fill the size over days without changes, and zero-fill days before the first change.
    portal_window = Window.partitionBy("domain").orderBy("move_no")
    size_intervals = daily_changes.withColumns(
        {
            "members": F.sum(expr("added - removed")).over(portal_window),
            "is_first": row_number().over(portal_window) == 1,
            "next_no": lead("move_no", default=len(calendar.days)).over(portal_window),
        }
    )
    return (
        size_intervals.filter("move_no < next_no")
        .selectExpr(
            "*", "explode(sequence(if(is_first, 0, move_no), next_no - 1)) AS day_no"
        )
        .selectExpr(
            "domain",
            "day_no",
            "if(day_no >= move_no, members, 0) AS members",
            "if(day_no = move_no AND day_no > 0, added, 0) AS added",
            "if(day_no = move_no, removed, 0) AS removed",
        )
    )


def portal_lifecycle(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Return when each portal was first and last seen, with total and current dataset counts."""
    recent_history = filter_history_since(history, since)
    listings = recent_history.filter("domain IS NOT NULL")
    is_current = col("last_seen") == max_time_subquery(recent_history)
    portal_stats = (
        compute_entity_bounds(listings, LISTING_KEYS)
        .withColumn("is_current", is_current)
        .groupBy("domain")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count("id").alias("datasets_ever"),
            expr("count(id) FILTER (WHERE is_current) AS datasets_now"),
            F.max("is_current").alias("exists_in_latest"),
        )
    )
    day_counts = listings.groupBy("domain").agg(
        count_distinct(timestamp_to_date()).alias("days_seen")
    )
    return portal_stats.join(day_counts, "domain").select(
        "domain",
        "first_seen",
        "last_seen",
        "days_seen",
        "datasets_ever",
        "datasets_now",
        "exists_in_latest",
    )


def portal_outages(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Find runs of observed days when a portal was missing, and count the datasets that returned."""
    recent_history = filter_history_since(history, since)
    calendar = Calendar.of(recent_history)
    outages = (
        compute_presence_intervals(recent_history, ["domain"], calendar)
        .filter(col("end_no") <= calendar.last_no)
        .selectExpr("domain", "end_no", "next_start_no AS back_no")
    )
    # Every listing present just before an outage has an interval with the portal's `end_no`.
    listing_intervals = compute_presence_intervals(
        recent_history, LISTING_KEYS, calendar
    )
    removal_counts = listing_intervals.groupBy(
        "domain", "end_no", "next_start_no"
    ).count()
    return (
        outages.join(removal_counts, ["domain", "end_no"], "left")
        .groupBy("domain", "end_no", "back_no")
        .agg(
            expr("ifnull(sum(count), 0) AS datasets_before"),
            expr("sum(if(next_start_no = back_no, count, 0)) AS datasets_back"),
        )
        .select(
            "domain",
            calendar.day_at(col("end_no")).alias("down_from"),
            calendar.day_at(col("back_no")).alias("back_on"),
            expr(
                f"bigint(ifnull(back_no, {len(calendar.days)}) - end_no) AS days_down"
            ),
            "datasets_before",
            "datasets_back",
        )
    )


def portal_moves(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Count datasets that moved from one portal to another between consecutive observations.

    `source_gone` is true if the old portal listed nothing that day, for example after a rename.
    """
    recent_history = filter_history_since(history, since)
    calendar = Calendar.of(recent_history)
    listing_transitions = stash(transitions(recent_history, LISTING_KEYS, calendar))

    # Defer an absent id's removals to the day it reappears, to net them against that day's additions.
    id_window = Window.partitionBy("id").orderBy("day_no")
    is_listed = F.sum("step").over(id_window) > 0
    seen_no = when(is_listed, col("day_no")).otherwise(lead("day_no").over(id_window))
    observations = (
        listing_transitions.groupBy("id", "day_no")
        .agg(F.sum("step").alias("step"))
        .select("id", "day_no", seen_no.alias("seen_no"))
    )
    net_changes = stash(
        listing_transitions.join(observations, ["id", "day_no"])
        .filter("seen_no > 0")
        .groupBy("id", col("seen_no").alias("day_no"), "domain")
        .agg(F.sum("step").alias("step"))
    )
    removals = net_changes.filter("step < 0").drop("step")
    additions = net_changes.filter("step > 0").selectExpr(
        "id", "day_no", "domain AS to_domain"
    )
    return (
        join_many_to_many(removals, additions, ["id", "day_no"])
        .groupBy("domain", "day_no", "to_domain")
        .agg(count("*").alias("datasets"))
        .join(compute_size_series(listing_transitions, calendar), ["domain", "day_no"])
        .select(
            calendar.day_at(col("day_no")).alias("day"),
            col("domain").alias("from_domain"),
            "to_domain",
            "datasets",
            expr("members = 0 AS source_gone"),
        )
    )


def portal_freshness(
    history: DataFrame, fresh_days: int = 30, stale_days: int = 365
) -> DataFrame:
    """Summarize, per portal, how recently the datasets in the latest snapshot were updated."""
    age_days = when(
        expr("updated_at <= snapshot_ts"),
        datediff(timestamp_to_date(), timestamp_to_date("updated_at")),
    )
    # The exact median buffers a count per distinct value, which stays small as ages are whole days.
    return (
        get_snapshot_at(history, newest_snapshot(history))
        .filter("id IS NOT NULL")
        .groupBy(*LISTING_KEYS)
        .agg(F.min(age_days).alias("age"))
        .groupBy("domain")
        .agg(
            count("*").alias("datasets"),
            count_if(col("age").isNull()).alias("unknown_age"),
            count_if(col("age") <= fresh_days).alias("fresh"),
            count_if(col("age") > stale_days).alias("stale"),
            median("age").alias("median_age_days"),
        )
    )


def discovery_lag(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Summarize, per portal, the days between a new dataset's creation and its first observation.

    Datasets present on the first observed day are excluded, as they may have been listed long before.
    """
    recent_history = filter_history_since(history, since)
    first_day = recent_history.agg(F.min("snapshot_ts").cast("date")).scalar()
    new_datasets = stash(
        compute_entity_bounds(recent_history).filter(
            timestamp_to_date("first_seen") > first_day
        )
    )
    lag_days = datediff(
        timestamp_to_date("first_seen"), timestamp_to_date("created_at")
    )
    return (
        join_rows_at_bound(
            select_columns_through(recent_history, "created_at"),
            new_datasets,
            "first_seen",
        )
        .withColumn("lag", when(expr("created_at <= first_seen"), lag_days))
        .groupBy("domain")
        .agg(
            count("*").alias("new_datasets"),
            count_if(col("lag").isNull()).alias("unknown_lag"),
            median("lag").alias("median_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
