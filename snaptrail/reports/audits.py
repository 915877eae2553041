"""Operational audit reports for the snapshot load."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lit, percentile

from snaptrail.operators.calendar import Calendar, filter_history_since
from snaptrail.operators.catalog import (
    parse_catalog_entries,
    flag_daily_snapshots,
    resolve_catalog,
)
from snaptrail.operators.presence import compute_day_over_day_counts
from snaptrail.schema import CUTOFF, KEY_COLUMNS, PROVENANCE_COLUMNS


def audit_catalog(
    entries: DataFrame, history: DataFrame, snapshot_rows: DataFrame
) -> DataFrame:
    """Report why the next load will include or skip each entry. Invalid entries do not raise."""
    loaded_tags = (
        history.select("snapshot_tag").distinct().withColumn("is_loaded", lit(True))
    )
    row_counts = snapshot_rows.groupBy("snapshot_hash").count()
    return (
        flag_daily_snapshots(parse_catalog_entries(entries))
        .join(loaded_tags, "snapshot_tag", "left")
        .join(row_counts, "snapshot_hash", "left")
        .selectExpr(
            *PROVENANCE_COLUMNS,
            "ifnull(count, 0) AS source_rows",
            """CASE WHEN snapshot_tag IS NULL THEN 'untagged'
                    WHEN snapshot_ts IS NULL THEN 'bad_time'
                    WHEN NOT is_pick THEN 'not_first'
                    WHEN is_loaded THEN 'loaded'
                    WHEN count IS NULL THEN 'empty'
                    ELSE 'pending' END AS status""",
        )
    )


def audit_ledger(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Report whether each load is current, unlisted, retagged or superseded in the catalog."""
    listed_hashes = entries.select("snapshot_hash", lit(True).alias("is_listed"))
    catalog_tags = flag_daily_snapshots(resolve_catalog(entries)).selectExpr(
        "snapshot_hash", "snapshot_tag AS catalog_tag", "is_pick"
    )
    return (
        history.select(*PROVENANCE_COLUMNS)
        .distinct()
        .join(listed_hashes, "snapshot_hash", "left")
        .join(catalog_tags, "snapshot_hash", "left")
        .selectExpr(
            *PROVENANCE_COLUMNS,
            "catalog_tag",
            """CASE WHEN is_listed IS NULL THEN 'unlisted'
                    WHEN catalog_tag IS DISTINCT FROM snapshot_tag THEN 'retagged'
                    WHEN NOT is_pick THEN 'superseded'
                    ELSE 'current' END AS status""",
        )
    )


def detect_short_scrapes(
    history: DataFrame,
    baseline_days: int = 7,
    min_percent: int = 95,
    since: datetime | None = CUTOFF,
) -> DataFrame:
    """Count ids per day and flag days below `min_percent` percent of the trailing median."""
    recent_history = filter_history_since(history, since)
    calendar = Calendar.of(recent_history)
    daily_counts = (
        compute_day_over_day_counts(recent_history, KEY_COLUMNS, calendar)
        .filter("after > 0")
        .groupBy("day_no")
        .agg(count("id").alias("members"))
    )
    # An unpartitioned window is safe here because there is only one row per date.
    baseline_window = Window.orderBy("day_no").rowsBetween(-baseline_days, -1)
    is_short = col("members") * 100 < col("baseline") * min_percent
    return daily_counts.select(
        calendar.day_at(col("day_no")).alias("day"),
        "members",
        percentile("members", 0.5).over(baseline_window).alias("baseline"),
    ).withColumn("is_short", coalesce(is_short, lit(False)))
