"""Reports on dataset payloads and how they change between observations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_size, col, expr, lag, posexplode, struct

from snaptrail.functions.json_values import (
    get_json_array,
    get_json_string,
    parse_json_objects,
)
from snaptrail.operators.calendar import Calendar, filter_history_since
from snaptrail.operators.editions import build_daily_versions
from snaptrail.operators.picking import get_latest_rows, select_columns_through
from snaptrail.schema import CUTOFF

TEXT_FIELDS = (
    "domain",
    "name",
    "description",
    "resource",
    "classification",
    "metadata",
    "permalink",
    "link",
    "owner",
)
JSON_FIELDS = ("resource", "classification", "metadata", "owner")


def field_changes(
    history: DataFrame,
    fields: Sequence[str] = TEXT_FIELDS,
    since: datetime | None = CUTOFF,
) -> DataFrame:
    """Return old and new values of text fields changed since a dataset's previous observation."""
    recent_history = filter_history_since(history, since)
    calendar = Calendar.of(recent_history)
    version_window = Window.partitionBy("id").orderBy("start_no")
    stack_args = ", ".join(f"'{name}', old.`{name}`, `{name}`" for name in fields)
    return (
        build_daily_versions(recent_history, calendar, fields)
        .withColumn("old", lag(struct("end_no", *fields)).over(version_window))
        .filter("old IS NOT NULL")
        .selectExpr(
            "id",
            "start_no",
            "old.end_no - 1 AS prev_no",
            f"stack({len(fields)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "id",
            calendar.day_at(col("start_no")).alias("day"),
            "field",
            calendar.day_at(col("prev_no")).alias("prev_day"),
            "old_value",
            "new_value",
        )
    )


def column_changes(history: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Return columns `added`, `dropped` or `retyped` since a dataset's last known column list."""
    recent_history = filter_history_since(history, since)
    calendar = Calendar.of(recent_history)
    version_window = Window.partitionBy("id").orderBy("start_no")
    changed_resources = (
        build_daily_versions(
            select_columns_through(recent_history, "resource"),
            calendar,
            ["resource"],
            _filter_with_column_list,
        )
        .withColumn("previous", lag("resource").over(version_window))
        .filter("previous <> resource")
        .selectExpr(
            "id",
            "start_no",
            "stack(2, false, previous, true, resource) AS (is_new, text)",
        )
    )
    column_entries = (
        parse_json_objects(changed_resources, asset="text")
        .select(
            "id",
            "start_no",
            "is_new",
            posexplode(_extract_column_list()).alias("position", "entry"),
        )
        .withColumns(
            {
                "column_name": get_json_string(col("entry"), "$.name"),
                "type": get_json_string(col("entry"), "$.type"),
            }
        )
    )
    # Deduplicate repeated column names by keeping the first entry.
    return (
        column_entries.filter("column_name IS NOT NULL")
        .groupBy("id", "start_no", "column_name")
        .agg(
            expr("min(struct(position, type)) FILTER (WHERE NOT is_new) AS old"),
            expr("min(struct(position, type)) FILTER (WHERE is_new) AS new"),
        )
        .select(
            "id",
            calendar.day_at(col("start_no")).alias("day"),
            "column_name",
            expr(
                """CASE WHEN old IS NULL THEN 'added'
                        WHEN new IS NULL THEN 'dropped'
                        WHEN old.type IS DISTINCT FROM new.type THEN 'retyped' END AS change"""
            ),
            col("old.type").alias("old_type"),
            col("new.type").alias("new_type"),
        )
        .filter("change IS NOT NULL")
    )


def flatten_payload(history: DataFrame) -> DataFrame:
    """Flatten each dataset's latest JSON fields into typed columns and count the malformed ones."""
    source_columns = {f"{name}_json": name for name in JSON_FIELDS}
    parsed = parse_json_objects(get_latest_rows(history), **source_columns)
    resource, classification, metadata, owner = map(col, source_columns)
    malformed_count_sql = " + ".join(
        f"int({name} IS NOT NULL AND {name}_json IS NULL)" for name in JSON_FIELDS
    )
    return parsed.select(
        "id",
        get_json_string(resource, "$.type").alias("asset_type"),
        get_json_string(resource, "$.parent_id").alias("parent_id"),
        array_size(get_json_array(resource, "$.columns")).alias("column_count"),
        get_json_string(classification, "$.category").alias("category"),
        array_size(get_json_array(classification, "$.keywords")).alias("keyword_count"),
        get_json_string(metadata, "$.license").alias("license"),
        get_json_string(owner, "$.id").alias("owner_id"),
        get_json_string(owner, "$.display_name").alias("owner_name"),
        expr(malformed_count_sql).alias("broken_count"),
    )


def _extract_column_list() -> Column:
    return get_json_array(col("asset"), "$.columns")


def _filter_with_column_list(rows: DataFrame) -> DataFrame:
    return (
        parse_json_objects(rows, asset="resource")
        .filter(_extract_column_list().isNotNull())
        .drop("asset")
    )
