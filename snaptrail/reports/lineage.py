"""Lineage reports on transitively related datasets and portals."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    row_number,
    struct,
    when,
)

from snaptrail.functions.json_values import get_json_string, parse_json_objects
from snaptrail.functions.rows import fingerprint
from snaptrail.functions.text import normalize_label
from snaptrail.functions.times import descending_time_key
from snaptrail.operators.calendar import (
    Calendar,
    filter_history_since,
    max_time_subquery,
)
from snaptrail.operators.graph import label_connected_groups, resolve_roots
from snaptrail.operators.joins import join_skewed_lookup
from snaptrail.operators.picking import get_latest_rows, select_columns_through
from snaptrail.operators.presence import transitions
from snaptrail.schema import CUTOFF, KEY_COLUMNS
from snaptrail.scratch import stash


def republish_groups(history: DataFrame) -> DataFrame:
    """Group ids that ever shared a portal and a title, which indicates a republished dataset.

    `group_id` is the group's minimum id, and `current_id` is its most recently seen id.
    """
    names = (
        history.filter("id IS NOT NULL")
        .groupBy(col("id").alias("node"), "domain", "name")
        .agg(F.max("snapshot_ts").alias("last_seen"))
        .withColumn("title", normalize_label(col("name")))
    )
    has_link_key = expr("domain IS NOT NULL AND title <> ''")
    link_key = when(has_link_key, fingerprint(names, ["domain", "title"]))
    title_links = stash(names.select("node", link_key.alias("link"), "last_seen"))
    members = _with_group_label(
        title_links.groupBy("node").agg(F.max("last_seen").alias("last_seen")),
        title_links.filter("link IS NOT NULL").drop("last_seen"),
    )
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        F.min(struct(descending_time_key("last_seen"), "node"))["node"].alias(
            "current_id"
        ),
    )
    return join_skewed_lookup(members, groups, "label", members.count()).selectExpr(
        "node AS id", "group_id", "group_size", "current_id"
    )


def classify_additions(
    history: DataFrame, since: datetime | None = CUTOFF
) -> DataFrame:
    """Classify each addition as `return`, `replacement`, `copy` or `news`.

    A previously listed id is a `return`. A new id is `news` unless its republish group had another
    member on an earlier day. In that case it is a `copy` if any earlier member is still listed,
    and a `replacement` otherwise.
    """
    recent_history = filter_history_since(history, since)
    calendar = Calendar.of(recent_history)
    id_transitions = stash(
        transitions(recent_history, KEY_COLUMNS, calendar)
        .withColumn("is_first", expr("day_no = min(day_no) OVER (PARTITION BY id)"))
        .join(republish_groups(history).select("id", "group_id"), "id")
        .select(
            "id", "step", "is_first", struct("group_id", "day_no").alias("group_day")
        )
    )
    # Each window partition has at most one row per observed day, regardless of group size.
    group_window = Window.partitionBy("group_day.group_id").orderBy("group_day.day_no")
    listed_prior_members = F.sum("step").over(group_window) - col("newcomers")
    kind = when(row_number().over(group_window) == 1, "news").when(
        listed_prior_members > 0, "copy"
    )
    classifications = (
        id_transitions.groupBy("group_day")
        .agg(F.sum("step").alias("step"), count_if("is_first").alias("newcomers"))
        .select("group_day", kind.otherwise("replacement").alias("kind"))
    )
    additions = id_transitions.filter("step = 1 AND group_day.day_no > 0")
    return join_skewed_lookup(
        additions, classifications, "group_day", id_transitions.count()
    ).select(
        calendar.day_at(col("group_day.day_no")).alias("day"),
        "id",
        "group_day.group_id",
        expr("if(is_first, kind, 'return') AS kind"),
    )


def portal_families(history: DataFrame) -> DataFrame:
    """Group portals that ever listed the same id, and count each family's distinct datasets."""
    listings = stash(
        history.filter("id IS NOT NULL AND domain IS NOT NULL")
        .selectExpr("domain AS node", "id AS link")
        .distinct()
    )
    # Count each dataset once, under its minimum domain. All of its portals are in the same family.
    canonical_listings = listings.groupBy("link").agg(F.min("node").alias("node"))
    portals = canonical_listings.unionByName(
        listings.select("node"), allowMissingColumns=True
    )
    members = _with_group_label(
        portals.groupBy("node").agg(count("link").alias("datasets")), listings
    )
    families = members.groupBy("label").agg(
        F.min("node").alias("family_id"),
        count("*").alias("family_size"),
        F.sum("datasets").alias("family_datasets"),
    )
    return join_skewed_lookup(members, families, "label", members.count()).selectExpr(
        "node AS domain", "family_id", "family_size", "family_datasets"
    )


def resolve_view_roots(history: DataFrame) -> DataFrame:
    """Follow the latest parent links to each id's root, and flag roots that are still listed."""
    latest_rows = parse_json_objects(
        get_latest_rows(select_columns_through(history, "resource")), asset="resource"
    )
    parent_links = stash(
        latest_rows.select(
            col("id").alias("node"),
            get_json_string(col("asset"), "$.parent_id").alias("parent"),
            (col("snapshot_ts") == max_time_subquery(history)).alias("is_live"),
        )
    )
    live_roots = parent_links.filter("parent IS NULL AND is_live").selectExpr(
        "node AS root", "is_live"
    )
    resolved_nodes = resolve_roots(parent_links)
    return join_skewed_lookup(
        resolved_nodes, live_roots, "root", live_roots.count(), "left"
    ).selectExpr(
        "node AS id",
        "status",
        "root AS root_id",
        "int(depth) AS depth",
        "ifnull(is_live, false) AS root_is_live",
    )


def _with_group_label(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add each node's connected component `label`. An isolated node is its own component."""
    labelled_nodes = nodes.join(label_connected_groups(memberships), "node", "left")
    return stash(labelled_nodes.withColumn("label", coalesce("label", "node")))
