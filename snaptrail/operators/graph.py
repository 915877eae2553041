"""Graph algorithms that handle paths of any length in a logarithmic number of iterations.

Each iteration is materialized to truncate lineage, so losing an executor costs at most part of one
iteration. High-degree nodes are handled with aggregations and salted joins; a node's neighbours
are never collected into a single task.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, least

from snaptrail.operators.joins import join_skewed_lookup, union_all
from snaptrail.scratch import discard, stash

# Approximate maximum number of edges that one task converts to star graphs.
_EDGES_PER_TASK = 1_000_000


def label_connected_groups(memberships: DataFrame) -> DataFrame:
    """Label nodes that are connected through shared links.

    `memberships` holds non-null `node` and `link` values and should be materialized. The result has
    `node` and `label` for every node that shares a link. The label is an arbitrary group member.
    """
    return connected_components(stash(_build_star_edges(memberships)))


def connected_components(
    edges: DataFrame, to_stars: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Assign each `node` in the materialized `edges` (`a`, `b`) a node of its component as `label`.

    Each iteration contracts every node into its minimum neighbour. With a new pseudo-random
    ordering per iteration, the graph is expected to shrink by a constant factor regardless of its
    topology (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

    `to_stars` optionally rewrites the remaining edges after each iteration as star graphs with the
    same connectivity, each centred on its minimum node. Alternate iterations then use the natural
    ordering, which resolves a small remaining graph immediately.
    """
    merges = []
    for iteration in count():
        merge = stash(
            _find_min_neighbours(edges, 0 if to_stars and iteration % 2 else iteration)
        )
        size = merge.count()
        if not size:
            break
        merges.append((merge, size))
        remaining_edges = _contract(edges, merge, size)
        if to_stars:
            remaining_edges = to_stars(
                remaining_edges.coalesce(edges.count() // _EDGES_PER_TASK + 1)
            )
        edges, previous_edges = stash(remaining_edges), edges
        if iteration:
            discard(previous_edges)

    labels, n_label_rows = merge, 0
    for merge, size in reversed(merges):
        later_labels = labels.toDF("label", "later_label")
        labels = join_skewed_lookup(
            merge, later_labels, "label", n_label_rows, "left"
        ).selectExpr("node", "coalesce(later_label, label) AS label")
        n_label_rows = size
    return labels


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow `parent` from each distinct `node` to its root: `node`, `status`, `root`, `depth`.

    The status is `rooted` if the chain ends at a node with no parent, `orphan` if it ends at a
    parent missing from `node`, and `cycle`, with null root and depth, if it never terminates.
    `links` is read in every iteration and should be materialized.
    """
    initial = links.selectExpr(
        "node",
        "if(parent IS NULL, 'rooted', NULL) AS status",
        "coalesce(parent, node) AS root",
        "if(parent IS NULL, 0L, 1L) AS depth",
    )
    n_nodes = initial.count()
    resolved_parts = [initial.filter("status IS NOT NULL")]
    unresolved = initial.filter("status IS NULL")
    # Pointer jumping: each iteration doubles the distance covered. Every chain length up to the
    # maximum occurs, so once an iteration resolves nothing, all remaining nodes lead to cycles.
    while True:
        ancestors = union_all([*resolved_parts, unresolved]).toDF(
            "root", "outcome", "beyond", "further"
        )
        updated = stash(
            join_skewed_lookup(
                unresolved, ancestors, "root", n_nodes, "left"
            ).selectExpr(
                "node",
                "if(beyond IS NULL, 'orphan', outcome) AS status",
                "coalesce(beyond, root) AS root",
                "depth + coalesce(further, 0) AS depth",
            )
        )
        n_updated, n_resolved = updated.agg(F.count("*"), F.count("status")).first()
        resolved_parts.append(updated.filter("status IS NOT NULL"))
        unresolved = updated.filter("status IS NULL")
        if n_resolved in (0, n_updated):
            break
    cycles = unresolved.selectExpr("node", "'cycle' AS status")
    return union_all(resolved_parts).unionByName(cycles, allowMissingColumns=True)


def _build_star_edges(memberships: DataFrame) -> DataFrame:
    """Connect each node of a link to its minimum node, giving n - 1 edges instead of all pairs."""
    centres = stash(
        memberships.groupBy("link")
        .agg(F.min("node").alias("centre"), F.max("node").alias("greatest"))
        .filter("centre <> greatest")
        .drop("greatest")
    )
    with_centre = join_skewed_lookup(memberships, centres, "link", centres.count())
    return (
        with_centre.filter("node <> centre")
        .selectExpr("centre AS a", "node AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours, in an order set by `seed`."""
    # Seed 0 uses the natural ordering, in which every star graph contracts to its centre.
    endpoints, label = ["a", "b"], F.min("first")
    if seed:
        endpoints = [
            expr(f"struct(xxhash64({seed}, {name}) AS rank, {name} AS node)")
            for name in endpoints
        ]
        label = label["node"]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("first")
        )
        .groupBy("node")
        .agg(label.alias("label"))
    )


def _contract(edges: DataFrame, merge: DataFrame, size: int) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = join_skewed_lookup(
            edges, merge.toDF(endpoint, f"new_{endpoint}"), endpoint, size
        )
    return (
        edges.filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
