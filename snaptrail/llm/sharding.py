"""Assign documents to even shards that co-locate linked ones, using balanced label propagation.

Linked documents start in shards chosen by a hash. In each iteration, a document requests a move to
the shard that holds most of its neighbours, and moves are granted in descending order of gain,
subject to a quota for each pair of shards (after Ugander and Backstrom, "Balanced label
propagation", 2013). Documents without links are assigned last, to balance the shard sizes. All
per-document work uses DataFrame operations.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    md5,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from snaptrail.llm.columns import doc_id, doc_text
from snaptrail.llm.staging import stage, stage_result
from snaptrail.operators.joins import join_skewed_lookup

# Running totals are computed within hash buckets and then across them, so that no window partition
# holds a whole shard.
NUM_HASH_BUCKETS = 1_024


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each duplicate `b` of a text to its smallest id `a`: n - 1 links, not all pairs."""
    digests = stage(docs.select(doc_id(), unhex(md5(doc_text())).alias("digest")))
    canonical_ids = digests.groupBy("digest").agg(
        F.min("doc_id").alias("a"), count("*").alias("n")
    )
    canonical_ids = stage(canonical_ids.filter("n > 1"))
    links = join_skewed_lookup(digests, canonical_ids, "digest", canonical_ids.count())
    return links.selectExpr("a", "doc_id AS b").filter("a <> b")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.0,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add a `shard` below `n_shards` to every row, and its zero-based `slot` within that shard.

    `docs` has `doc_id` and `size`, and should be narrow, as all its columns are shuffled. Existing
    `shard` or `slot` columns are replaced. A null or negative size counts as 0. Rows with a null id
    have no links, and linked rows that share an id share a shard. `links` has ids `a` and `b`;
    direction, duplicates, self-loops and unknown or null ids are ignored.

    Each shard is capped at the mean size times 1 + `slack`, give or take single documents, so any
    larger group is split. Propagation stops at the first iteration that does not reduce the number
    of cut links by more than the fraction `tolerance`.
    """
    if n_shards < 1:
        raise ValueError("shards must be positive")

    def assign_rows() -> DataFrame:
        size = greatest(col("size").cast("bigint"), lit(0)).alias("size")
        rows = stage(
            docs.select(doc_id().alias("node"), size, struct("*").alias("row"))
        )
        total_size = rows.selectExpr("coalesce(sum(size), 0)").first()[0]
        edges = links.selectExpr("bigint(a) AS a", "bigint(b) AS b").filter("a <> b")
        edges = stage(
            edges.selectExpr("stack(2, a, b, b, a) AS (node, other)").distinct()
        )
        linked = rows.join(edges.select("node").distinct(), "node")
        initial_nodes = _assign_proportionally(
            stage(linked.groupBy("node").agg(F.sum("size").alias("size"))),
            [1] * n_shards,
        )
        capacity = total_size / n_shards * (1 + slack)
        nodes = _propagate_labels(
            stage(initial_nodes), edges, n_shards, capacity, tolerance
        )

        labelled = join_skewed_lookup(
            rows, nodes.select("node", "shard"), "node", nodes.count(), "left"
        )
        fill_amounts = _compute_fill_amounts(
            _compute_shard_loads(nodes, n_shards), total_size
        )
        unlinked = _assign_proportionally(
            labelled.filter("shard IS NULL").drop("shard"), fill_amounts
        )
        return labelled.filter("shard IS NOT NULL").unionByName(unlinked)

    numbered = _with_cumulative_offset(
        stage_result(docs.sparkSession, assign_rows), lit(1), ["shard"]
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("offset"))
    return numbered.select(row.alias("row")).select("row.*")


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, n_shards: int, capacity: float, tolerance: float
) -> DataFrame:
    """Move nodes between shards until the edge cut stops shrinking; return the best assignment."""
    n_nodes = nodes.count()
    best_nodes, best_cut = nodes, None
    while True:
        gains = stage(_compute_move_gains(nodes, edges, n_nodes))
        cut, n_candidates = gains.selectExpr(
            "coalesce(sum(cut), 0)", "count_if(gain > 0)"
        ).first()
        if best_cut is not None and cut >= best_cut * (1 - tolerance):
            return nodes if cut < best_cut else best_nodes
        if not n_candidates:
            return nodes
        best_nodes, best_cut = nodes, cut

        requests = stage(
            _drop_conflicting_moves(gains.filter("gain > 0"), edges, n_candidates)
        )
        flows = requests.groupBy("shard", "target").sum("size").collect()
        quotas = _compute_move_quotas(
            {(s, t): size for s, t, size in flows},
            _compute_shard_loads(nodes, n_shards),
            capacity,
        )
        quota = get(lit(quotas), col("shard") * n_shards + col("target"))
        ranked = requests.filter(col("size") <= quota).withColumn(
            "rank", -floor(log2("gain"))
        )
        queued = _with_cumulative_offset(
            ranked, col("size"), ["shard", "target"], ["rank"]
        )
        granted = queued.filter(col("offset") + col("size") <= quota).select(
            "node", "target"
        )
        moved = nodes.join(granted, "node", "left")
        nodes = stage(
            moved.selectExpr("node", "size", "coalesce(target, shard) AS shard")
        )


def _compute_move_gains(nodes: DataFrame, edges: DataFrame, n_nodes: int) -> DataFrame:
    """Return each node's `degree`, `cut` edge count, best other shard (`target`) and `gain`."""
    internal_degree = coalesce(F.sum(when(expr("there = shard"), col("count"))), lit(0))
    candidate = struct("count", xxhash64("node", "there").alias("draw"), "there")
    return (
        join_skewed_lookup(
            edges, nodes.selectExpr("node AS other", "shard AS there"), "other", n_nodes
        )
        .groupBy("node", "there")
        .count()
        .join(nodes, "node")
        .groupBy("node", "size", "shard")
        .agg(
            F.sum("count").alias("degree"),
            internal_degree.alias("at_home"),
            F.max(when(expr("there <> shard"), candidate)).alias("best"),
        )
        .selectExpr(
            "node",
            "size",
            "shard",
            "degree",
            "degree - at_home AS cut",
            "best.there AS target",
            "best.count - at_home AS gain",
        )
    )


def _drop_conflicting_moves(
    moves: DataFrame, edges: DataFrame, n_moves: int
) -> DataFrame:
    """Drop moves into a shard that a higher-degree neighbour is about to leave."""
    priority = "named_struct('degree', degree, 'id', node)"
    node_moves = moves.selectExpr("node", "target", f"{priority} AS standing")
    neighbour_moves = moves.selectExpr(
        "node AS other", "shard AS there", f"{priority} AS other_standing"
    )
    pairs = join_skewed_lookup(
        join_skewed_lookup(edges, node_moves, "node", n_moves),
        neighbour_moves,
        "other",
        n_moves,
    )
    conflicts = pairs.filter("there = target AND other_standing > standing").select(
        "node"
    )
    return moves.join(conflicts.distinct(), "node", "left_anti")


def _compute_move_quotas(
    flows: dict[tuple[int, int], int], loads: list[int], capacity: float
) -> list[float]:
    """Return the total size that may move from shard s to shard t, at index s * len(loads) + t.

    Opposite requests cancel out and are granted. A shard's spare capacity is divided among the
    remaining requests, and a shard that is over capacity receives that much less than it sends.
    """
    shard_ids = range(len(loads))
    quotas = [0.0] * len(loads) ** 2
    for target in shard_ids:
        inflows = [flows.get((source, target), 0) for source in shard_ids]
        swaps = [
            min(inflows[source], flows.get((target, source), 0)) for source in shard_ids
        ]
        spare_capacity = capacity - loads[target]
        weights = (
            [inflow - swap for inflow, swap in zip(inflows, swaps)]
            if spare_capacity >= 0
            else swaps
        )
        for source in shard_ids:
            adjustment = spare_capacity * weights[source] / max(sum(weights), 1)
            quotas[source * len(loads) + target] = swaps[source] + adjustment
    return quotas


def _compute_shard_loads(nodes: DataFrame, n_shards: int) -> list[int]:
    loads = dict(nodes.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]


def _compute_fill_amounts(loads: list[int], total_size: int) -> list[float]:
    """Return the size to add to each shard so that loads sum to `total_size`, by water-filling."""
    sorted_loads = sorted(loads, reverse=True)
    target_load = min(
        (total_size - sum(sorted_loads[:n])) / (len(loads) - n)
        for n in range(len(loads))
    )
    fill_amounts = [max(target_load - load, 0.0) for load in loads]
    return fill_amounts if any(fill_amounts) else [1.0] * len(loads)


def _assign_proportionally(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `shard` column, splitting the total size across shards in proportion to `weights`."""
    upper_bounds = lit([bound / sum(weights) for bound in accumulate(weights)])
    position = expr("coalesce(try_divide(offset + size / 2, total), 0)")
    shard = least(
        F.size(F.filter(upper_bounds, lambda bound: bound <= position)),
        lit(len(weights) - 1),
    )
    return _with_cumulative_offset(df, col("size")).select(
        *df.columns, shard.alias("shard")
    )


def _with_cumulative_offset(
    df: DataFrame,
    weight: Column,
    group_cols: Sequence[str] = (),
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the `total` weight of each row's group and the weight of its preceding rows as `offset`.

    Rows are ordered by `order_cols`, which should have low cardinality, and then deterministically
    based on `node` and `size`.
    """
    keys = [*group_cols, *order_cols, "lot"]
    bucketed = df.withColumn(
        "lot", pmod(xxhash64("node", "size"), lit(NUM_HASH_BUCKETS))
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_offsets = (
        bucketed.groupBy(keys)
        .agg(F.sum(weight).alias("weight"))
        .select(
            *keys,
            (
                F.sum("weight").over(group_window.orderBy(*order_cols, "lot"))
                - col("weight")
            ).alias("base"),
            F.sum("weight").over(group_window).alias("total"),
        )
    )
    bucket_window = Window.partitionBy(keys).orderBy("node", "size")
    running_total = F.sum(weight).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(bucket_offsets, keys).withColumn(
        "offset", col("base") + running_total - weight
    )
