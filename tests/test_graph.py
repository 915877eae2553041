"""Tests for connected components and root resolution against brute-force implementations."""

from random import Random

import pytest

from snaptrail.operators import graph
from snaptrail.operators.graph import label_connected_groups, resolve_roots
from tests.support import to_multiset, table


@pytest.fixture(params=[10_000, -1], ids=["broadcast", "salted"])
def lookups(request, monkeypatch):
    monkeypatch.setattr("snaptrail.operators.joins.BROADCAST_ROWS", request.param)


@pytest.fixture
def stashes(monkeypatch):
    """Record the intermediate DataFrames that the graph algorithms materialize."""
    materialized_dfs, original_stash = [], graph.stash
    monkeypatch.setattr(
        graph, "stash", lambda df: materialized_dfs.append(df) or original_stash(df)
    )
    return materialized_dfs


def compute_connected_components(spark, memberships):
    components = {}
    for node, label in label_connected_groups(
        table(spark, "node INT, link INT", memberships)
    ).collect():
        components.setdefault(label, []).append(node)
    return sorted(map(sorted, components.values()))


def test_connected_components_match_brute_force(spark, lookups):
    rng = Random(5)
    hub_memberships = [(node, -1) for node in range(100, 150)]
    memberships = [
        (rng.randrange(110), rng.randrange(90)) for _ in range(90)
    ] + hub_memberships * 2
    components = []
    for link in {link for _, link in memberships}:
        members = {node for node, node_link in memberships if node_link == link}
        overlapping = [component for component in components if component & members]
        components = [
            component for component in components if not component & members
        ] + [members.union(*overlapping)]
    expected = (sorted(component) for component in components if len(component) > 1)
    assert compute_connected_components(spark, memberships) == sorted(expected)


def test_long_sorted_chain_converges_in_few_iterations(spark, stashes):
    chain = [(link + offset, link) for link in range(999) for offset in (0, 1)]
    assert compute_connected_components(spark, chain) == [list(range(1000))]
    assert len(stashes) < 50


def test_resolve_roots_matches_sequential_traversal(spark, lookups, stashes):
    parents = {0: None, **{node: node - 1 for node in range(1, 70)}}
    parents |= {
        100: 999,
        101: 100,
        200: 200,
        201: 202,
        202: 203,
        203: 201,
        204: 203,
        300: None,
    }

    def find_root(node):
        for depth in range(len(parents) + 1):
            if parents.get(node) is None:
                return "rooted" if node in parents else "orphan", node, depth
            node = parents[node]
        return "cycle", None, None

    roots_df = resolve_roots(table(spark, "node INT, parent INT", parents.items()))
    assert to_multiset(roots_df) == to_multiset(
        (node, *find_root(node)) for node in parents
    )
    assert len(stashes) <= 8
