"""Tests that evaluate the fitted models on held-out data or against brute-force results."""

from datetime import date, timedelta
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from snaptrail.learning import scrape_faults
from snaptrail.learning.categories import suggest_categories
from snaptrail.learning.churn_clusters import cluster_portals
from snaptrail.learning.removals import removal_risk
from snaptrail.learning.scrape_faults import score_scrape_faults
from snaptrail.queries import predictions
from snaptrail.queries.inputs import DataFolder
from snaptrail.queries.plain_sql import load_plain_sql
from tests.support import to_multiset, connect_duckdb, create_history_df, load, table

SHARE_FEATURES_SCHEMA = "new_share DOUBLE, gone_share DOUBLE, gap_share DOUBLE"


def compute_pairwise_auc(scores, labels):
    """Return the fraction of pairs where a positive outscores a negative, counting ties as half."""
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_removal_risk_ranks_future_removals_without_data_leakage(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids, risks, labels = zip(*predictions.removal_risk(spark, data_dir).collect())
    expected = connect_duckdb(data_dir).sql(load_plain_sql("removal_outcomes"))
    assert to_multiset(zip(ids, labels)) == to_multiset(expected.fetchall())
    assert 0 <= min(risks) and max(risks) <= 1
    assert compute_pairwise_auc(risks, labels) > 0.63

    pre_cutoff_history = DataFolder(spark, data_dir).history.filter(
        "snapshot_ts < '2022-03-01'"
    )
    pre_cutoff_risks = removal_risk(pre_cutoff_history, date(2022, 3, 1))
    assert dict(pre_cutoff_risks.select("id", "risk").collect()) == dict(
        zip(ids, risks)
    )


@pytest.mark.parametrize("earlier", [[], load("01-20", "ab"), load("01-20", "z")])
def test_removal_risk_scores_every_active_id_with_little_training_data(spark, earlier):
    current_snapshot = load("02-28", ["a", "a", {"id": "b", "resource": "{"}, None])
    risks = removal_risk(
        create_history_df(spark, earlier, current_snapshot, load("04-01", "a")),
        date(2022, 3, 1),
    )
    outcomes = risks.filter("risk BETWEEN 0 AND 1").drop("risk")
    assert sorted(outcomes.collect()) == [("a", False), ("b", True)]


def test_category_suggestions_are_accurate_on_held_out_datasets(spark, data_root):
    rows = predictions.category_suggestion(spark, str(data_root / "sf0.1")).collect()
    expected_labels = (
        connect_duckdb(data_root / "sf0.1")
        .sql(load_plain_sql("payload_flatten"))
        .select("id", "category")
    )
    assert to_multiset((row.id, row.category) for row in rows) == to_multiset(
        expected_labels.fetchall()
    )
    for row in rows:
        is_held_out = sha256(row.id.encode()).hexdigest()[0] in "0123"
        labelled_split = "test" if is_held_out else "train"
        assert row.split == ("unlabelled" if row.category is None else labelled_split)
    assert {row.suggested for row in rows} <= {
        row.category for row in rows if row.split == "train"
    }
    assert (
        np.mean([row.suggested == row.category for row in rows if row.split == "test"])
        > 0.8
    )


def test_held_out_labels_are_excluded_from_training(spark):
    test_record = {
        "id": "b",
        "name": "bus",
        "classification": '{"category": "Transport"}',
    }
    train_record = {"id": "a", "classification": '{"category": "Health"}'}
    for datasets, expected_category in [
        ([test_record, "c"], None),
        ([test_record, train_record], "Health"),
    ]:
        suggestions = suggest_categories(
            create_history_df(spark, load("03-01", datasets))
        ).collect()
        assert [row.suggested for row in suggestions] == [expected_category] * 2


def word(number):
    """Encode a number as a synthetic alphabetic token."""
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def compute_test_accuracy(spark, examples):
    datasets = [
        {"id": str(n), "name": name, "classification": f'{{"category": "{category}"}}'}
        for n, (category, name) in enumerate(examples)
    ]
    suggestions = suggest_categories(create_history_df(spark, load("03-01", datasets)))
    return (
        suggestions.filter("split = 'test'")
        .selectExpr("avg(int(suggested = category))")
        .first()[0]
    )


def test_classifier_handles_thousands_of_categories(spark):
    examples = [(n % 4_000, f"data {word(n % 4_000)}") for n in range(20_000)]
    examples[1_000:] = [
        (category, name.split()[1]) for category, name in examples[1_000:]
    ]
    assert compute_test_accuracy(spark, examples) > 0.95


def test_classifier_uses_rare_tokens_when_model_is_too_large_to_broadcast(
    spark, monkeypatch
):
    for module in ("learning.categories", "operators.joins"):
        monkeypatch.setattr(f"snaptrail.{module}.BROADCAST_ROWS", 400)
    rng = Random(1)
    examples = [
        (
            n % 10,
            " ".join([word(100 + n % 1_000), *map(word, rng.sample(range(50), 8))]),
        )
        for n in range(4_000)
    ]
    assert compute_test_accuracy(spark, examples) > 0.95


def test_clustering_logs_non_convergence_at_max_iterations(spark, monkeypatch, caplog):
    monkeypatch.setattr("snaptrail.learning.churn_clusters.MAX_ITERATIONS", 1)
    cluster_portals(
        table(
            spark,
            SHARE_FEATURES_SCHEMA,
            map(tuple, np.random.default_rng(3).random((40, 3))),
        )
    )
    assert "has not converged" in caplog.text


def compute_inertia(points, labels):
    clusters = (points[np.array(labels) == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_clustering_inertia_is_near_optimal(spark):
    points = np.random.default_rng(3).random((8, 3)) ** 2
    rows = np.array(
        cluster_portals(
            table(spark, SHARE_FEATURES_SCHEMA, map(tuple, points))
        ).collect()
    )
    optimal_inertia = min(
        compute_inertia(points, (0, *other_labels))
        for other_labels in product(range(4), repeat=7)
    )
    assert set(rows[:, 3]) == {0, 1, 2, 3}
    assert compute_inertia(rows[:, :3], rows[:, 3]) <= 1.2 * optimal_inertia


def test_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points = [(0.0, 0.0, 1 / 3), (1.0, 0.0, 0.0), (0.0, 0.0, 1 / 3)]
    assert to_multiset(
        cluster_portals(table(spark, SHARE_FEATURES_SCHEMA, points)).select(
            "new_share", "cluster"
        )
    ) == {
        (0.0, 0): 2,
        (1.0, 1): 1,
    }


def test_portal_clustering_features_match_reference_sql(spark, data_root):
    clustered_df = predictions.domain_churn_clusters(spark, str(data_root / "sf0.01"))
    expected = connect_duckdb(data_root / "sf0.01").sql(load_plain_sql("churn_shares"))
    assert to_multiset(clustered_df.drop("cluster")) == to_multiset(expected.fetchall())
    assert {row.cluster for row in clustered_df.collect()} == {0, 1, 2, 3}


def test_fault_scores_are_relative_to_portal_baseline_churn(spark):
    rng, snapshots = Random(1), []
    days = [date(2022, 2, 1) + timedelta(n) for n in range(30)]
    for n, day in enumerate(days):
        # One portal has about 10% daily churn. The other loses the same share on a single day.
        high_churn_ids = range(20 * n + rng.randrange(6), 20 * n + 200)
        low_churn_ids = range(20 if n == 15 else 0, 200 + n // 5)
        ids_by_portal = {"busy": high_churn_ids, "calm": low_churn_ids}
        datasets = [
            {"domain": name, "id": f"{name}{k}"}
            for name in ids_by_portal
            for k in ids_by_portal[name]
        ]
        snapshots.append(load(f"{day:%m-%d}", [*datasets, None, "no portal"]))
    scores = score_scrape_faults(create_history_df(spark, *snapshots)).collect()
    assert len(scores) == 60 and all(0 <= row.fault_score <= 1 for row in scores)
    flagged = sorted((row.domain, row.day) for row in scores if row.fault_score > 0.5)
    assert flagged == [("calm", days[15]), ("calm", days[16])]


def test_fault_scores_converge_within_tolerance(spark, data_root):
    fitted_df = predictions.scrape_fault_scores(
        spark, str(data_root / "sf0.01")
    ).selectExpr(
        "*", "day AS day_no", "members + removed AS exposure", "fault_score AS fitted"
    )
    [max_delta] = (
        scrape_faults._update_fault_scores(fitted_df)
        .selectExpr("max(abs(fault_score - fitted))")
        .first()
    )
    assert max_delta <= scrape_faults.TOLERANCE + 1e-5


def test_fault_scores_distinguish_known_outages_from_domain_moves(spark, data_root):
    rows = predictions.scrape_fault_scores(spark, str(data_root / "sf0.1")).collect()
    scores = {(row.day, row.domain): row.fault_score for row in rows}
    connection = connect_duckdb(data_root / "sf0.1")

    def lookup_scores(query_name, condition, key_columns):
        keys = (
            connection.sql(load_plain_sql(query_name))
            .filter(condition)
            .select(key_columns)
            .fetchall()
        )
        return [scores[day_and_domain] for day_and_domain in keys]

    assert (
        min(lookup_scores("domain_outages", "datasets_back >= 5", "down_from, domain"))
        > 0.9
    )
    assert (
        max(
            lookup_scores(
                "domain_moves", "source_gone AND datasets >= 5", "day, from_domain"
            )
        )
        < 0.5
    )
    assert np.mean([row.fault_score < 0.1 for row in rows if row.removed]) > 0.8
