"""Tests that sketches stay within their error bounds on tables large enough to be approximated."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, product

import pytest

from snaptrail.functions.times import GRAINS, get_period_start_date
from snaptrail.queries import estimates
from snaptrail.schema import CUTOFF
from tests.hostile_tables import generate_edge_case_rows, write_tables
from tests.support import parse_timestamp, load


@pytest.fixture(scope="module")
def rows():
    def generate_datasets(id_range):
        return (
            {
                "id": str(n),
                "domain": f"d{n.bit_length()}",
                "updated_at": parse_timestamp("05-01") - timedelta(seconds=n**1.5),
            }
            for n in id_range
        )

    id_ranges_by_day = {
        "05-30": range(60_000),
        "05-31": range(20_000, 70_000),
        "06-01": range(59_000, 64_000),
    }
    snapshots = (
        load(day, generate_datasets(id_range))
        for day, id_range in id_ranges_by_day.items()
    )
    return [
        *generate_edge_case_rows(seed=2)["dataset_history"],
        *(row for snapshot in snapshots for row in snapshot),
    ]


@pytest.fixture(scope="module")
def data_dir(rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("estimates"), dataset_history=rows)


def test_distinct_counts(spark, rows, data_dir):
    ids_by_group = defaultdict(set)
    for row in rows:
        if row["id"] is not None and row["domain"] is not None:
            for grain in GRAINS:
                period = get_period_start_date(row["snapshot_ts"].date(), grain)
                ids_by_group[grain, period, row["domain"]].add(row["id"])
    estimates_df = estimates.approx_distinct_datasets(spark, data_dir)
    actual = {row[:3]: row[3] for row in estimates_df.collect()}
    assert actual == pytest.approx(
        {group: len(ids) for group, ids in ids_by_group.items()}, rel=0.03
    )


def test_day_overlap(spark, rows, data_dir):
    ids_by_day = defaultdict(set)
    for row in rows:
        if row["id"] is not None and row["snapshot_ts"] > CUTOFF:
            ids_by_day[row["snapshot_ts"].date()].add(row["id"])
    expected = {
        (a, b, (b - a).days): len(ids_by_day[a] & ids_by_day[b])
        / len(ids_by_day[a] | ids_by_day[b])
        for a, b in combinations(sorted(ids_by_day), 2)
    }
    actual = {
        row[:3]: row[3]
        for row in estimates.approx_day_overlap(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=0.02)


def test_age_quantiles(spark, rows, data_dir):
    ages_by_day = defaultdict(list)
    for row in rows:
        if row["updated_at"] and row["updated_at"] <= row["snapshot_ts"]:
            age = (row["snapshot_ts"] - row["updated_at"]) // timedelta(seconds=1)
            ages_by_day[row["snapshot_ts"].date()].append(age)
    actual = estimates.approx_age_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        product(ages_by_day, [50, 90, 99])
    )
    for day, percentile, row_count, age in actual:
        sorted_ages = sorted(ages_by_day[day])
        assert row_count == len(sorted_ages) and age in sorted_ages
        assert 100 * bisect_right(sorted_ages, age) >= (percentile - 1) * row_count
        assert 100 * bisect_left(sorted_ages, age) <= (percentile + 1) * row_count
