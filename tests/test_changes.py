"""Example-based and property-based tests for the change logs and the lifecycle table."""

from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snaptrail.functions.times import GRAINS, get_period_start_date
from snaptrail.operators.changes import daily_diff, period_diff
from snaptrail.operators.lifecycle import entity_lifecycle
from snaptrail.operators.presence import BLOCK_DAYS
from tests.support import (
    parse_timestamp,
    to_multiset,
    configured,
    create_history_df,
    load,
    table,
    make_image_tag,
)

# Row counts per id and snapshot. Timestamps cover the cutoff, gaps, and a week spanning two months.
CLEAN_SNAPSHOT_TIMES = [
    "01-01",
    *(f"{day} 00:05" for day in "01-27 01-28 01-30 01-31 02-01 02-03".split()),
]
CLEAN_ROW_COUNTS = {
    "old": [1, 0, 0, 0, 0, 0, 0],
    "stay": [1, 1, 1, 1, 1, 1, 1],
    "late": [0, 0, 1, 1, 1, 1, 1],
    "gone": [1, 1, 1, 1, 0, 0, 0],
    "blip": [0, 0, 1, 0, 0, 0, 0],
    "back": [0, 1, 1, 1, 0, 1, 1],
    "flap": [0, 0, 0, 0, 1, 0, 1],
}
DIRTY_SNAPSHOT_TIMES = ["03-01 00:05", "03-02 00:05", "03-02 12:00", "03-03 00:05"]
DIRTY_ROW_COUNTS = {
    "keep": [1, 1, 1, 1],
    "twin": [0, 2, 0, 0],
    "shrink": [2, 1, 1, 1],
    "noon": [0, 0, 1, 1],
    "both": [0, 1, 1, 1],
    None: [0, 1, 0, 0],
}


def create_history_from_counts(spark, snapshot_times, row_counts):
    snapshots = (
        load(
            time,
            [
                {"id": key, "name": time}
                for key in row_counts
                for _ in range(row_counts[key][index])
            ],
        )
        for index, time in enumerate(snapshot_times)
    )
    return create_history_df(spark, *snapshots)


def format_changes_by_id(changes):
    """Each id's changes as text like `+01-28 -01-30`."""
    changes_by_id = {}
    for period, key, is_added in sorted(changes.collect(), key=lambda row: row[0]):
        changes_by_id.setdefault(key, []).append(
            f"{'+' if is_added else '-'}{period:%m-%d}"
        )
    return {key: " ".join(events) for key, events in changes_by_id.items()}


def sightings(lifecycle):
    return Counter(
        (
            row.id,
            f"{row.first_seen:%m-%d}",
            f"{row.last_seen:%m-%d}",
            row.exists_in_latest,
        )
        for row in lifecycle.collect()
    )


def test_diffs_on_clean_history(spark):
    daily_changes = daily_diff(
        create_history_from_counts(spark, CLEAN_SNAPSHOT_TIMES, CLEAN_ROW_COUNTS)
    )
    assert format_changes_by_id(daily_changes) == {
        "late": "+01-28",
        "gone": "-01-31",
        "blip": "+01-28 -01-30",
        "back": "-01-31 +02-01",
        "flap": "+01-31 -02-01 +02-03",
    }
    assert format_changes_by_id(period_diff(daily_changes, "week")) == {
        "late": "+01-24",
        "gone": "-01-31",
        "flap": "+01-31",
    }
    assert format_changes_by_id(period_diff(daily_changes, "month")) == {
        "late": "+01-01",
        "gone": "-01-01",
        "back": "-01-01 +02-01",
        "flap": "+01-01",
    }


def test_daily_diff_preserves_duplicates_and_reports_null_ids_as_added(spark):
    daily_changes = daily_diff(
        create_history_from_counts(spark, DIRTY_SNAPSHOT_TIMES, DIRTY_ROW_COUNTS)
    )
    assert format_changes_by_id(daily_changes) == {
        "twin": "+03-02 +03-02 -03-03 -03-03",
        "noon": "+03-02",
        "both": "+03-02 +03-02",
        None: "+03-02 +03-03",
    }
    assert format_changes_by_id(period_diff(daily_changes, "week")) == {
        "noon": "+02-28",
        "both": "+02-28",
    }


def test_lifecycle_on_clean_history(spark):
    lifecycle = entity_lifecycle(
        create_history_from_counts(spark, CLEAN_SNAPSHOT_TIMES, CLEAN_ROW_COUNTS)
    )
    assert list(sorted(sightings(lifecycle).elements())) == [
        ("back", "01-27", "02-03", True),
        ("blip", "01-28", "01-28", False),
        ("flap", "01-31", "02-03", True),
        ("gone", "01-27", "01-30", False),
        ("late", "01-28", "02-03", True),
        ("stay", "01-27", "02-03", True),
    ]
    removed_df = lifecycle.filter("id = 'gone'").select(
        "name", "first_seen_in_tag", "last_seen_in_tag"
    )
    assert removed_df.collect() == [
        ("01-30 00:05", make_image_tag("01-27 00:05"), make_image_tag("01-30 00:05"))
    ]


def test_lifecycle_fans_out_duplicates_and_drops_null_ids(spark):
    assert sightings(
        entity_lifecycle(
            create_history_from_counts(spark, DIRTY_SNAPSHOT_TIMES, DIRTY_ROW_COUNTS)
        )
    ) == {
        ("keep", "03-01", "03-03", True): 1,
        ("twin", "03-02", "03-02", False): 4,
        ("shrink", "03-01", "03-03", True): 2,
        ("noon", "03-02", "03-03", True): 1,
        ("both", "03-02", "03-03", True): 1,
    }


def test_snapshot_with_only_null_ids_counts_as_latest(spark):
    history = create_history_df(
        spark, load("03-01", "a"), load("03-01 00:00:00.000001", [None])
    )
    assert sightings(entity_lifecycle(history)) == {("a", "03-01", "03-01", False): 1}


def test_single_snapshot_has_no_changes(spark):
    assert daily_diff(create_history_df(spark, load("03-01", ["a", None]))).isEmpty()


def test_days_truncate_to_midnight_during_session_time_zone_dst_gap(spark):
    with configured(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        history = create_history_df(
            spark, load("09-10", "a"), load("09-11 00:30", "ab")
        )
        assert daily_diff(history).collect() == [(parse_timestamp("09-11"), "b", True)]


def test_supports_custom_schema_with_composite_key(spark):
    schema = (
        "shop INT, sku BIGINT, price DOUBLE, snapshot_hash STRING, snapshot_tag STRING"
    )
    rows = [
        (1, 7, 2.5, "h1", "t1", parse_timestamp("01-01")),
        (1, 7, 3.0, "h2", "t2", parse_timestamp("01-02")),
        (2, 7, 9.0, "h2", "t2", parse_timestamp("01-02")),
    ]
    history = table(spark, f"{schema}, snapshot_ts TIMESTAMP_NTZ", rows)
    keys = ["shop", "sku"]
    assert daily_diff(history, keys, since=None).collect() == [
        (parse_timestamp("01-02"), 2, 7, True)
    ]
    lifecycle = entity_lifecycle(history, keys, since=None).select(
        "price", "first_seen_in_tag"
    )
    assert sorted(lifecycle.collect()) == [(3.0, "t1"), (9.0, "t2")]


def test_period_diff_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="fortnight"):
        period_diff(daily_diff(create_history_df(spark)), "fortnight")


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(0, 90).map(lambda offset: date(2022, 1, 2) + timedelta(offset)),
        st.sets(st.sampled_from("abcde"), min_size=1),
        min_size=BLOCK_DAYS - 1,
        max_size=3 * BLOCK_DAYS + 1,
    )
)
def test_diffs_match_symmetric_difference_of_id_sets(spark, ids_by_day):
    def get_expected_changes(period, before, after):
        return [
            (period, key, key in ids_by_day[after])
            for key in ids_by_day[before] ^ ids_by_day[after]
        ]

    def collect_changes(changes):
        return to_multiset(
            (period.date(), key, is_added)
            for period, key, is_added in changes.collect()
        )

    days = sorted(ids_by_day)
    daily_changes = daily_diff(
        create_history_df(
            spark, *(load(f"{day:%m-%d}", ids_by_day[day]) for day in days)
        )
    )
    assert collect_changes(daily_changes) == to_multiset(
        row for a, b in pairwise(days) for row in get_expected_changes(b, a, b)
    )
    for grain in GRAINS:
        boundary_days = [
            days[0],
            *{get_period_start_date(day, grain): day for day in days}.values(),
        ]
        assert collect_changes(period_diff(daily_changes, grain)) == to_multiset(
            row
            for a, b in pairwise(boundary_days)
            for row in get_expected_changes(get_period_start_date(b, grain), a, b)
        )
