"""Tests for reports, using small inputs with hand-computed expected results."""

import json

import pytest

from snaptrail.operators.editions import dataset_versions
from snaptrail.operators.quality import compute_load_quality
from snaptrail.operators.snapshots import get_catalog_at_month_starts, compare_snapshots
from snaptrail.reports import audits, datasets, edits, lineage, portals, retention
from tests.support import parse_timestamp, create_history_df, load


def create_alternate_day_history(spark, *snapshots):
    """Create a history with snapshots on March 1, 3, 5 and so on."""
    loads = (load(f"03-{2 * n + 1:02}", rows) for n, rows in enumerate(snapshots))
    return create_history_df(spark, *loads)


def create_history_from_presence(spark, **patterns):
    """Create an alternate-day history from per-ID patterns like `x.x` (present, absent, present)."""
    flags_by_snapshot = zip(*patterns.values())
    ids_by_snapshot = (
        [key for key, flag in zip(patterns, flags) if flag == "x"]
        for flags in flags_by_snapshot
    )
    return create_alternate_day_history(
        spark, *([*ids, None] for ids in ids_by_snapshot)
    )


def make_domain_records(domain, ids):
    return [{"domain": domain, "id": key} for key in ids]


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, replacing each date with its day of the month."""
    rows = df.select(*columns or "*").collect()
    return sorted(
        (tuple(getattr(value, "day", value) for value in row) for row in rows), key=str
    )


def test_confirmed_changes_require_absence_of_three_observed_days(spark):
    history = create_history_from_presence(
        spark, brief="x..x..", long="x...xx", late=".xx..."
    )
    assert collect_sorted_rows(
        datasets.confirmed_changes(history), "id", "day", "is_added"
    ) == [
        ("late", 3, True),
        ("late", 7, False),
        ("long", 3, False),
        ("long", 9, True),
    ]


def test_flapping_datasets_count_only_gaps_between_observations(spark):
    history = create_history_from_presence(spark, flaps="x.x..x.x.", twice=".x.x.x...")
    assert collect_sorted_rows(datasets.flapping_datasets(history)) == [
        ("flaps", 3, 4, 2, 4, 15)
    ]


def test_survival_curve_censors_datasets_still_listed(spark):
    history = create_history_from_presence(
        spark, old="xx..", a=".x..", b="..xx", c=".xx.", d=".x.x"
    )
    assert collect_sorted_rows(retention.survival_curve(history)) == [
        (2, 4, 1, 1, 0.75),
        (4, 2, 1, 1, 0.375),
    ]


def test_scrape_at_exactly_95_percent_is_not_flagged_as_short(spark):
    history = create_alternate_day_history(
        spark, *(map(str, range(size)) for size in (20, 19, 18))
    )
    assert collect_sorted_rows(audits.detect_short_scrapes(history)) == [
        (1, 20, None, False),
        (3, 19, 20.0, False),
        (5, 18, 19.5, True),
    ]


def test_portal_outages_count_recovered_datasets(spark):
    history = create_alternate_day_history(
        spark,
        make_domain_records("p", "abc"),
        "z",
        "z",
        make_domain_records("p", "ad"),
        "z",
    )
    outages = portals.portal_outages(history)
    assert collect_sorted_rows(outages) == [
        ("p", 3, 7, 2, 3, 1),
        ("p", 9, None, 1, 2, 0),
    ]


def test_portal_move_requires_domain_removal_and_addition_even_across_gap(spark):
    history = create_alternate_day_history(
        spark,
        make_domain_records("old", "ab"),
        make_domain_records("old", "b") + make_domain_records("new", "b"),
        make_domain_records("new", "ab"),
    )
    assert collect_sorted_rows(portals.portal_moves(history)) == [
        (5, "old", "new", 1, True)
    ]


def test_gap_closes_version_but_field_changes_span_it(spark):
    first = {"id": "a", "name": "x"}
    second = {"id": "a", "name": None}
    history = create_alternate_day_history(
        spark, [first], [first, second], [None], [first], [None], [second]
    )
    versions = dataset_versions(history)
    assert collect_sorted_rows(
        versions, "version_no", "name", "valid_from", "valid_to"
    ) == [
        (1, "x", 1, 5),
        (2, "x", 7, 9),
        (3, None, 11, None),
    ]
    assert collect_sorted_rows(edits.field_changes(history)) == [
        ("a", 11, "name", 7, "x", None)
    ]


def test_untracked_column_can_break_tie(spark):
    def make_conflicting_records(x_updated_at):
        x_record = {"id": "a", "link": "x", "updated_at": parse_timestamp(x_updated_at)}
        return [
            x_record,
            {"id": "a", "link": "y", "updated_at": parse_timestamp("02-02")},
        ]

    history = create_alternate_day_history(
        spark, make_conflicting_records("02-01"), make_conflicting_records("02-03")
    )
    assert collect_sorted_rows(edits.field_changes(history)) == [
        ("a", 3, "link", 1, "x", "y")
    ]


def test_schema_drift_skips_days_without_a_column_list(spark):
    def make_snapshot(*columns):
        fields = [{"name": name, "type": data_type} for name, data_type in columns]
        return [{"id": "a", "resource": json.dumps({"columns": fields})}]

    before = make_snapshot(("p", "text"), ("q", "text"), ("r", None))
    after = make_snapshot(("s", None), ("q", "date"), ("p", "text"), ("p", "date"))
    assert collect_sorted_rows(
        edits.column_changes(create_alternate_day_history(spark, before, "a", after))
    ) == [
        ("a", 5, "q", "retyped", "text", "date"),
        ("a", 5, "r", "dropped", None, None),
        ("a", 5, "s", "added", None, None),
    ]


def test_payload_comparison_respects_column_boundaries(spark):
    splits = [
        ("ab", ""),
        ("a", "b"),
        ("ab", None),
        (None, "ab"),
        ("ab", "null"),
        ("ab", ""),
    ]
    rows = [{"id": "a", "name": name, "description": text} for name, text in splits]
    quality = compute_load_quality(create_alternate_day_history(spark, rows))
    assert collect_sorted_rows(quality, "repeated_rows", "conflicting_ids") == [(1, 1)]


def test_compare_snapshots_diffs_any_two_snapshots(spark):
    history = create_alternate_day_history(
        spark, "z", "abc", ["a", {"id": "b", "name": "", "link": "l"}, "d"]
    )
    diff_df = compare_snapshots(
        history, parse_timestamp("03-03"), parse_timestamp("03-05")
    )
    assert collect_sorted_rows(diff_df, "id", "change", "changed_columns") == [
        ("b", "edited", "name,link"),
        ("c", "removed", None),
        ("d", "added", None),
    ]


@pytest.mark.parametrize(
    ("newest", "in_force"), [("04-01", "aac"), ("04-01 00:01", "aab")]
)
def test_month_start_catalog_uses_latest_snapshot_as_of_midnight(
    spark, newest, in_force
):
    history = create_history_df(
        spark, load("01-15", "a"), load("03-01 00:01", "b"), load(newest, "c")
    )
    catalog = get_catalog_at_month_starts(history).orderBy("as_of").collect()
    assert [(row.as_of.month, row.id) for row in catalog] == list(
        zip([2, 3, 4], in_force)
    )


def test_additions_are_classified_by_republish_group(spark):
    names = {"a": "Parks", "b": " parks", "c": "PARKS"}
    a, b, c = ({"id": key, "domain": "p", "name": name} for key, name in names.items())
    history = create_alternate_day_history(spark, "z", [a], [b], [b, c], [a])
    assert collect_sorted_rows(lineage.classify_additions(history)) == [
        (3, "a", "a", "news"),
        (5, "b", "a", "replacement"),
        (7, "c", "a", "copy"),
        (9, "a", "a", "return"),
    ]
