"""Query tests against hand-computed results, covering ties, nulls and boundary values.

All test data, including the malformed JSON, is synthetic.
"""

import json
from datetime import date, datetime, timedelta

import pytest

from snaptrail.queries.index import discover_queries
from tests.hostile_tables import write_tables
from tests.support import (
    parse_timestamp,
    to_multiset,
    make_image_hash,
    load,
    make_image_tag,
)


def make_domain_records(domain, ids, **payload):
    return [{"id": dataset_id, "domain": domain, **payload} for dataset_id in ids]


MAP_PAYLOAD = {"resource": '{"type": "map"}'}
# February 28 and March 14 are Mondays. The first load falls exactly on the cutoff.
HISTORY = [
    *load("01-01", make_domain_records("x", "z")),
    *load("02-25", make_domain_records("x", "ab") + make_domain_records("y", "c")),
    *load(
        "02-28 06:00",
        make_domain_records("x", "aa")
        + make_domain_records("y", "d", created_at=parse_timestamp("02-26"))
        + make_domain_records("n", [None]),
    ),
    *load(
        "02-28 18:00", make_domain_records("x", "a") + make_domain_records(None, "e")
    ),
    *load(
        "03-02",
        make_domain_records("x", "ab")
        + make_domain_records("y", "df", created_at=parse_timestamp("02-25 23:59")),
    ),
    *load(
        "03-02",
        make_domain_records("y", "g", created_at=parse_timestamp("03-02 00:01")),
    ),
    *load(
        "03-14 06:00",
        make_domain_records("x", "b")
        + make_domain_records(
            "y", "acd", classification='{"category": "R', **MAP_PAYLOAD
        ),
    ),
    *load(
        "03-14 18:00", make_domain_records("y", "ac") + make_domain_records("n", [None])
    ),
    *load(
        "03-14 18:00",
        make_domain_records(
            "y", "c", name="C", classification='{"category": "Roads"}', **MAP_PAYLOAD
        ),
    ),
]
# Query name -> (row filter, selected columns, expected rows).
EXPECTED = {
    "observation_calendar": (
        "true",
        "*",
        [("02-25", None, None, 1), ("02-28", "02-25", 3, 2)]
        + [("03-02", "02-28", 2, 1), ("03-14", "03-02", 12, 2)],
    ),
    "change_feed": (
        "id IN ('b', 'c')",
        "grain period_start id is_added name exists_in_latest",
        [
            ("day", "02-28", "b", False, None, False),
            ("day", "03-02", "b", True, None, False),
            ("month", "02-01", "b", False, None, False),
            ("month", "03-01", "b", True, None, False),
            ("day", "02-28", "c", False, "C", True),
            ("day", "03-14", "c", True, "C", True),
            ("week", "02-28", "c", False, "C", True),
            ("week", "03-14", "c", True, "C", True),
            ("month", "02-01", "c", False, "C", True),
            ("month", "03-01", "c", True, "C", True),
        ],
    ),
    "weekly_domain_digest": (
        "true",
        "*",
        [("02-28", "y", 3, 3, 1, 2), ("03-14", "y", 1, 0, 2, -1)],
    ),
    "monthly_top_domains": (
        "true",
        "*",
        [("02-01", 1, "y", 1, 1, 0.5), ("02-01", 2, "x", 0, 1, 0.25)]
        + [("03-01", 1, "x", 1, 0, 1 / 3), ("03-01", 2, "y", 1, 0, 1 / 3)],
    ),
    "category_change_totals": (
        "month(month) = 2",
        "level category asset_type added removed",
        [
            ("both", "Roads", "map", 0, 1),
            ("both", None, "map", 1, 0),
            ("both", None, None, 1, 1),
            ("category", "Roads", None, 0, 1),
            ("category", None, None, 2, 1),
            ("type", None, "map", 1, 1),
            ("type", None, None, 1, 1),
            ("all", None, None, 2, 2),
        ],
    ),
    "domain_size_by_day": (
        "true",
        "*",
        [("02-25", "x", 2, 0, 0), ("02-28", "x", 1, 0, 1), ("03-02", "x", 2, 1, 0)]
        + [("02-25", "y", 1, 0, 0), ("02-28", "y", 1, 1, 1), ("03-02", "y", 3, 2, 0)]
        + [("03-14", "x", 1, 0, 1), ("03-14", "y", 3, 2, 2)],
    ),
    "domain_lifecycle": (
        "true",
        "*",
        [
            ("x", "02-25", "03-14 06:00", 4, 2, 0, False),
            ("y", "02-25", "03-14 18:00", 4, 5, 2, True),
            ("n", "02-28 06:00", "03-14 18:00", 2, 0, 0, True),
        ],
    ),
    "discovery_lag": ("true", "*", [("y", 3, 1, 3.5, 5), (None, 1, 1, None, None)]),
    "deleted_datasets": (
        "true",
        "id domain first_seen last_seen deleted_at deleted_in_tag",
        [
            ("b", "x", "02-25", "03-14 06:00", "03-14 18:00", "20220314-180000"),
            ("d", "y", "02-28 06:00", "03-14 06:00", "03-14 18:00", "20220314-180000"),
            ("e", None, "02-28 18:00", "02-28 18:00", "03-02", "20220302-000000"),
            ("f", "y", "03-02", "03-02", "03-14 06:00", "20220314-060000"),
            ("g", "y", "03-02", "03-02", "03-14 06:00", "20220314-060000"),
        ],
    ),
    "presence_spells": (
        "id IN ('a', 'b', 'z') OR id IS NULL",
        "*",
        [
            ("a", 1, "02-25", "03-14", 4, None),
            ("b", 1, "02-25", "02-25", 1, "02-28"),
            ("b", 2, "03-02", "03-14", 2, None),
        ],
    ),
    "cohort_retention": (
        "true",
        "*",
        [("02-28", "02-28", 4, 3, 0.75), ("02-28", "03-14", 4, 1, 0.25)],
    ),
    "domain_families": ("true", "*", [("x", "x", 2, 7), ("y", "x", 2, 7)]),
}


def brief(value):
    if isinstance(value, date):
        return f"{value:%m-%d %H:%M}".removesuffix(" 00:00")
    return value


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, history, row_filter="true", columns="*", **tables):
        data_dir = write_tables(tmp_path, dataset_history=history, **tables)
        result_df = discover_queries()[name](spark, data_dir)
        return to_multiset(
            map(brief, row)
            for row in result_df.filter(row_filter).select(columns.split()).collect()
        )

    return run_query


def entry(snapshot_hash, time, *tags):
    nodes = [{"tag": tag} for tag in tags]
    created = parse_timestamp(time).isoformat()
    return {
        "snapshot_hash": snapshot_hash,
        "created": created,
        "tag_list": {"nodes": nodes},
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows_for_sample_history(run, name):
    row_filter, columns, expected = EXPECTED[name]
    assert run(name, HISTORY, row_filter, columns) == to_multiset(expected)


def test_sync_status_orders_by_timestamp_and_breaks_ties_lexicographically(run):
    catalog = [
        entry("1", "03-01", "a" * 15, "z" * 15, "zz" * 8),
        entry("3", "03-02", "c" * 15),
        entry("2", "03-02", "b" * 15),
        entry("4", "03-03", "latest"),
        entry("5", "03-04", "m" * 15),
    ]
    history = load("01-01", "aa", snapshot_tag="y") + [
        row
        for tag in ("m" * 15, "n")
        for row in load("02-01", [None], snapshot_tag=tag)
    ]
    assert run("sync_status", history, snapshot_catalog=catalog) == to_multiset(
        [(3, 3, "n", "02-01", 2, "z" * 15, "b" * 15)]
    )
    assert run("sync_status", []) == to_multiset([(0, 0, None, None, 0, None, None)])


def test_ledger_audit_assigns_first_matching_status(run):
    expected_statuses = {
        "03-01": "unlisted",
        "03-02": "retagged",
        "03-03 09:00": "retagged",
        "03-03 08:00": "superseded",
        "03-03": "current",
    }
    catalog = [
        entry(make_image_hash("03-02"), "03-02", "latest"),
        entry(
            make_image_hash("03-03 09:00"),
            "03-03 09:00",
            make_image_tag("03-03 09:00"),
            "z" * 15,
        ),
        *(
            entry(make_image_hash(time), time, make_image_tag(time))
            for time in ("03-03 08:00", "03-03")
        ),
    ]
    history = [row for time in expected_statuses for row in load(time, "aa")]
    actual = run(
        "ledger_audit", history, columns="snapshot_ts status", snapshot_catalog=catalog
    )
    assert actual == to_multiset(expected_statuses.items())


def test_domain_freshness_at_age_boundaries(run):
    now = parse_timestamp("03-14 12:00")
    ages = [
        ("a", 30),
        ("a", 99),
        ("b", 31),
        ("b", -1),
        ("c", 365),
        ("d", 366),
        ("e", -0.1),
    ]
    rows = [
        row
        for dataset_id, age in ages
        for row in make_domain_records("x", dataset_id, updated_at=now - timedelta(age))
    ]
    history = load("03-14 12:00", [*rows, "f", None]) + load(
        "03-14", make_domain_records("x", "g")
    )
    expected = [("x", 5, 1, 1, 1, 198), (None, 1, 1, 0, 0, None)]
    assert run("domain_freshness", history) == to_multiset(expected)


def test_dataset_is_overdue_only_after_twice_its_median_update_interval(run):
    update_days = {
        "a": [1, 2, 2, 5],
        "b": [2, 3, 4],
        "c": [1, 2, 20],
        "gone": [1, 2, 3, 8],
    }
    rows = [
        {"id": dataset_id, "updated_at": datetime(2022, 3, day)}
        for dataset_id in update_days
        for day in update_days[dataset_id]
    ]
    assert run(
        "update_cadence", load("03-08", rows) + load("03-09", "abc")
    ) == to_multiset(
        [
            ("a", 3, "03-05", 172_800, False),
            ("b", 3, "03-04", 86_400, True),
            ("gone", 4, "03-08", 86_400, False),
        ]
    )


def test_only_obsolete_links_are_redirected(run):
    links_by_day = {
        "03-01": ["old", "q"],
        "03-02": ["old", None],
        "03-03": ["q", "p"],
        "03-04": [None],
    }
    loads = [
        load(day, make_domain_records("x", ["a", None], link=link))
        for day in links_by_day
        for link in links_by_day[day]
    ]
    history = [row for rows in loads for row in rows]
    assert run("link_redirects", history) == to_multiset([("a", "old", "p", "03-02")])


def test_type_mismatch_nulls_one_field_and_malformed_json_nulls_all_fields_of_column(
    run,
):
    mistyped_record = {
        "id": "a",
        "resource": r'{"type": 7, "parent_id": "é", "columns": [1, 1]}',
        "classification": '{"category": "Roads", "keywords": "one"}',
        "owner": '{"id": null, "display_name": ""}',
    }
    malformed_record = {
        "id": "b",
        "resource": '{"type": "map"',
        "metadata": "[]",
        "owner": '{"id": "o"}',
    }
    assert run(
        "payload_flatten", load("03-01", [mistyped_record, malformed_record, None])
    ) == to_multiset(
        [
            ("a", None, "é", 2, "Roads", None, None, None, "", 0),
            ("b", None, None, None, None, None, None, "o", None, 2),
        ]
    )


def test_forecast_skips_missing_days_and_clamps_at_zero(run):
    history = [
        *load(
            "03-01",
            make_domain_records("up", "aa")
            + make_domain_records("down", "abc")
            + make_domain_records("flat", "a"),
        ),
        *load(
            "03-03",
            make_domain_records("down", "a")
            + make_domain_records("flat", ["b", None])
            + make_domain_records("once", "a"),
        ),
        *load("03-05", make_domain_records("up", "abc")),
        *load("03-09", make_domain_records("up", [None])),
    ]
    assert run("domain_size_forecast", history) == to_multiset(
        [
            ("up", 2, 0.5, "04-04", 18),
            ("down", 2, -1, "04-04", 0),
            ("flat", 2, 0, "04-04", 1),
        ]
    )


def test_frequent_keywords_include_one_percent_monthly_share(run):
    def make_keyword_record(keywords):
        return {"id": None, "classification": json.dumps({"keywords": keywords})}

    datasets = [make_keyword_record([" Bus ", "bus", " ", 7] * 74)] * 2 + [
        make_keyword_record([*"ÉÉÉ", "é"]),
        make_keyword_record("bus"),
    ]
    assert run(
        "approx_frequent_keywords", load("03-31 23:59", datasets)
    ) == to_multiset([("03-01", "bus", 296, 300), ("03-01", "É", 3, 300)])
