"""Tests for catalog resolution and load planning."""

import json
import logging

import pytest
from pyspark.errors import SparkRuntimeException

from snaptrail.operators.catalog import resolve_catalog
from snaptrail.operators.ledger import with_load_order, get_loaded_snapshots, plan_load
from snaptrail.reports.audits import audit_catalog
from snaptrail.sources.listings import (
    RESPONSE_SCHEMA,
    NoUsableListingError,
    get_latest_entries,
    scan_responses,
)
from tests.support import (
    parse_timestamp,
    entries_of,
    create_exports_df,
    create_history_df,
    load,
    table,
)

CATALOG_ENTRIES = [
    ("h1", "2022-10-27T00:01:00.1", ["latest", "20221027"]),
    ("h2", "2022-10-27T12:01:31.123456", ["20221027-120131"]),
    ("h3", "2022-10-27T18:00:00.5", ["20221027-180000"]),
    ("h4", "2022-10-28T00:05:00.0", ["20221028-000500", "20221028-000900"]),
    ("h5", "2022-10-29T00:05:00", ["20221029-000500", "not-a-real-date"]),
    ("h6", "garbage", []),
]


def test_resolve_catalog_selects_max_long_tag_and_drops_untagged_entries(spark):
    assert sorted(resolve_catalog(entries_of(spark, *CATALOG_ENTRIES)).collect()) == [
        ("h2", "20221027-120131", parse_timestamp("10-27 12:01:31.123456")),
        ("h3", "20221027-180000", parse_timestamp("10-27 18:00:00.500")),
        ("h4", "20221028-000900", parse_timestamp("10-28 00:05")),
        ("h5", "not-a-real-date", parse_timestamp("10-29 00:05")),
    ]


@pytest.mark.parametrize(
    ("loaded_tags", "cap", "expected"),
    [
        ([], None, "h2 h4 h5"),
        ([], 0, "h2 h4 h5"),
        ([], 2, "h2 h4"),
        (["20221028-000900"], None, "h2 h5"),
        (["20221027-120131"], 1, "h4"),
        (["20221027-180000"], None, "h2 h4 h5"),
        (["20221027-120131", "20221028-000900", "not-a-real-date"], None, ""),
    ],
)
def test_plan_load_selects_oldest_snapshots_with_unloaded_tags(
    spark, loaded_tags, cap, expected
):
    daily_snapshots = resolve_catalog(entries_of(spark, *CATALOG_ENTRIES), daily=True)
    history = create_history_df(
        spark, *(load("12-01", "a", snapshot_tag=tag) for tag in loaded_tags)
    )
    plan = with_load_order(plan_load(daily_snapshots, history, cap)).collect()
    assert [row[:2] for row in plan] == list(enumerate(expected.split(), 1))


def test_plan_load_rejects_negative_limit(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_load(resolve_catalog(entries_of(spark)), create_history_df(spark), -1)


@pytest.mark.parametrize(
    "created",
    [
        "",
        "2022-10-27",
        "2022-02-30T00:00:00",
        "2022-10-27T00:00:00Z",
        "2022-10-27T00:00:00\n",
    ],
)
def test_invalid_timestamp_in_tagged_entry_raises_even_on_count(spark, created):
    with pytest.raises(
        SparkRuntimeException, match="h7 has an unreadable creation time"
    ):
        resolve_catalog(
            entries_of(spark, *CATALOG_ENTRIES, ("h7", created, ["x" * 15]))
        ).count()


def test_audit_reports_invalid_timestamp_without_raising(spark):
    entries = entries_of(spark, "03-01", ("h7", "soon", ["x" * 15]))
    audit = audit_catalog(
        entries, create_history_df(spark), create_exports_df(spark, load("03-01", "ab"))
    )
    assert dict(audit.select("status", "source_rows").collect()) == {
        "bad_time": 0,
        "pending": 2,
    }


def test_loaded_snapshots_are_sorted_by_timestamp(spark):
    history = create_history_df(
        spark, load("03-03", "ab"), load("03-01", "a"), load("03-02", [None])
    )
    assert [row.snapshot_ts.day for row in get_loaded_snapshots(history).collect()] == [
        1,
        2,
        3,
    ]


def make_catalog_json(*hashes, **extra_fields):
    nodes = [{"imageHash": snapshot_hash} for snapshot_hash in hashes]
    return json.dumps({"data": {"images": {"nodes": nodes}}, **extra_fields})


@pytest.fixture
def answers(spark):
    # The error and truncated responses are synthetic.
    bodies = [
        make_catalog_json("old"),
        make_catalog_json("new"),
        make_catalog_json("x", errors=[]),
        make_catalog_json("y")[:-1],
        None,
    ]
    return table(
        spark,
        RESPONSE_SCHEMA,
        [(n, parse_timestamp("03-01"), body) for n, body in enumerate(bodies)],
    )


def test_get_latest_entries_uses_only_latest_valid_response(answers):
    assert [row.snapshot_hash for row in get_latest_entries(answers).collect()] == [
        "new"
    ]
    with pytest.raises(NoUsableListingError):
        get_latest_entries(answers.filter("response_id >= 2"))


def test_scan_quarantines_and_logs_invalid_responses(answers, warehouse, caplog):
    quarantine = warehouse.table("rejected")
    with caplog.at_level(logging.WARNING, "snaptrail"):
        assert scan_responses(answers, quarantine).count() == 2
    assert sorted(row.response_id for row in quarantine.read().collect()) == [2, 3, 4]
    assert quarantine.folder in caplog.text


def test_scan_logs_all_invalid_responses_without_truncation(spark, warehouse, caplog):
    empty_responses = table(
        spark,
        RESPONSE_SCHEMA,
        [(n, parse_timestamp("03-01"), None) for n in range(120)],
    )
    with caplog.at_level(logging.WARNING, "snaptrail"):
        assert scan_responses(empty_responses, warehouse.table("rejected")).isEmpty()
    assert sorted(n for record in caplog.records for n in record.args[1]) == list(
        range(120)
    )
