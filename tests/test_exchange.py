"""Tests for exports, imports and strict JSON parsing. All malformed input is synthetic."""

import csv
import json
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from snaptrail.functions.json_values import (
    ALLOW_DUPLICATE_KEYS_CONF,
    get_json_string,
    parse_json_objects,
)
from snaptrail.sources.exports import (
    export,
    export_by_snapshot,
    read_export,
    read_snapshot_folders,
)
from snaptrail.sources.json_lines import import_lines
from tests.support import (
    parse_timestamp,
    to_multiset,
    list_parquet_files,
    create_history_df,
    load,
    table,
)

STRING_FRAGMENTS = [
    "",
    "NULL",
    *' ,"\\\n\r\t#\0',
    "\N{BOM}",
    "\N{LINE SEPARATOR}",
    "é😀",
]
EDGE_CASE_STRINGS = [
    None,
    "long\r\n" * 200_000,
    *map("".join, product(STRING_FRAGMENTS, repeat=3)),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    parse_timestamp("03-13 02:30:00.000001"),
    datetime(1, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]
SCHEMA = "first STRING, time TIMESTAMP_NTZ, last STRING"


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_edge_case_values_round_trip(spark, tmp_path, file_format):
    rows = [
        (text, EDGE_CASE_TIMESTAMPS[n % len(EDGE_CASE_TIMESTAMPS)], text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    source_df = table(spark, SCHEMA, rows)
    output_dir = str(tmp_path / "out")
    export(source_df, output_dir, file_format)
    actual_df = read_export(spark, output_dir, source_df.schema, file_format)
    assert to_multiset(actual_df) == to_multiset(rows)
    # Column pruning uses a separate code path in the readers.
    assert actual_df.count() == len(rows)
    for index, column in enumerate(source_df.columns):
        assert to_multiset(actual_df.select(column)) == to_multiset(
            [row[index]] for row in rows
        )


def test_exports_are_readable_by_standard_parsers(spark, tmp_path):
    source_df = table(spark, SCHEMA, [('a,"b"\r\nc\\', EDGE_CASE_TIMESTAMPS[1], None)])
    export(source_df, str(tmp_path / "csv"))
    export(source_df, str(tmp_path / "json"), "json")

    expected = {"first": 'a,"b"\r\nc\\', "time": "2022-03-13T02:30:00.000001"}
    with next((tmp_path / "csv").glob("*.csv")).open(newline="") as export_file:
        assert list(csv.DictReader(export_file)) == [{**expected, "last": ""}]
    [export_file] = (tmp_path / "json").glob("*.json")
    assert json.loads(export_file.read_text()) == {**expected, "last": None}


def test_export_rejects_existing_directory_and_unknown_format(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        export(spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="xlsx"):
        export(spark.range(1), str(tmp_path / "out"), "xlsx")


def test_export_by_snapshot_is_idempotent_and_partitions_are_self_contained(
    spark, tmp_path
):
    first_snapshot = load("03-01", "aa", snapshot_hash="007")
    history = create_history_df(
        spark, first_snapshot, load("03-02", "b", snapshot_hash="")
    )
    for _ in range(2):
        export_by_snapshot(history.coalesce(1), str(tmp_path))
    assert len(list_parquet_files(str(tmp_path))) == 2
    assert to_multiset(read_snapshot_folders(spark, str(tmp_path))) == to_multiset(
        history
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "snapshot=007"))
    ) == to_multiset(create_history_df(spark, first_snapshot))


def test_parse_json_objects_accepts_only_single_well_formed_object(spark):
    expected_by_json = {
        ' {"k": "v"}\n': "v",
        '{"k": "u", "k": "v"}': "v",
        '{"k": "\\u00e9\\ud83d\\ude00"}': "é😀",
        '{"K": "v"}': None,
        '{"k": 1}': None,
    }
    invalid_inputs = [
        "",
        '"k"',
        '[{"k": "v"}]',
        '{"k": "v"',
        '{"k": "v"}]',
        '{"k": "v"},{}',
        '{"k": NaN}',
    ]
    parsed_df = parse_json_objects(
        table(spark, "text STRING", zip([*expected_by_json, *invalid_inputs])),
        doc="text",
    )
    values_df = parsed_df.filter("doc IS NOT NULL").select(
        "text", get_json_string(col("doc"), "$.k")
    )
    assert dict(values_df.collect()) == expected_by_json


@pytest.mark.parametrize(
    "kind, values",
    [
        ("STRING", [*EDGE_CASE_STRINGS, None, r"\N", r"\\N", "N", "\\N\n"]),
        ("INT", [None, 1]),
    ],
)
def test_single_column_csv_preserves_nulls(spark, tmp_path, kind, values):
    source_df = table(spark, f"`lone value` {kind}", zip(values))
    export(source_df, str(tmp_path / "out"))
    assert to_multiset(
        read_export(spark, str(tmp_path / "out"), source_df.schema)
    ) == to_multiset(zip(values))


def test_parse_json_objects_rejects_session_that_disallows_duplicate_keys(spark):
    strict_session = spark.newSession()
    strict_session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, False)
    with pytest.raises(ValueError, match=ALLOW_DUPLICATE_KEYS_CONF):
        parse_json_objects(strict_session.sql("SELECT '{}' AS text"), doc="text")


def test_import_quarantines_invalid_lines_with_raw_text_and_skips_blank_lines(
    spark, warehouse
):
    valid_record = {
        "snapshot_hash": "h",
        "snapshot_tag": "t",
        "snapshot_ts": "2022-03-13T02:30:00",
    }
    errors_by_line = {
        json.dumps(valid_record)[:-1]: "not a JSON object",
        json.dumps({**valid_record, "id": 7}): "value is not text",
        json.dumps({**valid_record, "updated_at": ""}): "unreadable time",
        json.dumps({**valid_record, "snapshot_tag": None}): "incomplete provenance",
    }
    raw_lines = [json.dumps({**valid_record, "extra": 1}), "", " \t", *errors_by_line]
    quarantine = warehouse.table("rejected")
    lines_df = table(spark, "line_id BIGINT, line_text STRING", enumerate(raw_lines))
    imported_df = import_lines(lines_df, quarantine)
    assert imported_df.select("line_id", "id", "snapshot_ts").collect() == [
        (0, None, parse_timestamp("03-13 02:30"))
    ]
    assert (
        dict(quarantine.read().select("line_text", "problem").collect())
        == errors_by_line
    )
