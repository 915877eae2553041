"""End-to-end tests for the command-line interface."""

import json
import os

import pytest

from snaptrail.cli import main
from snaptrail.queries.plain_sql import load_plain_sql
from tests.support import to_multiset, list_parquet_files, connect_duckdb, local_path


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def expected(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda name: connection.sql(load_plain_sql(name))


@pytest.fixture
def catalog(data_dir):
    return f"--catalog={data_dir}/snapshot_catalog.parquet"


@pytest.fixture
def snapshots(data_dir):
    return f"--snapshots={data_dir}/snapshot_rows.parquet"


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(command, *arguments, status=0):
        assert (
            main([command, warehouse.location, *map(str, arguments)], spark) == status
        )
        return capsys.readouterr().out

    return run_command


def test_load_defaults_to_dry_run(run, warehouse, catalog, snapshots):
    assert "Would load 2 snapshot(s)" in run(
        "load", catalog, snapshots, "--max-snapshots=2"
    )
    assert "first_pending_tag" in run("status", catalog)
    run("build", status=1)
    assert not local_path(warehouse.location).exists()


def test_aborted_load_logs_failing_snapshot(
    run, warehouse, data_dir, catalog, snapshots, caplog
):
    tasks_arg = f"--export-tasks={data_dir}/export_tasks.parquet"
    run("load", catalog, snapshots, tasks_arg, "--execute", status=1)
    assert "Stopped at snapshot" in caplog.text
    assert not warehouse.history.read().isEmpty()
    assert "Reloaded 0" in run("repair", snapshots)


def test_load_plans_from_latest_valid_listing_file(run, snapshots, tmp_path):
    def make_listing_json(tag):
        tags = {"tagsByNamespaceAndRepositoryAndImageHash": {"nodes": [{"tag": tag}]}}
        node = {"imageHash": "h", "created": "2022-03-01T00:00:00", **tags}
        return json.dumps({"data": {"images": {"nodes": [node]}}}, indent=2)

    # The latest file is intentionally truncated.
    for age, body in enumerate(
        [
            make_listing_json("c" * 15)[:-1],
            make_listing_json("b" * 15),
            make_listing_json("a" * 15),
        ]
    ):
        (tmp_path / f"{age}.json").write_text(body)
        os.utime(tmp_path / f"{age}.json", (1e9 - age,) * 2)
    assert "b" * 15 in run("load", f"--listings={tmp_path}/*.json", snapshots)


def test_adopt_imports_history_from_json_lines(
    run, warehouse, data_dir, expected, tmp_path
):
    lines = (
        connect_duckdb(data_dir).sql("SELECT line_text FROM result_lines").fetchall()
    )
    (tmp_path / "other.jsonl").write_text(
        "\n".join(text for (text,) in lines), encoding="utf-8"
    )
    run("adopt", tmp_path / "other.jsonl", "--json-lines")
    expected_rows = expected("import_jsonl").fetchall()
    assert to_multiset(warehouse.history.read()) == to_multiset(
        row[1:] for row in expected_rows
    )


def test_nightly_refreshes_imported_history(
    run, data_dir, catalog, snapshots, expected, tmp_path
):
    legacy_history = connect_duckdb(data_dir).sql(
        "SELECT * RENAME (snapshot_ts AS taken) FROM dataset_history"
    )
    legacy_history.write_parquet(str(tmp_path / "old.parquet"))
    (tmp_path / "weeks.sql").write_text("SELECT count(*) AS changes FROM weekly_diff")

    run("adopt", tmp_path / "old.parquet", "--rename=taken=snapshot_ts")
    assert "weekly_diff" in run("build")
    run("nightly", catalog, snapshots, "--model", tmp_path / "weeks.sql")
    run("export", "SELECT * FROM weeks", tmp_path / "out", "--format=json")

    weekly_changes = (
        expected("nightly_refresh").filter("table_name = 'weekly_diff'").fetchall()
    )
    [export_file] = (tmp_path / "out").glob("*.json")
    assert json.loads(export_file.read_text()) == {"changes": len(weekly_changes)}
    assert [line.split()[0] for line in run("vacuum").splitlines()] == ["removed"] * 4


def test_nightly_respects_max_snapshots_and_skips_build_after_failed_export(
    run, warehouse, data_dir, catalog, snapshots, caplog
):
    assert "Loaded 1 snapshot(s)" in run(
        "nightly", catalog, snapshots, "--max-snapshots=1"
    )
    files_before = list_parquet_files(warehouse.table("entity_lifecycle").path)
    run(
        "nightly",
        catalog,
        snapshots,
        f"--export-tasks={data_dir}/export_tasks.parquet",
        status=1,
    )
    assert "Stopped at snapshot" in caplog.text
    assert list_parquet_files(warehouse.table("entity_lifecycle").path) == files_before


def test_report_reads_loaded_history(
    spark, run, warehouse, data_dir, expected, tmp_path
):
    run("report", "change_feed", status=1)
    run("adopt", data_dir / "dataset_history.parquet")
    paths_before = set(local_path(warehouse.location).rglob("*"))
    run("report", "change_feed", "--format=parquet", "--output", tmp_path / "feed")
    feed_df = spark.read.parquet(str(tmp_path / "feed"))
    assert to_multiset(feed_df) == to_multiset(expected("change_feed").fetchall())
    assert set(local_path(warehouse.location).rglob("*")) == paths_before
    for unavailable_report in ("ledger_audit", "no_such_report"):
        run("report", unavailable_report, status=1)


def test_compact_retract_and_archive_preserve_total_row_count(
    run, warehouse, data_dir, catalog
):
    run("adopt", data_dir / "dataset_history.parquet")
    total_rows = warehouse.history.read().count()
    run("compact")
    assert "Withdrew 0" not in run("retract", catalog)
    assert "Archived 0" not in run("archive", "--recent-days=7")
    table_names = ["dataset_history", "retracted_history", "archived_history"]
    assert (
        sum(warehouse.history_table(name).read().count() for name in table_names)
        == total_rows
    )


def test_query_command_runs_query_by_name(spark, data_dir, capsys):
    assert main(["query", "sync_status", str(data_dir)], spark) == 0
    assert "latest_loaded_tag" in capsys.readouterr().out
