"""Load snapshots into a history and keep its derived tables current."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from snaptrail.operators.catalog import resolve_catalog
from snaptrail.operators.ledger import sync_status
from snaptrail.plans.build import build_tables, nightly_refresh
from snaptrail.plans.merges import merge_history
from snaptrail.plans.models import Model, get_standard_models
from snaptrail.plans.retention import (
    RETENTION_DAYS,
    archive_history,
    compact_history,
    retract_loads,
)
from snaptrail.plans.sync import ExportFailedError, sync
from snaptrail.plans.upkeep import repair_history
from snaptrail.plans.vacuum import VacuumCandidate, vacuum
from snaptrail.queries.index import discover_queries, run_report
from snaptrail.schema import CUTOFF
from snaptrail.session import open_session
from snaptrail.sources.exports import FORMAT_OPTIONS, export
from snaptrail.sources.json_lines import import_lines, read_line_files
from snaptrail.sources.listings import (
    catalog_entries,
    get_latest_entries,
    read_response_files,
)
from snaptrail.sources.snapshot_files import read_snapshots
from snaptrail.sources.warehouse import Warehouse
from snaptrail.streaming.arrivals import read_snapshot_stream
from snaptrail.streaming.loading import SnapshotLoader

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("snaptrail").setLevel(options.verbosity)
    try:
        options.command(spark or open_session(), options)
    except (ExportFailedError, AnalysisException, OSError, ValueError) as exc:
        log.error("%s", exc, exc_info=options.verbosity == "DEBUG")
        return 1
    return 0


def _load(spark: SparkSession, options: Namespace) -> None:
    """Append missing snapshots to the history. Without --execute, perform a dry run."""
    plan = sync(
        _entries(spark, options),
        read_snapshots(spark, options.snapshots),
        _create_warehouse(spark, options).history,
        execute=options.execute,
        max_snapshots=options.max_snapshots,
        daily=not options.all_snapshots,
        export_tasks=_read_export_tasks(spark, options),
    )
    print(f"{'Loaded' if options.execute else 'Would load'} {plan}")


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Load snapshot files as a stream, resuming from the last checkpoint."""
    loader = SnapshotLoader(_create_warehouse(spark, options))
    stream_df = read_snapshot_stream(spark, options.snapshots)
    loader.start(
        stream_df, lambda: _entries(spark, options), options.every
    ).awaitTermination()


def _build(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the lifecycle table, the three change tables and any additional models."""
    warehouse = _create_warehouse(spark, options)
    table_names = build_tables(
        warehouse.history.read(), warehouse, _get_models(options), options.incremental
    )
    print("Built", ", ".join(table_names))


def _nightly(spark: SparkSession, options: Namespace) -> None:
    """Load snapshots, then build the derived tables unless a failed export stops the load."""
    plan = nightly_refresh(
        _entries(spark, options),
        read_snapshots(spark, options.snapshots),
        _create_warehouse(spark, options),
        _get_models(options),
        options.incremental,
        options.max_snapshots,
        _read_export_tasks(spark, options),
    )
    print(f"Loaded {plan}, and built the derived tables")


def _status(spark: SparkSession, options: Namespace) -> None:
    """Show how far the history lags behind the catalog."""
    catalog_df = resolve_catalog(_entries(spark, options), daily=True)
    history = _create_warehouse(spark, options).history
    loaded_df = history.ledger() if history.exists() else catalog_df.limit(0)
    sync_status(catalog_df, loaded_df).show(truncate=False, vertical=True)


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Merge in loads from another history whose tags are missing from this one."""
    warehouse = _create_warehouse(spark, options)
    if options.json_lines:
        lines_df = read_line_files(spark, options.history)
        source_df = import_lines(lines_df, warehouse.table("rejected_lines")).drop(
            "line_id"
        )
    else:
        column_mapping = dict(pair.split("=", 1) for pair in options.rename)
        source_df = spark.read.parquet(options.history).withColumnsRenamed(
            column_mapping
        )
    loads_df = merge_history(source_df, warehouse.history)
    print(f"Adopted {loads_df.filter('rows_after > rows_before').count()} load(s)")


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Reload the loads that differ from their source export."""
    history = _create_warehouse(spark, options).history
    repaired_df = repair_history(read_snapshots(spark, options.snapshots), history)
    print(f"Reloaded {repaired_df.count()} load(s)")


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the result of a SELECT over the warehouse's tables to a new folder."""
    export(
        _create_warehouse(spark, options).sql(options.select),
        options.folder,
        options.format,
    )


def _retract(spark: SparkSession, options: Namespace) -> None:
    """Retract loads that no longer match the catalog and update the derived tables."""
    retracted_df = retract_loads(
        _entries(spark, options),
        _create_warehouse(spark, options),
        _get_models(options),
    )
    print(f"Withdrew {retracted_df.count()} load(s)")


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Archive old loads that the weekly and monthly change tables do not need."""
    archived_df = archive_history(
        _create_warehouse(spark, options), options.recent_days, options.since
    )
    print(f"Archived {archived_df.count()} load(s)")


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the history's small files and list the superseded folders."""
    _print_vacuum_results(compact_history(_create_warehouse(spark, options)))


def _vacuum(spark: SparkSession, options: Namespace) -> None:
    """List folders that no current table references, with removal status and size in bytes."""
    _print_vacuum_results(vacuum(_create_warehouse(spark, options)))


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a query that needs only the history, such as change_feed, on the loaded data."""
    _output_result(run_report(spark, options.target, options.name), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, or try out a job, on a folder of input tables."""
    _output_result(options.query(spark, options.data_dir), options)


def _output_result(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        export(result_df, options.output, options.format)
    else:
        result_df.show()


def _print_vacuum_results(candidates: list[VacuumCandidate]) -> None:
    for candidate in candidates:
        status = "removed" if candidate.is_removed else "kept"
        print(status, candidate.size, candidate.folder, sep="\t")


def _read_export_tasks(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return spark.read.parquet(options.export_tasks) if options.export_tasks else None


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.target, options.namespace)


def _entries(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.catalog:
        return catalog_entries(spark.read.parquet(options.catalog))
    return get_latest_entries(read_response_files(spark, options.listings))


def _get_models(options: Namespace) -> list[Model | str]:
    return [*get_standard_models(since=options.since), *options.model]


def _build_parser() -> ArgumentParser:
    target_args = ArgumentParser(add_help=False)
    target_args.add_argument("target", help="the warehouse folder")
    target_args.add_argument(
        "--namespace", help="also register the tables in this SQL namespace"
    )

    catalog_args = ArgumentParser(add_help=False)
    source_group = catalog_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--catalog", help="Parquet table of the service's snapshots"
    )
    source_group.add_argument(
        "--listings", help="its saved JSON answers; the newest good one is used"
    )

    snapshot_args = ArgumentParser(add_help=False)
    snapshot_args.add_argument(
        "--snapshots", required=True, help="Parquet files of exported snapshots"
    )

    limit_args = ArgumentParser(add_help=False)
    limit_args.add_argument(
        "--max-snapshots", type=int, help="load only the oldest ones; 0 means all"
    )
    limit_args.add_argument(
        "--export-tasks", help="Parquet table of export attempts; stop at failures"
    )

    since_args = ArgumentParser(add_help=False)
    since_args.add_argument(
        "--since",
        type=datetime.fromisoformat,
        default=CUTOFF,
        help="use only snapshots after this time (default: %(default)s)",
    )

    model_args = ArgumentParser(add_help=False, parents=[since_args])
    model_args.add_argument(
        "--model", action="append", default=[], help="a further model's SQL file"
    )

    build_args = ArgumentParser(add_help=False, parents=[model_args])
    build_args.add_argument(
        "--incremental", action="store_true", help="patch the change tables"
    )

    format_args = ArgumentParser(add_help=False)
    format_args.add_argument("--format", default="csv", choices=list(FORMAT_OPTIONS))

    output_args = ArgumentParser(add_help=False, parents=[format_args])
    output_args.add_argument(
        "--output", help="export to this new folder instead of showing some rows"
    )

    parser = ArgumentParser(prog="snaptrail", description=__doc__)
    parser.add_argument(
        "-v",
        "--verbosity",
        default="INFO",
        choices=["DEBUG", "INFO", "WARNING", "ERROR"],
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command(
        "load", _load, target_args, catalog_args, snapshot_args, limit_args
    )
    load_parser.add_argument(
        "-x", "--execute", action="store_true", help="write, instead of a dry run"
    )
    load_parser.add_argument(
        "--all-snapshots", action="store_true", help="not only each day's first"
    )

    watch_parser = add_command(
        "watch", _watch, target_args, catalog_args, snapshot_args
    )
    watch_parser.add_argument(
        "--every", help="keep running at an interval like '10 minutes'"
    )

    add_command("build", _build, target_args, build_args)
    add_command(
        "nightly",
        _nightly,
        target_args,
        catalog_args,
        snapshot_args,
        limit_args,
        build_args,
    )
    add_command("status", _status, target_args, catalog_args)
    add_command("repair", _repair, target_args, snapshot_args)
    add_command("retract", _retract, target_args, catalog_args, model_args)
    add_command("compact", _compact, target_args)
    add_command("vacuum", _vacuum, target_args)
    add_command("report", _report, target_args, output_args).add_argument(
        "name", help="see: query --help"
    )

    archive_parser = add_command("archive", _archive, target_args, since_args)
    archive_parser.add_argument(
        "--recent-days", type=int, default=RETENTION_DAYS, help="keep these in full"
    )

    adopt_parser = add_command("adopt", _adopt, target_args)
    adopt_parser.add_argument(
        "history", help="Parquet files with the history's columns"
    )
    adopt_parser.add_argument(
        "--json-lines", action="store_true", help="the files are JSON lines instead"
    )
    adopt_parser.add_argument(
        "--rename", action="append", default=[], metavar="OLD=NEW", help="a column"
    )

    export_parser = add_command("export", _export, target_args, format_args)
    export_parser.add_argument("select", help="for example: SELECT * FROM weekly_diff")
    export_parser.add_argument("folder")

    query_subparsers = add_command("query", _query).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in discover_queries().items():
        summary = query.__doc__.splitlines()[0]
        query_parser = query_subparsers.add_parser(
            name, parents=[output_args], help=summary, description=query.__doc__
        )
        query_parser.add_argument(
            "data_dir", help="the folder that holds <table>.parquet"
        )
        query_parser.set_defaults(query=query)
    return parser
