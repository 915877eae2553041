"""Snapshot history and change analytics on Apache Spark."""

from snaptrail.operators.changes import daily_diff, period_diff
from snaptrail.operators.lifecycle import entity_lifecycle
from snaptrail.plans.build import build_tables, nightly_refresh
from snaptrail.plans.sync import sync
from snaptrail.plans.vacuum import vacuum
from snaptrail.session import open_session
from snaptrail.sources.exports import export
from snaptrail.sources.listings import catalog_entries
from snaptrail.sources.snapshot_files import read_snapshots
from snaptrail.sources.warehouse import Warehouse

__all__ = [
    "Warehouse",
    "build_tables",
    "catalog_entries",
    "daily_diff",
    "entity_lifecycle",
    "export",
    "nightly_refresh",
    "open_session",
    "period_diff",
    "read_snapshots",
    "sync",
    "vacuum",
]
