"""Refresh derived tables, either standalone or after the nightly load."""

import logging
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame

from snaptrail.plans.backfill import update_table
from snaptrail.plans.models import Model, SqlModel, get_standard_models
from snaptrail.plans.sync import LoadPlan, sync
from snaptrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_tables(
    history: DataFrame,
    warehouse: Warehouse,
    models: Iterable[Model | str | Path] | None = None,
    incremental: bool = False,
) -> list[str]:
    """Build `models` in order (by default the four standard models) and return the table names.

    Paths are loaded as SQL models. All files are read up front, so a missing file fails before any
    write. With `incremental`, existing change tables are only updated where the history changed.
    """
    resolved_models = [
        SqlModel.from_file(model) if isinstance(model, str | Path) else model
        for model in (get_standard_models() if models is None else models)
    ]
    for model in resolved_models:
        log.info("Building %s", model.name)
        if incremental:
            update_table(history, warehouse, model)
        else:
            model.build(history, warehouse)
    return [model.name for model in resolved_models]


def nightly_refresh(
    entries: DataFrame,
    snapshot_rows: DataFrame,
    warehouse: Warehouse,
    models: Iterable[Model | str | Path] | None = None,
    incremental: bool = False,
    max_snapshots: int | None = None,
    export_tasks: DataFrame | None = None,
) -> LoadPlan:
    """Load the missing daily snapshots and, if that succeeds, rebuild the derived tables.

    If the load hits a failed export, it raises `ExportFailedError` and those tables are unchanged.
    """
    plan = sync(
        entries,
        snapshot_rows,
        warehouse.history,
        execute=True,
        max_snapshots=max_snapshots,
        export_tasks=export_tasks,
    )
    build_tables(warehouse.history.read(), warehouse, models, incremental)
    return plan
