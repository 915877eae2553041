"""Reclaim storage that no current table uses."""

import logging
from dataclasses import dataclass

from snaptrail.sources.warehouse import Warehouse
from snaptrail.streaming.state import find_unused_state_folders

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VacuumCandidate:
    """A superseded or incomplete table version or load, or the staging folder of a killed job."""

    table_name: str
    folder: str
    size: int
    is_removed: bool


def vacuum(
    warehouse: Warehouse, only_table: str | None = None
) -> list[VacuumCandidate]:
    """Find all unused folders, and delete those written by this run.

    Folders from earlier runs are only reported, since this process cannot know whether they still
    have readers or writers. A table's next build reuses the folder of its superseded version anyway.
    Current versions, history rows and anything outside the warehouse are never modified.
    """
    candidates = []
    for table_name, folder in warehouse.unused_folders() + find_unused_state_folders(
        warehouse
    ):
        if only_table not in (None, table_name):
            continue
        size = warehouse.files.size(folder)
        is_removed = warehouse.files.remove_if_own(folder)
        log.debug("%s %s (%d bytes)", "Removed" if is_removed else "Kept", folder, size)
        candidates.append(VacuumCandidate(table_name, folder, size, is_removed))
    return candidates
