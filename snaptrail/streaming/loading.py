"""Streaming ingestion of snapshot files and catalog listings."""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, input_file_name, lit, struct
from pyspark.sql.streaming import StreamingQuery

from snaptrail.files import CommitLog
from snaptrail.functions.rows import collect_distinct_strings, create_df_from_strings
from snaptrail.operators.catalog import (
    select_daily_snapshots,
    parse_catalog_entries,
    resolve_catalog,
)
from snaptrail.operators.joins import broadcast_if_small
from snaptrail.operators.ledger import add_provenance
from snaptrail.operators.picking import get_min_row_per_key, get_payload_columns
from snaptrail.schema import PROVENANCE_COLUMNS, PROVENANCE_SCHEMA
from snaptrail.sources.listings import extract_catalog_entries
from snaptrail.sources.snapshot_files import build_file_schema, reject_incomplete_files
from snaptrail.sources.warehouse import Warehouse
from snaptrail.streaming.arrivals import start_foreach_batch


class SnapshotLoader:
    """Appends incoming rows of pending daily snapshots to the history table, exactly once.

    The catalog is re-read on every micro-batch and at startup. Rows of snapshots that it has not
    selected yet are left in their source files, which must stay in place: the loader tracks which
    snapshots each file contains and backfills those rows when their load starts. Once started, a
    load receives all later rows of its snapshot regardless of catalog changes, so no snapshot is
    left partially loaded.

    Tags in `loaded_elsewhere` are treated as already loaded, like those in the history table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "snapshot_loader",
        loaded_elsewhere: DataFrame | None = None,
    ):
        self.warehouse = warehouse
        self.name = name
        self._history = warehouse.history
        self._files = warehouse.working_table(f"{name}_files", ["batch_no"])
        self._notes = CommitLog(warehouse.files, f"{self._files.path}/_loads")
        self._other_tags = set()
        if loaded_elsewhere is not None:
            self._other_tags = {
                tag
                for [tag] in collect_distinct_strings(loaded_elsewhere, "snapshot_tag")
            }
        self._tags_by_part: dict[str, str | None] = {}

    def start(
        self,
        snapshot_rows_df: DataFrame,
        read_entries: Callable[[], DataFrame],
        every: str | None = None,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            file_index_df = batch_df.select(
                "snapshot_hash", "file", lit(batch_id).alias("batch_no")
            )
            self._files.write(file_index_df.distinct())
            if batch_id >= self._notes.latest().get("batches", 0):
                batch_files_df = self._files.read().filter(col("batch_no") == batch_id)
                hashes = [
                    value
                    for [value] in collect_distinct_strings(
                        batch_files_df.dropna(), "snapshot_hash"
                    )
                ]
                self._begin_loads(read_entries(), batch_id, hashes)
            loads = [
                load
                for *load, start_id in self._notes.latest()["loads"]
                if start_id <= batch_id
            ]
            self._append(batch_df.drop("file"), loads, batch_id)

        if commit := self._notes.latest():
            self._begin_loads(read_entries(), commit["batches"], None)
        stream_df = snapshot_rows_df.withColumn("file", input_file_name())
        return start_foreach_batch(
            stream_df, process_batch, self.warehouse.progress_folder(self.name), every
        )

    def read(self) -> DataFrame:
        """Return the history rows appended by this loader."""
        return self._history.read_instalments(self.name)

    def _begin_loads(
        self, entries_df: DataFrame, batch_id: int, batch_hashes: list[str] | None
    ) -> None:
        """Register pending daily snapshots that have rows and backfill them from earlier batches.

        From `batch_id` onward, each batch appends its own rows for these snapshots. `batch_hashes`
        lists the snapshot hashes in that batch, or is None if no batch is in progress.
        """
        last_commit = self._notes.latest() or {
            "batches": 0,
            "arrived": [],
            "loads": [],
            "owed": [],
        }
        previous_hashes = set(last_commit["arrived"])
        seen_hashes = previous_hashes.union(batch_hashes or ())
        started_loads = [load for *load, _ in last_commit["loads"]]
        loaded_tags = self._loaded_tags() - {tag for _, tag, _ in started_loads}
        snapshots = collect_distinct_strings(
            resolve_catalog(entries_df, daily=True), *PROVENANCE_COLUMNS
        )
        new_loads = [
            s
            for s in snapshots
            if s[0] in seen_hashes
            and s[1] not in loaded_tags
            and s not in started_loads
        ]
        commit = {
            "batches": batch_id + (batch_hashes is not None),
            "arrived": sorted(seen_hashes),
            "loads": last_commit["loads"] + [[*load, batch_id] for load in new_loads],
            "owed": last_commit["owed"]
            + [[*load, batch_id] for load in new_loads if load[0] in previous_hashes],
        }
        if commit != last_commit:
            self._notes.add(commit)
        for start_id in {start_id for *_, start_id in commit["owed"]}:
            loads = [
                load
                for *load, load_start_id in commit["owed"]
                if load_start_id == start_id
            ]
            self._append(
                self._rows_before(start_id, [load[0] for load in loads]),
                loads,
                "earlier",
            )
        if commit["owed"]:
            self._notes.add(commit | {"owed": []})

    def _loaded_tags(self) -> set[str]:
        """Return the tags loaded by other writers, reading only parts that are not cached yet."""
        parts = {part for part in self._history.parts() if f"-{self.name}-" not in part}
        if uncached_parts := parts - self._tags_by_part.keys():
            self._tags_by_part |= dict.fromkeys(uncached_parts) | self._history.tags_of(
                uncached_parts
            )
        archived_tags = {tag for _, tag, _ in self._history.archived_loads()}
        return (
            self._other_tags
            | archived_tags
            | {self._tags_by_part[part] for part in parts}
        )

    def _rows_before(self, batch_id: int, hashes: list[str]) -> DataFrame:
        needs_backfill = (col("batch_no") < batch_id) & col("snapshot_hash").isin(
            hashes
        )
        uris = collect_distinct_strings(
            self._files.read().filter(needs_backfill), "file"
        )
        paths = [re.sub(r"[*?\\\[\]{}]", r"\\\g<0>", unquote(uri)) for [uri] in uris]
        df = self.warehouse.spark.read.schema(build_file_schema()).parquet(*paths)
        return reject_incomplete_files(df)

    def _append(self, df: DataFrame, loads: list[list[str]], label: int | str) -> None:
        # Safe to broadcast: there is at most one load per entry the catalog has ever contained.
        loads_df = broadcast(
            create_df_from_strings(df.sparkSession, loads, PROVENANCE_SCHEMA)
        )
        filtered_df = df.filter(col("snapshot_hash").isin([load[0] for load in loads]))
        history_df = filtered_df.join(loads_df, "snapshot_hash").select(
            *get_payload_columns(df), *PROVENANCE_COLUMNS
        )
        self._history.append_instalment(history_df, self.name, label)


class BufferedSnapshotLoader:
    """Loads every tagged snapshot from a stream of rows and a stream of catalog entries.

    Rows that arrive before their catalog entry are buffered in a table. A stream-stream join would
    instead keep every payload in the state store indefinitely, with an entire snapshot per task.
    """

    def __init__(self, warehouse: Warehouse, name: str = "waiting_loader"):
        self.warehouse = warehouse
        self.name = name
        self._entries = warehouse.working_table(f"{name}_entries", ["batch_no"])
        self._received = warehouse.working_table(f"{name}_received", ["batch_no"])
        self._waiting = warehouse.working_table(f"{name}_waiting", ["batch_no"])

    def start(
        self,
        snapshot_rows_df: DataFrame,
        entries_df: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        # Read both streams in one query so that batch IDs order rows and entries consistently.
        combined_df = snapshot_rows_df.unionByName(
            entries_df.select(
                "snapshot_hash", struct("created", "tags").alias("entry")
            ),
            allowMissingColumns=True,
        )
        return start_foreach_batch(
            combined_df, self._load, self.warehouse.progress_folder(self.name), every
        )

    def read(self) -> DataFrame:
        """Return each snapshot with received rows and its `status`: `loaded`, `untagged` or `waiting`."""
        received_by_hash = self._received.read().groupBy("snapshot_hash")
        loaded_by_hash = self.warehouse.history.read_instalments(self.name).groupBy(
            "snapshot_hash"
        )
        return (
            received_by_hash.agg(F.sum("count").alias("rows_received"))
            .join(self._entries.read(), "snapshot_hash", "left")
            .join(loaded_by_hash.count(), "snapshot_hash", "left")
            .selectExpr(
                "snapshot_hash",
                """CASE WHEN batch_no IS NULL THEN 'waiting'
                        WHEN snapshot_tag IS NULL THEN 'untagged'
                        ELSE 'loaded' END AS status""",
                "snapshot_tag",
                "snapshot_ts",
                "rows_received",
                "ifnull(count, 0) AS rows_loaded",
            )
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        with_batch_id_df = batch_df.withColumn("batch_no", lit(batch_id))
        rows_df = with_batch_id_df.filter("entry IS NULL").drop("entry")
        self._received.write(rows_df.groupBy("snapshot_hash", "batch_no").count())
        self._note_entries(with_batch_id_df.filter("entry IS NOT NULL"), batch_id)

        entries_df = self._entries.read()
        catalog_hashes_df = broadcast_if_small(entries_df.select("snapshot_hash"))
        unmatched_df = rows_df.join(catalog_hashes_df, "snapshot_hash", "left_anti")
        self._waiting.write(
            unmatched_df.sortWithinPartitions("batch_no", "snapshot_hash")
        )
        self._waiting.clear(self._batches_released_by(batch_id - 1))

        tagged_df = entries_df.filter("snapshot_tag IS NOT NULL")
        new_entries_df = tagged_df.filter(col("batch_no") == batch_id)
        matched_df = add_provenance(
            rows_df.drop("batch_no"), tagged_df.select(*PROVENANCE_COLUMNS)
        )
        flushed_df = add_provenance(
            self._waiting.read().drop("batch_no"),
            new_entries_df.select(*PROVENANCE_COLUMNS),
        )
        history_df = matched_df.unionByName(flushed_df)
        self.warehouse.history.append_instalment(history_df, self.name, batch_id)

    def _batches_released_by(self, committed_batch_id: int) -> DataFrame:
        """Return the batches whose last buffered rows were flushed by `committed_batch_id`.

        That batch cannot be replayed, so their buffered rows are safe to delete.
        """
        entries_df = self._entries.read().selectExpr(
            "snapshot_hash", "batch_no AS listed_no"
        )
        return (
            self._received.read()
            .filter(col("batch_no") < committed_batch_id)
            .join(entries_df, "snapshot_hash", "left")
            .groupBy("batch_no")
            .agg(
                expr("every(listed_no IS NOT NULL) AS all_listed"),
                expr("max(listed_no) AS last"),
            )
            .filter(col("all_listed") & (col("last") == committed_batch_id))
        )

    def _note_entries(self, incoming_df: DataFrame, batch_id: int) -> None:
        """Store each snapshot's first catalog entry, with a null tag and timestamp if untagged."""
        entries_df = get_min_row_per_key(
            incoming_df.select("snapshot_hash", "entry.*"), ["snapshot_hash"]
        )
        if self._entries.exists():
            existing_df = self._entries.read().filter(col("batch_no") < batch_id)
            entries_df = entries_df.join(existing_df, "snapshot_hash", "left_anti")
        tagged_df = resolve_catalog(entries_df)
        resolved_df = entries_df.select("snapshot_hash").join(
            tagged_df, "snapshot_hash", "left"
        )
        self._entries.write(resolved_df.withColumn("batch_no", lit(batch_id)))


class DailySnapshotRequester:
    """Requests each tag once, from the earliest listing that selects it as the daily snapshot."""

    def __init__(self, warehouse: Warehouse, name: str = "requested_snapshots"):
        self.table = warehouse.table(name)
        self._progress = warehouse.progress_folder(name)

    def start(
        self, responses_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(responses_df, self._merge, self._progress, every)

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, responses_df: DataFrame, batch_id: int) -> None:
        tagged_df = parse_catalog_entries(extract_catalog_entries(responses_df)).filter(
            "snapshot_tag IS NOT NULL"
        )
        # Skip responses with an unparseable timestamp: their snapshots cannot be ordered.
        invalid_ids_df = (
            tagged_df.filter("snapshot_ts IS NULL").select("response_id").distinct()
        )
        daily_df = select_daily_snapshots(
            tagged_df.join(invalid_ids_df, "response_id", "left_anti"), ["response_id"]
        )
        requests_df = daily_df.selectExpr(
            "snapshot_tag",
            "snapshot_hash",
            "snapshot_ts",
            "response_id",
            "fetched_at AS requested_at",
        )
        if self.table.exists():
            requests_df = requests_df.unionByName(self.table.read())
        sort_key = struct("requested_at", "response_id", "snapshot_ts")
        self.table.replace(get_min_row_per_key(requests_df, ["snapshot_tag"], sort_key))
