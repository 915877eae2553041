"""Streaming queries. Each replays a full table in two batches, restarting the job in between."""

from pyspark.sql import DataFrame, SparkSession

from snaptrail.queries.inputs import DataFolder, create_scratch_warehouse
from snaptrail.schema import HISTORY_SCHEMA, PROVENANCE_COLUMNS
from snaptrail.sources.listings import CATALOG_SCHEMA, RESPONSE_SCHEMA, catalog_entries
from snaptrail.streaming.arrivals import watch, read_snapshot_stream
from snaptrail.streaming.live_tables import (
    StreamingChanges,
    StreamingDomainCounts,
    StreamingLifecycle,
)
from snaptrail.streaming.loading import (
    DailySnapshotRequester,
    SnapshotLoader,
    BufferedSnapshotLoader,
)
from snaptrail.streaming.replay import ReplaySource, hash_split, run_replay


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming snapshot files to the history exactly once and return the appended rows."""
    data = DataFolder(spark, data_dir)
    loader = SnapshotLoader(
        create_scratch_warehouse(spark), loaded_elsewhere=data.history
    )
    source = ReplaySource(data.snapshot_rows, hash_split("id"))
    run_replay(
        [source],
        lambda: loader.start(
            read_snapshot_stream(spark, source.folder), lambda: data.entries
        ),
    )
    return loader.read()


def stream_sync_late_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load from two streams, buffering rows until their catalog entry arrives; list the snapshots."""
    data = DataFolder(spark, data_dir)
    loader = BufferedSnapshotLoader(create_scratch_warehouse(spark))
    snapshot_source = ReplaySource(data.snapshot_rows, hash_split("id"))
    catalog_source = ReplaySource(data.catalog, hash_split("snapshot_hash"))
    run_replay(
        [snapshot_source, catalog_source],
        lambda: loader.start(
            read_snapshot_stream(spark, snapshot_source.folder),
            catalog_entries(watch(spark, catalog_source.folder, CATALOG_SCHEMA)),
        ),
    )
    return loader.read()


def stream_catalog_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream catalog responses and request each tag once, when first selected as a daily snapshot."""
    requester = DailySnapshotRequester(create_scratch_warehouse(spark))
    source = ReplaySource(
        DataFolder(spark, data_dir).responses, hash_split("response_id")
    )
    run_replay(
        [source], lambda: requester.start(watch(spark, source.folder, RESPONSE_SCHEMA))
    )
    return requester.read()


def stream_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each dataset's first/last-seen times, title and existence flag as rows arrive."""
    job = StreamingLifecycle(create_scratch_warehouse(spark))
    _replay_history(DataFolder(spark, data_dir), job, "domain", "name")
    return job.read().select(
        "id", "domain", "name", "first_seen", "last_seen", "exists_in_latest"
    )


def stream_daily_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily change log, correcting it for late-arriving snapshots."""
    job = StreamingChanges(create_scratch_warehouse(spark), grains=())
    _replay_history(DataFolder(spark, data_dir), job)
    return job.read()


def stream_period_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly and monthly net changes, retracting those that cancel out."""
    job = StreamingChanges(create_scratch_warehouse(spark))
    _replay_history(DataFolder(spark, data_dir), job)
    return job.read_periods()


def stream_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, null ids and distinct datasets per day and portal as snapshots arrive."""
    job = StreamingDomainCounts(create_scratch_warehouse(spark))
    _replay_history(DataFolder(spark, data_dir), job, "domain")
    return job.read()


def _replay_history(
    data: DataFolder,
    job: StreamingLifecycle | StreamingChanges | StreamingDomainCounts,
    *extra_columns: str
) -> None:
    """Replay the columns that `job` reads. Some snapshots arrive late; the rest span both batches."""
    history = data.history.select("id", *extra_columns, *PROVENANCE_COLUMNS)
    source = ReplaySource(
        history, hash_split("snapshot_ts") | hash_split("id", "snapshot_ts")
    )
    run_replay(
        [source], lambda: job.start(watch(data.spark, source.folder, HISTORY_SCHEMA))
    )
