"""Intermediate tables, materialized in the cluster's shared folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from snaptrail.files import FileStore

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="snaptrail-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or active `scratch_scope` ends."""
    return f"{_current_scope.get() or _get_run_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the block on exit. Required for long-running jobs."""
    run_folder = _get_run_folder(spark)
    file_store = FileStore(spark, run_folder)
    scope_folder = file_store.make_folder(run_folder)
    token = _current_scope.set(scope_folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        file_store.remove_if_own(scope_folder)


def stash(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` as Parquet and return a DataFrame that reads it back.

    This truncates the lineage: the result is unaffected by later changes to its inputs, can be
    reused without recomputation, and gives the optimizer an accurate size even after many joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stash")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def discard(*materialized_dfs: DataFrame) -> None:
    """Delete `stash` results that will not be read again, such as those of finished iterations."""
    for df in materialized_dfs:
        path = _materialized_paths.pop(df)
        file_store = FileStore(df.sparkSession, path)
        file_store.note_own(path)
        file_store.remove_if_own(path)


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        _run_folders[run_key] = FileStore(spark, shared_folder).make_folder(
            shared_folder, until_exit=True
        )
    return _run_folders[run_key]
