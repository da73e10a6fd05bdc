"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from postlens.filesystem import Location, WorkDirectory
from postlens.scale.limits import is_small

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, WorkDirectory] = {}
_folders_lock = threading.Lock()
_scope_folder: ContextVar[WorkDirectory | None] = ContextVar(
    "scope_folder", default=None
)
_materialized: WeakSet[DataFrame] = WeakSet()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _application_folder(spark: SparkSession) -> WorkDirectory:
    app_id = spark.sparkContext.applicationId
    with _folders_lock:
        if app_id not in _application_folders:
            shared_dir = Location(spark, _shared_folder(spark))
            _application_folders[app_id] = WorkDirectory(shared_dir, "postlens")
        return _application_folders[app_id]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused path under this application's scratch directory."""
    scratch_dir = _scope_folder.get() or _application_folder(spark)
    return f"{scratch_dir.path}/{name}-{uuid.uuid4().hex}"


def share_application_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small shared file, kept until exit even after `clear_scratch`, and return its URI."""
    work_dir = WorkDirectory(Location(spark, _shared_folder(spark)), "postlens")
    (work_dir / name).write_bytes(content)
    work_dir.remove_at_exit()
    return (work_dir / name).uri


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block.

    Use this for work that persists its results elsewhere, such as a micro-batch or a flow step.
    """
    scope_dir = WorkDirectory(_application_folder(spark), "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directory, invalidating DataFrames that read from it."""
    with _folders_lock:
        scratch_dir = _application_folders.pop(spark.sparkContext.applicationId, None)
    if scratch_dir:
        scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a scratch table and return a DataFrame that reads it back.

    Like `checkpoint()`, this truncates the lineage and survives executor loss. It also allows
    column pruning downstream and gives the optimizer accurate size statistics.
    """
    if df in _materialized:
        return df
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` unless its input is small. Use when small inputs are cheaper to recompute."""
    return df if is_small(df) else materialize(df)
