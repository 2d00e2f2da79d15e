"""Intermediate tables in the cluster's shared scratch directory, so that results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelkin.session import SKEW_SETTINGS, is_local, settings_applied
from reelkin.sources import filesystem

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

# Shuffle files are not reused once a table is written, but would otherwise fill disks until garbage collection.
CLEANUP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_WRITE_SETTINGS = {**SKEW_SETTINGS, **CLEANUP_SETTINGS}

_paths_in_scope: ContextVar[list[str] | None] = ContextVar(
    "paths_in_scope", default=None
)
_written_tables: WeakSet[DataFrame] = WeakSet()


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also takes the session's checkpoints.

    A local session without the setting gets a temporary folder that lasts as long as the process.
    A cluster has to name one, since its executors share no local disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or checkpoint_dir
    if not scratch_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SCRATCH_DIR_SETTING} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="reelkin-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        scratch_dir = f"file://{temp_dir}"
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory and register it with the active scope, if any."""
    path = f"{get_scratch_dir(spark)}/reelkin/{prefix}-{uuid.uuid4().hex}"
    if (scoped_paths := _paths_in_scope.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Use this when results are written elsewhere: DataFrames built in the block must not be used after it.
    """
    scoped_paths: list[str] = []
    token = _paths_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _paths_in_scope.reset(token)
        for path in scoped_paths:
            filesystem.delete_path(spark, path)


def write_files(
    frame: DataFrame, path: str, *partition_by: str, **options: str
) -> None:
    """Write ``frame`` to a new Parquet directory and clean up its shuffle files."""
    with settings_applied(frame.sparkSession, _WRITE_SETTINGS):
        frame.write.options(**options).partitionBy(*partition_by).parquet(path)


def write_table(
    frame: DataFrame, path: str, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Write ``frame`` to a new Parquet directory and read it back, using ``schema`` if given."""
    write_files(frame, path, **options)
    written_df = frame.sparkSession.read.schema(schema or frame.schema).parquet(path)
    _written_tables.add(written_df)
    return written_df


def materialize(frame: DataFrame, *columns: str) -> DataFrame:
    """Write ``frame``, or only the given ``columns``, to a scratch table to truncate its lineage.

    Unlike a checkpoint, a written table gives the planner accurate size statistics, so downstream
    joins broadcast it only if it is under Spark's broadcast threshold and shuffle it otherwise.
    A DataFrame that was read directly back from such a table is not rewritten.
    """
    selected_df = frame.select(*columns) if columns else frame
    if frame in _written_tables:
        return selected_df
    return write_table(
        selected_df, new_scratch_path(frame.sparkSession, "table"), compression="zstd"
    )


def self_cleaning(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate tables.

    The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(frame: DataFrame, *args, **options) -> DataFrame:
        path = new_scratch_path(frame.sparkSession, "table")
        with scratch_scope(frame.sparkSession):
            return write_table(operator(frame, *args, **options), path)

    return wrapper


class IterationState:
    """The scratch table of an iterative algorithm. Each version is deleted once the next is written."""

    def __init__(self) -> None:
        self._path: str | None = None

    def advance(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as the next version. It may depend on the version it replaces."""
        path = new_scratch_path(frame.sparkSession, "table")
        written_df = write_table(frame, path, compression="zstd")
        if self._path:
            filesystem.delete_path(frame.sparkSession, self._path)
        self._path = path
        return written_df
