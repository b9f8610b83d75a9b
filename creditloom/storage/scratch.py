"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from creditloom.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the root folder for scratch data, which is the checkpoint directory if one is set.

    Otherwise, local mode uses the system temporary folder, and a cluster uses its SQL warehouse
    folder provided that it is on a shared file system.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if urlparse(warehouse_dir).scheme in ("", "file"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return warehouse_dir


def scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder, deleted when its :func:`scratch_scope` or the application exits."""
    return _scoped_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside the block.

    Long-running applications wrap each unit of work in a scope and store its results before exit.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics for later joins.
    """
    return _materialize_in_folder(rows, scratch_folder(rows.sparkSession))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate scratch tables."""
    folder = scratch_folder(spark)
    with scratch_scope():
        return _materialize_in_folder(build_df(), folder)


def iterate_until_converged(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], flag_col: str
) -> DataFrame:
    """Apply ``step`` repeatedly until no row has the boolean column ``flag_col`` set to true.

    Each iteration is materialized, then deleted as soon as the next one is written.
    """
    previous_folder = None
    while True:
        folder = _scoped_folder(rows.sparkSession)
        with scratch_scope():
            rows = _materialize_in_folder(step(rows), folder.path)
        if previous_folder:
            previous_folder.remove()
        if rows.filter(flag_col).isEmpty():
            return rows
        previous_folder = folder


def _scoped_folder(spark: SparkSession) -> files.TemporaryFolder:
    folder = files.TemporaryFolder(spark, shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def _materialize_in_folder(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
