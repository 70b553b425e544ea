"""Shared scratch storage for a run's tables and for checkpoints that survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tailback.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_path:
        return configured_path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    folder = Folder(spark, new_scratch_path(spark, prefix))
    folder.create_temporary()
    return folder.path


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the folder for a job's tables: ``output`` if provided, otherwise a new scratch path."""
    return str(output).rstrip("/") if output else new_scratch_path(spark, "output")


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder to truncate its lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as temporary Parquet. Much cheaper than ``checkpoint_dataframe`` for many narrow rows."""
    path = f"{create_temp_folder(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions within a ``with`` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tailback-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
