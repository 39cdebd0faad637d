"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from larder.functions.expressions import alias_expressions
from larder.storage.files import Folder

NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# With zstd, ids and JSON text take just over half the space they need with the default codec.
COMPACT_FILES = {**NO_SUCCESS_FILE, "compression": "zstd"}

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark)}/larder-{purpose}-{uuid4().hex}"


def create_session_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the session ends."""
    folder = Folder(spark, new_scratch_path(spark, purpose))
    folder.create()
    folder.file_system.deleteOnExit(folder.handle())
    return folder


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back, by default in the same session.

    This truncates lineage and gives downstream plans column pruning and accurate size statistics.
    The files are deleted when the enclosing ``scratch_scope`` exits, or else when the session ends.
    """
    spark = spark or rows.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "scratch"))
    rows.write.options(**COMPACT_FILES).parquet(folder.path)
    scratch_folders = _scoped_folders.get()
    if scratch_folders is None:
        folder.file_system.deleteOnExit(folder.handle())
    else:
        scratch_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect small aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_expressions(**aggregates))),
        observation.get,
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that ``materialize`` created inside the block."""
    scratch_folders: list[Folder] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            folder.file_system.delete(folder.handle(), True)
