"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chaindesk.sources.folders import Folder, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession) -> Folder:
    """A new folder inside the one that the session names in ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="chaindesk-")
        spark.sparkContext.setCheckpointDir(root)
    return Folder(spark, root) / unique_name("chaindesk")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage and giving Spark accurate size statistics."""
    folder = create_scratch_folder(df.sparkSession)
    df.write.parquet(folder.path, mode="errorifexists")
    _scoped_folders.get([]).append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created within this context.

    Without this cleanup, a stream would leak scratch directories on every micro-batch.
    """
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            file_system, path = folder.resolve()
            file_system.delete(path, True)
