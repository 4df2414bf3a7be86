"""Workspace for intermediate data in the shared folder configured by `spark.checkpoint.dir`."""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pricetide.errors import ConfigurationError
from pricetide.session import default_settings
from pricetide.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    The setting is optional only in local mode, where all executors run on one machine.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise ConfigurationError(f"set {CHECKPOINT_SETTING} to a shared folder")
            folder = tempfile.mkdtemp(prefix="pricetide-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for the output of one run."""
    return f"{get_shared_folder(spark)}/pricetide/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store data materialized inside the block in a temporary folder that is deleted on exit."""
    parent_path = f"{get_shared_folder(spark)}/pricetide"
    folder = FileSystem(spark, parent_path).new_folder(parent_path)
    token = _scratch_folder.set(folder.location)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        folder.discard()


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and persist it to the shared folder so it survives executor loss."""
    if _scratch_folder.get():
        return materialize_as_table(frame, "rows")
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(
    frame: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize `frame` as Parquet, which provides size statistics and supports pruned reads.

    The upstream shuffle files are no longer needed after the write, so Spark is configured to
    delete them immediately instead of waiting for garbage collection.
    """
    spark = frame.sparkSession
    scratch_path = _scratch_folder.get()
    folder = (
        f"{scratch_path}/{purpose}-{uuid4().hex}"
        if scratch_path
        else new_work_folder(spark, purpose)
    )
    with default_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        frame.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
