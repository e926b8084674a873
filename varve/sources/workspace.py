"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from varve.errors import LoadError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise LoadError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_temp_dir()


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="varve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/varve-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession))


class Scratch:
    """Temporary storage for intermediate results, scoped to a ``with`` block.

    Results are written to ``folder``, a unique directory under ``parent`` (the shared directory by
    default) that is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self._spark = spark
        self.folder = (
            f"{parent}/{uuid.uuid4().hex}" if parent else new_scratch_path(spark)
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self.folder
        )
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in this directory. The result is valid until the block exits."""
        return _write_and_read(df, f"{self.folder}/{uuid.uuid4().hex}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in the block as soon as it finishes.

    They would otherwise fill the executors' disks until the next garbage collection.
    """
    # With concurrent threads, only the one that enabled the setting disables it again.
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
    if was_disabled:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")


@contextmanager
def splitting_files(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Cap the input split size at ``max_bytes`` per task for jobs run in the block."""
    # With concurrent threads, only one that lowered the setting restores it.
    original_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if original_max_bytes > max_bytes:
        spark.conf.set(MAX_PARTITION_BYTES_KEY, max_bytes)
    try:
        yield
    finally:
        if original_max_bytes > max_bytes:
            spark.conf.set(MAX_PARTITION_BYTES_KEY, original_max_bytes)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
