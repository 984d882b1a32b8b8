"""Session-level helpers: shared scratch folders and file-system checks.

Jobs that cut lineage or stage a write before publishing it need a folder every
executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting (a
laptop or a test) gets a fresh temporary folder, registered as its checkpoint
folder so that ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import gc
import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that Python tasks can import it."""
    with _lock:
        app = spark.sparkContext.applicationId
        if app not in _shipped:
            package = os.path.dirname(os.path.abspath(__file__))
            target = os.path.join(tempfile.mkdtemp(prefix="eventide-library-"), "eventide")
            archive = shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package))
            spark.sparkContext.addPyFile(archive)
            _shipped.add(app)


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder, creating a local one only in local mode."""
    with _lock:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured.rstrip("/")
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="eventide-checkpoint-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared folder, unique to this application and call."""
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/eventide/{app}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Cuts the lineage so that a lost executor costs one read, not a recomputation,
    and gives Spark the true size, by which it chooses how to join.  Spark deletes
    the shuffle files of finished jobs when the JVM collects their references, so a
    collection is asked for; otherwise a long job keeps the files of all its steps.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Give a setting of the session another value for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cached(df: DataFrame) -> DataFrame:
    """Keep a result in memory, or on disk where that is full, in as few partitions as its size allows.

    By default Spark keeps every shuffle partition of such a result, also the empty ones,
    and each later use of it starts a task for every one of them.
    """
    with setting(df.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True):
        return df.persist(StorageLevel.MEMORY_AND_DISK)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def path_signature(spark: SparkSession, path: str) -> tuple[int, int]:
    """(modification time, length) of a file or folder, to notice when an input changed."""
    fs, hpath = _fs(spark, path)
    status = fs.getFileStatus(hpath)
    return int(status.getModificationTime()), int(status.getLen())


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())
