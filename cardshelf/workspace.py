"""Helpers for persisting intermediate results to storage that survives executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 4

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")
Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="cardshelf-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    shared_dir = shared_dir.rstrip("/")
    if checkpoint_dir is None or not urlparse(checkpoint_dir).path.startswith(
        urlparse(shared_dir).path
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, root: str | None, name: str) -> str:
    """Return a job's output directory: a subdirectory of ``root`` if given, otherwise a new scratch path."""
    return f"{root.rstrip('/')}/{name}" if root else scratch_folder(spark, name)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Iterative algorithms use this instead of :func:`materialize`: a checkpoint inherits its plan's size
    estimate, which grows without bound when each iteration joins the previous result.
    """
    path = scratch_folder(df.sparkSession, "table")
    with shuffles_released(df.sparkSession):
        df.write.partitionBy(*partition_by).options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a write's shuffle files as soon as the write finishes.

    Otherwise they accumulate on executor disks until JVM garbage collection runs. The setting is
    session-wide, so this is a no-op for concurrent jobs running outside the main thread.
    """
    if threading.current_thread() is not threading.main_thread():
        yield
        return
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. one per day), using Arrow so no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so one job's stragglers overlap with the next job."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
