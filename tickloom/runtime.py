"""Spark session setup, the shared working directory, and partitioning and concurrency settings."""

from __future__ import annotations

import atexit
import gc
import shutil
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

BLOCK_SLOTS = "spark.tickloom.blockSlots"
CHUNK_ROWS = "spark.tickloom.chunkRows"
BROADCAST_ROWS = "spark.tickloom.broadcastRows"
CONCURRENT_JOBS = "spark.tickloom.concurrentJobs"
PARTITION_ROWS = "spark.tickloom.partitionRows"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Window stages do far more work per byte than a scan, so small partitions are worth keeping.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which wide feature sets would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams have no watermark, so their state is unbounded and needs a disk-backed store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_LARGE_STEP_SECONDS = 10
_RECLAIM_SECONDS = 5

_folder_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("tickloom").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def block_slots(spark: SparkSession) -> int:
    """Return the size, in minutes or bar numbers, of the series block that a task processes as a unit."""
    return int(spark.conf.get(BLOCK_SLOTS, "1024"))


def chunk_rows(spark: SparkSession) -> int:
    """Return the number of bars of one series per window partition.

    Including padding, the default chunk stays within the 4096 rows that Spark buffers as objects.
    """
    return int(spark.conf.get(CHUNK_ROWS, "3400"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, "200000"))


def partition_rows(spark: SparkSession) -> int:
    """Return the target number of narrow rows per partition for steps that size their own shuffles."""
    return int(spark.conf.get(PARTITION_ROWS, "250000"))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out. It gets a temporary folder that is
    removed when the process ends.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                not current_dir
                or urlparse(configured_dir).path.strip("./") not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            temp_dir = tempfile.mkdtemp(prefix="tickloom-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this job run under the shared directory."""
    return (
        str(out_dir)
        if out_dir
        else f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    )


def reclaim_disk(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files and checkpoints that no DataFrame references any more.

    Spark detects them only during driver garbage collection, which an idle driver may delay for 30 minutes.
    """
    gc.collect()
    # Python releases JVM references in order, up to a second late. The sentinel is released after all the others.
    java = spark._jvm.java.lang
    deadline = time.monotonic() + _RECLAIM_SECONDS
    sentinel = java.ref.WeakReference(java.Object())
    while not sentinel.refersTo(None) and time.monotonic() < deadline:
        time.sleep(0.5)
        java.System.gc()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it can be reused even after executor loss.

    Upstream shuffle files are cleaned up after a long-running step.
    """
    get_shared_dir(df.sparkSession)
    start_time = time.monotonic()
    # An executed DataFrame retains its shuffle files, so checkpoint a copy instead of the caller's instance.
    checkpointed_df = df.select("*").checkpoint()
    if time.monotonic() - start_time > _LARGE_STEP_SECONDS:
        reclaim_disk(df.sparkSession)
    return checkpointed_df


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item in a thread pool and return the results in input order."""
    max_workers = int(spark.conf.get(CONCURRENT_JOBS, "8"))
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
