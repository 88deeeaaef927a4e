"""Spark session setup, shared storage and parallelism helpers used by the operators."""

from __future__ import annotations

import gc
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkFiles, TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SEED = 42
BROADCAST_ROWS = 1_000_000
CONCURRENT_JOBS = 10

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_setup_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Start a session with this library's defaults and make the package importable on executors."""
    builder = SparkSession.builder.appName("wardcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per Spark application."""
    package_dir = Path(__file__).parent
    archive_path = (
        Path(SparkFiles.getRootDirectory())
        / "outgoing"
        / f"{package_dir.name}-tasks.zip"
    )
    with _setup_lock:
        # A package imported from an archive was already distributed with --py-files.
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for source_path in package_dir.rglob("*.py"):
                zip_file.write(source_path, source_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))


@cache
def settle_worker() -> None:
    """Exclude the loaded libraries from garbage collection, once per Python worker.

    A reused worker runs GC after every task, and scanning them takes longer than a short task.
    """
    if TaskContext.get() is not None:
        gc.collect()
        gc.freeze()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder shared by all executors"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="wardcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, given: str | None = None) -> str:
    """Return ``given`` if set, otherwise a unique output path separate from intermediate results.

    Generated paths are under ``spark.wardcast.outputDir``, which defaults to the warehouse
    directory on a cluster and the temporary directory in local mode.
    """
    is_local = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    default_dir = (
        tempfile.gettempdir() if is_local else spark.conf.get("spark.sql.warehouse.dir")
    )
    root_dir = spark.conf.get("spark.wardcast.outputDir", default_dir).rstrip("/")
    return given or f"{root_dir}/wardcast-output-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet so that the optimizer has accurate size statistics.

    A regular checkpoint inherits its plan's size estimate, which grows without bound in
    iterative joins.
    """
    path = f"{shared_folder(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join for a small lookup table, and a sort-merge join otherwise.

    Size is measured with ``count()``, so the table should be materialised and narrow.
    """
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows.hint("merge")


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one per task slot."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), task_slots(spark))


def compute_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffling skewed, compute-heavy groups.

    Adaptive execution would coalesce these partitions by byte size, a poor proxy for compute cost.
    """
    return max(shuffle_partitions(spark), 3 * task_slots(spark))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per task slot before a compute-heavy map.

    Streaming inputs and inputs that already have enough partitions are not shuffled.
    """
    n_slots = task_slots(rows.sparkSession)
    if rows.isStreaming or rows.rdd.getNumPartitions() >= n_slots:
        return rows
    return rows.repartition(n_slots)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few Python tuples so that the optimizer knows its exact size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument jobs with ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)
