"""Helpers for multi-step jobs: checkpointing, repartitioning and concurrent Spark actions."""

from __future__ import annotations

import math
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 12
MAX_TASKS_PER_CORE = 64

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="starsift-")
    if not _is_within_folder(sc.getCheckpointDir(), folder):
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/starsift-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, truncating its lineage. The result survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def repartition_by_keys(frame: DataFrame, *keys: str, min_tasks: int = 1) -> DataFrame:
    """Repartition by ``keys`` before an expensive stage. An explicit count stops AQE from coalescing by size."""
    spark = frame.sparkSession
    configured_counts = (
        int(spark.conf.get(setting, None) or 1) for setting in _PARTITION_SETTINGS
    )
    return frame.repartition(
        max(min_tasks, spark.sparkContext.defaultParallelism, *configured_counts), *keys
    )


def group_by_tile(
    rows: DataFrame, n_tiles: int, tiles_per_task: int = 1
) -> GroupedData:
    """Group by ``tile`` number. Tiles are small but compute-heavy, so they are assigned to tasks round-robin."""
    return repartition_by_tile(rows, n_tiles, tiles_per_task).groupBy("task", "tile")


def repartition_by_tile(
    rows: DataFrame, n_tiles: int, tiles_per_task: int = 1
) -> DataFrame:
    """Repartition as ``group_by_tile`` does, without grouping, for callers that stream through their tiles."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = min(
        math.ceil(n_tiles / tiles_per_task / n_cores), MAX_TASKS_PER_CORE
    )
    n_tasks = max(1, min(n_tiles, tasks_per_core * n_cores))
    return rows.withColumn("task", (col("tile") % n_tasks).cast("int")).repartitionById(
        n_tasks, "task"
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``rows`` via Arrow, so the planner knows its size and it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], struct_type.names),
        struct_type,
    )


def _is_within_folder(path: str | None, folder: str) -> bool:
    """Check whether ``path`` is under ``folder``, ignoring the URI scheme.

    Spark reports its checkpoint folder as a fully qualified URI, while the setting may omit the scheme.
    """
    return (
        path is not None
        and f"{posixpath.normpath(urlparse(folder).path or '/').rstrip('/')}/"
        in f"{path}/"
    )
