"""Helpers for Spark sessions, the shared work folder, checkpointing, caching and concurrency."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

WORK_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 6

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Image tables compress about 20x, so even small files benefit from multiple tasks.
_SQL_DEFAULTS = {"spark.sql.files.openCostInBytes": str(256 * 1024)}


def build_session(
    name: str = "trendlearn", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster config and ``settings`` override the SQL defaults."""
    builder = SparkSession.builder.appName(name).config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = builder.getOrCreate()
    apply_config_defaults(spark, _SQL_DEFAULTS)
    return spark


@contextmanager
def with_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set."""
    added_keys = apply_config_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def apply_config_defaults(spark: SparkSession, defaults: dict[str, str]) -> set[str]:
    """Apply ``defaults`` for config keys that are not already set, and return those keys."""
    missing_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys


def get_work_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(WORK_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {WORK_FOLDER_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="trendlearn-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output`` if provided, otherwise a unique path in the shared work folder."""
    if not output:
        output = f"{get_work_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        log.info("writing to %s", output)
    return output


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared work folder so it survives executor loss."""
    get_work_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    if frame.is_cached:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def ensure_parallelism(frame: DataFrame, unique_column: str) -> DataFrame:
    """Repartition ``frame`` across all cores if it has fewer than half as many partitions.

    Use before expensive per-row work. Large inputs have enough partitions and are not shuffled.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() * 2 >= parallelism:
        return frame
    return frame.repartition(parallelism, unique_column)


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Model fits are chains of short stages. Overlapping their jobs uses the idle time between stages.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent ``steps`` with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
