"""Spark session setup for the CLI, and parallelism helpers."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and scoring are CPU-intensive, so even small shuffles are worth spreading across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, so Spark should split such generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_ACTIONS = 12


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster configuration."""
    return (
        SparkSession.builder.appName("ratelane")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a fixed-size stage: the configured shuffle partitions, or one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has fewer partitions than cores. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int = CONCURRENT_ACTIONS,
) -> list:
    """Run independent actions concurrently so that their small final stages don't leave the cluster idle.

    Results are returned in the order of ``actions``. After a failure, pending actions are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
