"""Spark session setup and shared temporary storage for intermediate results."""

import os
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fridaycast.sources.storage import Storage

MAX_CONCURRENT_CALLS = 10
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_session(
    app_name: str = "fridaycast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on these settings or the session time zone."""
    default_settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Halves the latency of short Python tasks. The directory holds only sockets, and its path must be short.
        "spark.python.unix.domain.socket.enabled": str(os.name == "posix"),
        "spark.python.unix.domain.socket.dir": "/tmp",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=default_settings | (settings or {}))
        .getOrCreate()
    )


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="fridaycast-")
        )
    return spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary directory path in shared storage."""
    return Storage(spark).qualify(
        f"{get_checkpoint_root(spark)}/{prefix}-{uuid4().hex}"
    )


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back.

    Unlike a checkpoint, this resets Spark's size estimate, which would grow without bound across iterative joins.
    """
    path = new_temp_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages with small inputs, which Spark would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def map_concurrently(
    spark: SparkSession, function: Callable, arguments: Iterable
) -> list:
    """Call ``function`` on each argument in a thread pool so that independent Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]
