"""Spark session defaults and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shelfrank.sources.files import Files

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Page and text data fill Spark's default 64 MB batches, and the JVM and Python worker each hold several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ARROW_BATCH_BYTES = 8 * 2**20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_BYTES_PER_TASK = 64 * 2**10
_TARGET_BYTES_PER_CORE = 4 * 2**20
# Writers and readers hold a whole row group in memory, and a row group cannot be split across tasks.
_ROW_GROUP_BYTES = 16 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("shelfrank").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured. Does not affect results.

    Page and text data fill Spark's default 64 MB batches, and the JVM and Python worker each hold several copies.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="shelfrank-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, for jobs without an explicit output folder."""
    return f"{get_shared_folder(spark)}/shelfrank-{uuid.uuid4().hex}"


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the folder for this application's intermediate tables. Safe to delete once the application ends."""
    return f"{get_shared_folder(spark)}/shelfrank-scratch-{spark.sparkContext.applicationId}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet in the scratch folder, so downstream reads benefit from column pruning."""
    folder = f"{get_scratch_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        folder, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def settle_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of `materialize_as_parquet` and the row count observed during the write."""
    observation = Observation()
    return (
        materialize_as_parquet(df.observe(observation, expr("count(*) AS rows"))),
        observation.get["rows"],
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition data from a few small files before expensive per-row work. Other inputs are not shuffled.

    Spark sizes tasks by compressed bytes, and a megabyte of pages takes seconds to parse.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(paths) >= cores:
        return df
    total_bytes = sum(Files(spark, path).size(path) for path in map(unquote, paths))
    num_partitions = min(cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > len(paths) and total_bytes < cores * _TARGET_BYTES_PER_CORE
        else df
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]
