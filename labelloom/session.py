"""Spark session setup and utilities for storing intermediate results in a shared directory."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}

_batch_config_lock = threading.Lock()


def build_session(
    local_cores: int | str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set and on the `spark-submit` master otherwise."""
    mode_conf = (
        CLUSTER_SETTINGS
        if local_cores is None
        else {**LOCAL_SETTINGS, "spark.master": f"local[{local_cores}]"}
    )
    builder = SparkSession.builder.appName("labelloom")
    return builder.config(
        map={**COMMON_SETTINGS, **mode_conf, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if there is none.

    The directory must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="labelloom-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit output location."""
    return f"{get_shared_dir(spark)}/labelloom/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def batches_of_at_most(spark: SparkSession, rows: int) -> Iterator[None]:
    """Cap the Arrow batch size at `rows` for streams started in this context, restoring the setting on exit."""
    with _batch_config_lock:
        original_limit = int(spark.conf.get(BATCH_ROWS_SETTING))
        spark.conf.set(
            BATCH_ROWS_SETTING, original_limit if 0 < original_limit < rows else rows
        )
        try:
            yield
        finally:
            spark.conf.set(BATCH_ROWS_SETTING, original_limit)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent job steps concurrently to improve cluster utilisation, and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
