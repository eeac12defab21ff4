"""Spark execution helpers shared by the corpus operators: bounded batching, checkpointing, sampling and broadcasting."""

import ctypes
import pickle
import sys
import threading
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelloom.llm.ragged import counts_to_bounds, run_start_mask
from labelloom.session import materialise
from labelloom.sources.storage import Folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
STORED_BYTES_PER_TASK = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

_settings_lock = threading.Lock()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only doc_id and text, so other input columns cannot collide with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at about one slice, unless the session already sets a limit.

    Spark's default batch holds up to 64 MB of text, both off-heap in the executor and in the Python worker. The
    setting is read at execution time, so it must stay set on the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_slices(
    batches: Iterator[pa.RecordBatch],
    slice_bytes: int,
    sized_by: str = "text",
    max_rows: int = 1 << 30,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows` rows and about `slice_bytes` of the `sized_by` column.

    The row that crosses a size threshold is the last row of its slice.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[sized_by].type)
            else pc.binary_length
        )
        row_offsets = counts_to_bounds(
            length_fn(batch[sized_by]).fill_null(0).to_numpy()
        )[:-1]
        is_slice_start = run_start_mask(
            row_offsets // slice_bytes, np.arange(batch.num_rows) // max_rows
        )
        boundaries = [*np.flatnonzero(is_slice_start), batch.num_rows]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )


def release_freed_memory() -> None:
    """Release unused memory held by the Arrow and C allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_slices(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    slice_bytes: int = 1 << 20,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `transform` to each slice of rows to produce the columns of `schema`.

    A slice ends with the row that takes the `sized_by` column past `slice_bytes`, so a task's working memory depends
    on that limit and the longest text, regardless of partition size.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, slice_bytes, sized_by):
            yield pa.record_batch(list(transform(batch)), schema=arrow_schema)
        # Release memory, because idle Python workers stay alive alongside the executor's heap.
        batch = None
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and let Spark clean up its upstream shuffle files immediately.

    A small result is coalesced to one partition per core, however many partitions it was computed in.
    """
    conf = df.sparkSession.conf
    with _settings_lock:
        previous_value = conf.get(SHUFFLE_CLEANUP)
        conf.set(SHUFFLE_CLEANUP, "true")
        try:
            # A DataFrame captures the setting at creation, so cleanup is enabled for this one only.
            cleanup_df = df.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP, previous_value)
    checkpointed = materialise(cleanup_df)
    path = checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    target_partitions = Folder(df.sparkSession, path).size() // STORED_BYTES_PER_TASK
    return checkpointed.coalesce(
        max(target_partitions, df.sparkSession.sparkContext.defaultParallelism)
    )


def bounded_sample(df: DataFrame, size: int, key: Column) -> DataFrame:
    """Sample up to `size` rows with the smallest hashes of `key`, prefiltering to reduce the rows sorted."""
    sample_hash = F.xxhash64(key, F.lit("sample"))
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.where(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(size)
    )


class _PickleByValue:
    def __init__(self, value):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a bounded-size model and its code once per Python worker, so its caches persist across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
