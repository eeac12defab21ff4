"""Sum large NumPy arrays, one per partition, by shuffling them in bounded-size chunks and adding element-wise."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A chunk's `values` are encoded as little-endian doubles.
CHUNK_SCHEMA = "block int, values binary"
VALUES_PER_CHUNK = 1 << 16


def serialise_chunk(block_id: int, values: np.ndarray) -> pa.RecordBatch:
    """Flatten and serialise `values` into a single `CHUNK_SCHEMA` row."""
    payload = values.astype("<f8", copy=False).tobytes()
    return pa.record_batch(
        {
            "block": pa.array([block_id], pa.int32()),
            "values": pa.array([payload], pa.binary()),
        }
    )


def deserialise_chunks(
    chunks: pa.RecordBatch | pa.Table,
) -> list[tuple[int, np.ndarray]]:
    """Deserialise `CHUNK_SCHEMA` rows into (block ID, read-only array) pairs."""
    return [
        (block_id.as_py(), np.frombuffer(payload.as_buffer(), "<f8"))
        for block_id, payload in zip(chunks["block"], chunks["values"])
    ]


def sum_chunks(
    df: DataFrame,
    aggregate_fn: Callable[
        [Iterator[pa.RecordBatch]], Iterable[tuple[int, np.ndarray]]
    ],
) -> DataFrame:
    """Apply `aggregate_fn` to each partition of `df` and sum the resulting `values` per `block`.

    Each block's chunks are streamed into one accumulator in partition order, so memory usage stays at one chunk
    regardless of the partition count, and retries produce bit-identical results.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            serialise_chunk(*chunk)
            for chunk in aggregate_fn(batch for batch in batches if batch.num_rows)
        )

    def sum_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunks in groupby(
            (chunk for batch in batches for chunk in deserialise_chunks(batch)),
            itemgetter(0),
        ):
            yield serialise_chunk(block_id, sum(values for _, values in chunks))

    partials = df.mapInArrow(aggregate_partition, CHUNK_SCHEMA).withColumn(
        "task", F.spark_partition_id()
    )
    return (
        partials.repartition("block")
        .sortWithinPartitions("block", "task")
        .mapInArrow(sum_by_block, CHUNK_SCHEMA)
    )


def sum_over_partitions(
    df: DataFrame,
    vector_size: int,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
) -> np.ndarray:
    """Apply `aggregate_fn` to each partition of `df` and sum the resulting vectors of length `vector_size`.

    Only the final sum is collected to the driver, regardless of the partition count.
    """

    def aggregate_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        chunks = np.split(
            aggregate_fn(batches),
            range(VALUES_PER_CHUNK, vector_size, VALUES_PER_CHUNK),
        )
        return (
            (block_id, values) for block_id, values in enumerate(chunks) if values.any()
        )

    total = np.zeros(vector_size)
    for block_id, values in deserialise_chunks(
        sum_chunks(df, aggregate_into_chunks).toArrow()
    ):
        total[block_id * VALUES_PER_CHUNK :][: len(values)] = values
    return total
