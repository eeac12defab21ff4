"""Storage backends for training gradients and L-BFGS history vectors, each of which is as large as the head.

For 2,048 features and 7,172 classes they total 2.5 GB, so they are partitioned into class blocks and stored on the
cluster. Every operation on them is a small Spark job in which a task holds one block. A head that fits in a single
block is handled locally without these jobs. Both backends perform the same arithmetic.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.numerics.head import get_class_blocks
from labelloom.numerics.lbfgs import BlockFunction, LbfgsState
from labelloom.operators.reduction import (
    CHUNK_SCHEMA,
    deserialise_chunks,
    sum_over_partitions,
    sum_chunks,
    serialise_chunk,
)
from labelloom.session import materialise
from labelloom.sources.model_store import build_class_block_df

# Aggregates a partition's rows into a matrix with the head's shape and a vector of metrics.
PartitionAggregator = Callable[
    [Iterator[pa.RecordBatch]], tuple[np.ndarray, np.ndarray]
]

METRICS_BLOCK = -1


class LocalBackend:
    """Stores the vectors of a single-block head as flat arrays on the driver."""

    def __init__(self, spark: SparkSession, shape: tuple[int, int]):
        self._spark = spark
        self._size = shape[0] * shape[1]

    def summed(
        self, df: DataFrame, aggregator: PartitionAggregator, num_metrics: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply `aggregator` to each partition and return the sums of its matrices and of its metrics."""
        sums = sum_over_partitions(
            df,
            self._size + num_metrics,
            lambda batches: np.append(*aggregator(batches)),
        )
        return sums[: self._size], sums[self._size :]

    def combine(
        self, vectors: Sequence[np.ndarray], block_fn: BlockFunction
    ) -> np.ndarray:
        """Apply `block_fn` to `vectors` as a single block and flatten the result."""
        return block_fn(0, np.array(vectors)).ravel()

    total = combine

    def gather(self, vector: np.ndarray) -> np.ndarray:
        """Return the vector unchanged, as it is already local."""
        return vector

    def to_table(self, state: LbfgsState) -> DataFrame:
        """Serialise the current point and the history vectors to a DataFrame, ordered by `slot`."""
        table = pa.Table.from_batches(
            [serialise_chunk(0, vector) for vector in (state.point, *state.memory)]
        )
        slots = pa.array(range(table.num_rows), pa.int32())
        return self._spark.createDataFrame(
            table.append_column("slot", slots).combine_chunks()
        ).coalesce(1)

    def from_table(self, state_df: DataFrame) -> LbfgsState:
        """Restore a state serialised by `to_table`."""
        point, *history = (
            values
            for _, values in deserialise_chunks(state_df.toArrow().sort_by("slot"))
        )
        return LbfgsState(point, history)


class DistributedBackend:
    """Stores each vector of a multi-block head as a checkpointed DataFrame with one row per class block."""

    def __init__(self, spark: SparkSession, shape: tuple[int, int]):
        self._spark = spark
        self._shape = shape
        self._columns = get_class_blocks(shape)

    def summed(
        self, df: DataFrame, aggregator: PartitionAggregator, num_metrics: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Apply `aggregator` to each partition and return the sums of its matrices and of its metrics."""
        blocks = list(enumerate(self._columns))

        def aggregate_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> list[tuple[int, np.ndarray]]:
            matrix, metrics = aggregator(batches)
            return [
                (METRICS_BLOCK, metrics),
                *((block, matrix[:, columns]) for block, columns in blocks),
            ]

        sums_df = materialise(sum_chunks(df, aggregate_into_blocks))
        is_metrics = F.col("block") == METRICS_BLOCK
        metric_chunks = deserialise_chunks(sums_df.filter(is_metrics).toArrow())
        return sums_df.filter(~is_metrics), sum(
            (values for _, values in metric_chunks), np.zeros(num_metrics)
        )

    def combine(
        self, vectors: Sequence[DataFrame], block_fn: BlockFunction
    ) -> DataFrame:
        """Build a new vector by applying `block_fn` to each block of `vectors`."""
        return materialise(self._by_block(vectors, block_fn))

    def total(
        self, vectors: Sequence[DataFrame], block_fn: BlockFunction
    ) -> np.ndarray:
        """Apply `block_fn` to each block of `vectors` and sum the small results into a flat array."""
        return sum(
            values
            for _, values in deserialise_chunks(
                self._by_block(vectors, block_fn).toArrow().sort_by("block")
            )
        )

    def gather(self, vector: DataFrame) -> np.ndarray:
        """Collect a vector to the driver as a flattened layer. The head size limit also bounds the result."""
        layer = np.zeros(self._shape)
        for block, values in deserialise_chunks(vector.toArrow()):
            layer[:, self._columns[block]] = values.reshape(len(layer), -1)
        return layer.ravel()

    def to_table(self, state: LbfgsState) -> DataFrame:
        """Serialise the current point and the history vectors to a DataFrame, one row per `slot` and class block."""

        def serialise_block(
            block: int, columns: slice, layer: np.ndarray
        ) -> pa.RecordBatch:
            return serialise_chunk(block, layer[:, columns])

        point = build_class_block_df(
            self._spark, state.point.reshape(self._shape), serialise_block, CHUNK_SCHEMA
        )
        return _union_with_slots([point, *state.memory])

    def from_table(self, state_df: DataFrame) -> LbfgsState:
        """Restore a state serialised by `to_table`. Only the point is collected; the history stays lazy."""
        slots = range(state_df.agg(F.max("slot")).first()[0] + 1)
        point, *history = (
            state_df.filter(F.col("slot") == slot).drop("slot") for slot in slots
        )
        return LbfgsState(self.gather(point), history)

    @staticmethod
    def _by_block(vectors: Sequence[DataFrame], block_fn: BlockFunction) -> DataFrame:
        def apply_to_block(table: pa.Table) -> pa.Table:
            blocks, parts = zip(*deserialise_chunks(table))
            sorted_parts = np.array([parts[i] for i in np.argsort(table["slot"])])
            return pa.table(
                serialise_chunk(blocks[0], block_fn(blocks[0], sorted_parts))
            )

        return (
            _union_with_slots(vectors)
            .groupBy("block")
            .applyInArrow(apply_to_block, CHUNK_SCHEMA)
        )


def _union_with_slots(vectors: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (vector.withColumn("slot", F.lit(slot)) for slot, vector in enumerate(vectors)),
    )


def select_backend(
    spark: SparkSession, shape: tuple[int, int]
) -> LocalBackend | DistributedBackend:
    """Return the local backend if a layer of this shape fits in one block, otherwise the distributed backend."""
    return (
        LocalBackend(spark, shape)
        if len(get_class_blocks(shape)) == 1
        else DistributedBackend(spark, shape)
    )
