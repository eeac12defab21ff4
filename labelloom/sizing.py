"""Size checks for broadcast joins and parallelism helpers for compute-heavy stages."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast thresholds: compressed size on disk, or row count for narrow tables.
MAX_BROADCAST_BYTES = 8 << 20
MAX_BROADCAST_ROWS = 500_000
SPLIT_BYTES = 128 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_tasks(spark: SparkSession, work: int, per_task: int) -> int:
    """Return the task count for at most `per_task` units of `work` each, rounded up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(work / (num_cores * per_task)))


def stored_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for `table` in bytes: its total file size, or a very large value if unknown."""
    return int(table._jdf.queryExecution().analyzed().stats().sizeInBytes())


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a stored table is small enough to broadcast."""
    return stored_bytes(table) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Broadcast `df` if the stored table `bound` is small; otherwise fall back to an adaptive shuffle join.

    `bound` defaults to `df`. Pass another table if it bounds the row count of `df`, such as the class list for class
    counts. Spark would otherwise estimate their size from the source label table and shuffle that table for the join.
    """
    return F.broadcast(df) if is_broadcastable(df if bound is None else bound) else df


def broadcast_by_row_count(df: DataFrame, count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `count`, an upper bound on its row count, is at most `MAX_BROADCAST_ROWS`."""
    return F.broadcast(df) if count <= MAX_BROADCAST_ROWS else df


def materialize_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    """Collect and broadcast a narrow DataFrame of unknown size, or return it unchanged if it has too many rows."""
    arrow_table = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_BROADCAST_ROWS:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def prefilter_for_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """If `other_df` is small, use a broadcast semi join to drop unmatched rows from `df` before a shuffle."""
    return (
        df.join(F.broadcast(other_df), key, "left_semi")
        if is_broadcastable(other_df)
        else df
    )


def repartition_if_few_splits(
    df: DataFrame, key: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition `df` across all cores if the stored table `source` has too few input splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if stored_bytes(df if source is None else source) >= num_cores * SPLIT_BYTES / 4:
        return df
    # Hash the key, or Spark would eliminate this shuffle after an earlier one on the same key, then coalesce that one.
    return df.repartition(num_cores, F.xxhash64(key))
