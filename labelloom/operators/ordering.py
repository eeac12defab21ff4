"""Compute global row numbers and running totals without moving all rows to a single partition.

Each function splits the sort order into ranges, computes per-range totals, and then processes the ranges in parallel.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.session import materialise
from labelloom.sizing import materialize_and_maybe_broadcast, get_shuffle_partitions

BUCKETS_PER_PARTITION = 8
MAX_BUCKETS = 1 << 16

# The quantile search extends its prefix by SEARCH_DIGITS hex digits per pass until at most SEARCH_ROWS rows match.
SEARCH_DIGITS = 3
SEARCH_ROWS = 100_000
DIGEST_DIGITS = 32
DIGEST_UPPER_BOUND = "g"


def get_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count that balances load across the shuffle partitions. It never affects results."""
    return min(MAX_BUCKETS, BUCKETS_PER_PARTITION * get_shuffle_partitions(spark))


def digest_bucket(digest: Column | str, buckets: int) -> Column:
    """Map a hex digest to one of `buckets` equal-width ranges, preserving sort order."""
    return F.shiftright(
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") * buckets, 32
    ).cast("int")


def assign_cumulative_offsets(
    df: DataFrame, digest: Column, length: Column, name: str
) -> tuple[DataFrame, int]:
    """Compute the exclusive running total of the integer `length`, ordered by the unique hex `digest`.

    Returns the rows with their start offset in column `name`, and the total length. `df` is scanned twice.
    """
    buckets = get_bucket_count(df.sparkSession)
    bucketed_df = df.withColumns(
        {
            "_digest": digest,
            "_length": length,
            "_bucket": digest_bucket(digest, buckets),
        }
    )
    bucket_totals = dict(bucketed_df.groupBy("_bucket").sum("_length").collect())
    bucket_offsets = list(
        accumulate(
            (bucket_totals.get(bucket, 0) for bucket in range(buckets)), initial=0
        )
    )
    window = (
        Window.partitionBy("_bucket")
        .orderBy("_digest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        array_literal(bucket_offsets, "bigint")[F.col("_bucket")]
        + F.sum("_length").over(window)
        - F.col("_length")
    )
    return (
        bucketed_df.withColumn(name, offset).drop("_digest", "_length", "_bucket"),
        bucket_offsets[-1],
    )


def add_row_number_by_digest(
    df: DataFrame, digest: Column, name: str
) -> tuple[DataFrame, int]:
    """Add 0-based row numbers ordered by the unique hex `digest`, and also return the row count. Scans `df` twice."""
    return assign_cumulative_offsets(df, digest, F.lit(1), name)


def find_digest_quantile(df: DataFrame, digest: Column, fraction: Fraction) -> str:
    """Return the cutoff with exactly `fraction` of the rows' unique hex digests, rounded down, below it.

    This turns a positional split into a simple filter. Only counts are shuffled, but `df` is scanned several times.
    """
    digests_df, prefix, rank, row_count = (
        df.select(digest.alias("digest")),
        "",
        None,
        math.inf,
    )
    while row_count > SEARCH_ROWS and len(prefix) < DIGEST_DIGITS:
        prefix_counts = sorted(
            digests_df.groupBy(F.substring("digest", 1, len(prefix) + SEARCH_DIGITS))
            .count()
            .collect()
        )
        if rank is None:
            rank = int(fraction * sum(row_count for _, row_count in prefix_counts))
        for prefix, row_count in prefix_counts:
            if rank < row_count:
                digests_df = digests_df.filter(F.col("digest").startswith(prefix))
                break
            rank -= row_count
        else:
            return DIGEST_UPPER_BOUND
    return digests_df.orderBy("digest").offset(rank).first()["digest"]


def add_row_number_by_columns(
    df: DataFrame, order: Sequence[Column | str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add 0-based row numbers per `within` group, sorted by the `order` columns, which must have no ties."""
    sorted_df = df.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    return add_row_number_by_block(
        sorted_df.withColumn("_range", F.spark_partition_id()), "_range", name, within
    )


def add_row_number_by_block(
    df: DataFrame, block: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add 0-based row numbers per `within` group, ordered by `block` and then physical row order, and drop `block`.

    A block is a contiguous run of rows in one partition, such as a sorted range or a file split.
    """
    indexed_df = materialise(df.withColumn("_place", F.monotonically_increasing_id()))
    block_stats_df = indexed_df.groupBy(*within, block).agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )
    block_end = F.sum("size").over(Window.partitionBy(*within).orderBy(block))
    offsets_df = block_stats_df.select(
        *within, block, (block_end - F.col("size") - F.col("first")).alias("_shift")
    )
    joined_df = indexed_df.join(
        materialize_and_maybe_broadcast(offsets_df), [*within, block]
    )
    output_cols = [column for column in df.columns if column != block]
    return joined_df.select(
        *output_cols, (F.col("_place") + F.col("_shift")).alias(name)
    )
