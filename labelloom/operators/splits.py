"""Deterministic dataset splits with exact sizes."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelloom.functions.seeded import shuffle_key
from labelloom.operators.ordering import (
    get_bucket_count,
    find_digest_quantile,
    digest_bucket,
    add_row_number_by_digest,
)
from labelloom.session import materialise

TRAIN_FRACTION = Fraction(9, 10)


def _subset_label(is_training: Column) -> Column:
    return F.when(is_training, "train").otherwise("val")


def split_images(images: DataFrame) -> DataFrame:
    """Add `subset`: 'train' for the first 90% (rounded down) in default `shuffle_key` order, and 'val' for the rest.

    `images` is materialised once and needs no further shuffle.
    """
    images = materialise(images)
    sort_key = shuffle_key()
    return images.withColumn(
        "subset",
        _subset_label(
            sort_key < find_digest_quantile(images, sort_key, TRAIN_FRACTION)
        ),
    )


def shuffle_and_split(images: DataFrame) -> DataFrame:
    """Apply the same split as `split_images`, and add each image's `ordinal` in default `shuffle_key` order."""
    numbered, count = add_row_number_by_digest(
        materialise(images), shuffle_key(), "ordinal"
    )
    return split_by_ordinal(numbered, count)


def split_by_ordinal(images: DataFrame, count: int) -> DataFrame:
    """Apply the same split as `split_images`, using an existing `ordinal` column and the total image `count`."""
    return images.withColumn(
        "subset", _subset_label(F.col("ordinal") < int(TRAIN_FRACTION * count))
    )


def _allocate_quotas(strata: DataFrame, fraction: Fraction, seed: int) -> DataFrame:
    """Allocate ceil(`fraction` * total rows) proportionally across strata using the largest remainder method."""
    global_window = Window.partitionBy()
    strata = strata.selectExpr(
        "stratum", f"size * {fraction.numerator} as claim"
    ).selectExpr(
        "stratum",
        f"claim div {fraction.denominator} as certain",
        f"claim % {fraction.denominator} as remainder",
    )
    unallocated = F.ceil(F.sum("remainder").over(global_window) / fraction.denominator)
    rank = F.row_number().over(
        global_window.orderBy(
            F.desc("remainder"), shuffle_key(f"quota:{seed}", "stratum")
        )
    )
    return strata.select(
        "stratum", (F.col("certain") + (rank <= unallocated).cast("int")).alias("quota")
    )


def split_by_stratum(images: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Add `subset`: 'test' for a uniformly sampled `test_fraction` of each non-null `stratum`, 'train' for the rest.

    Each stratum is bucketed by sort key and the buckets are ranked independently, spreading large strata across tasks.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError("the test share must lie between 0 and 1")
    sort_key = shuffle_key(f"stratum:{seed}")
    bucketed = materialise(
        images.withColumn(
            "_bucket", digest_bucket(sort_key, get_bucket_count(images.sparkSession))
        )
    )
    bucket_sizes = bucketed.groupBy("stratum", "_bucket").agg(
        F.count("*").alias("size")
    )
    quotas = _allocate_quotas(
        bucket_sizes.groupBy("stratum").agg(F.sum("size").alias("size")),
        Fraction(str(test_fraction)),
        seed,
    )
    remaining_quotas = bucket_sizes.join(quotas, "stratum").selectExpr(
        "stratum",
        "_bucket",
        "quota + size - sum(size) over (partition by stratum order by _bucket) as _vacant",
    )
    rank = F.row_number().over(
        Window.partitionBy("stratum", "_bucket").orderBy(sort_key)
    )
    subset = F.when(rank <= F.col("_vacant"), "test").otherwise("train")
    return bucketed.join(remaining_quotas, ["stratum", "_bucket"]).select(
        *images.columns, subset.alias("subset")
    )
