"""Aggregate annotations and label strings into one row per image."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.arrays import constant_lookup
from labelloom.functions.seeded import random_bits
from labelloom.functions.targets import VALIDATION_LABEL_POSITIONS
from labelloom.functions.text import split_codes
from labelloom.session import materialise
from labelloom.sizing import broadcast_by_row_count, get_shuffle_partitions

# Images whose files are known to be missing. The setting, a comma-separated list, overrides these defaults.
BLOCKED_IMAGES_SETTING = "spark.labelloom.blockedImages"
BLOCKED_IMAGE_IDS = ("b10c4e7d90a35f21", "b10c82f6c15d7e08", "b10cd93a6b2041fc")

RARITY_COLUMNS = ("total_counts", "avg_counts", "rare_counts")


def is_usable_image(spark: SparkSession) -> Column:
    """Return a predicate that is true when `image_id` is not null, empty or blocked."""
    blocked_ids = spark.conf.get(
        BLOCKED_IMAGES_SETTING, ",".join(BLOCKED_IMAGE_IDS)
    ).split(",")
    return ~F.coalesce("image_id", F.lit("")).isin("", *blocked_ids)


def get_positive_annotations(
    human_labels_df: DataFrame, classes_df: DataFrame
) -> DataFrame:
    """Return `image_id` and `row_no` of positive annotations on usable images, inner joined with `classes_df`."""
    positive_df = human_labels_df.filter(
        F.expr("confidence = 1") & is_usable_image(human_labels_df.sparkSession)
    )
    return positive_df.selectExpr(
        "image_id", "row_no", "label_name as label_code"
    ).join(classes_df, "label_code")


def collect_in_row_order(column: str) -> Column:
    """Return an aggregate that collects the non-null values of `column` in `row_no` order, keeping duplicates."""
    return F.expr(
        f"sort_array(collect_list(if({column} is null, null, struct(row_no, {column})))).{column}"
    )


def collect_distinct_classes() -> Column:
    """Return an aggregate of sorted, distinct `class_idx` values. Its size is bounded by the number of classes."""
    return F.sort_array(F.collect_set("class_idx"))


def rarity_features() -> list[Column]:
    """Return aggregates for the sum, floored mean and minimum of the class `counts` of an image's labels."""
    return [
        F.expr("sum(counts) as total_counts"),
        F.expr("sum(counts) div nullif(count(counts), 0) as avg_counts"),
        F.expr("min(counts) as rare_counts"),
    ]


def aggregate_by_image(annotations_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the label count (`obj_num`) and `aggregates` per image. Also supports streaming DataFrames."""
    return annotations_df.groupBy("image_id").agg(
        F.expr("int(count(label_code)) as obj_num"), *aggregates
    )


def collect_labels_by_image(
    annotations_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Apply `aggregate_by_image`, also collecting each image's full list of `labels`."""
    return aggregate_by_image(
        annotations_df, collect_in_row_order("label_code").alias("labels"), *aggregates
    )


def limit_annotations_per_image(annotations_df: DataFrame, limit: int) -> DataFrame:
    """Keep each image's first `limit` annotations, with a 1-based `place`. Spark also limits before the shuffle."""
    ranked_df = annotations_df.withColumn(
        "place", F.expr("row_number() over (partition by image_id order by row_no)")
    )
    return ranked_df.filter(F.col("place") <= limit)


def aggregate_with_label_limit(
    annotations_df: DataFrame, max_labels: int, *aggregates: Column
) -> DataFrame:
    """Apply `aggregate_by_image` for jobs that use only `eligible` images, those with at most `max_labels` labels.

    Ineligible images keep a row because they count toward the split, but their aggregates are not valid. Only
    `max_labels + 1` labels are aggregated per image, so one with millions of labels costs no more than any other.
    """
    images_df = aggregate_by_image(
        limit_annotations_per_image(annotations_df, max_labels + 1), *aggregates
    )
    return images_df.withColumn("eligible", F.col("obj_num") <= max_labels)


def select_target_labels(annotations_df: DataFrame, seed: int) -> DataFrame:
    """Return each image's `label_count`, its label at each validation position and a uniformly sampled `random_pick`.

    Sampling takes the annotation with the lowest random key, which avoids collecting an image's full label list.
    """
    random_key = F.struct(
        random_bits(f"pick:{seed}", 63, "image_id", "row_no"), "row_no"
    )
    images_df = annotations_df.groupBy("image_id").agg(
        F.expr("int(count(*)) as label_count"),
        F.min_by("label_code", random_key).alias("random_pick"),
    )
    first_labels_df = collect_labels_by_image(
        limit_annotations_per_image(annotations_df, max(VALIDATION_LABEL_POSITIONS) + 1)
    )
    pick_exprs = [
        f"labels[{position} % label_count] as pick_{position}"
        for position in VALIDATION_LABEL_POSITIONS
    ]
    return images_df.join(first_labels_df, "image_id").selectExpr(
        "image_id", "label_count", *pick_exprs, "random_pick"
    )


def look_up_codes(
    labels_df: DataFrame, classes_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Join each code in the `labels` string to `classes_df` and compute `aggregates` per image.

    `reason` is null for valid images, otherwise 'no_labels' or 'unknown_class'. `unknown_codes` lists unmatched codes.
    """
    codes_df = labels_df.select(
        "image_id",
        "labels",
        F.posexplode_outer(split_codes("labels")).alias("place", "code"),
    ).selectExpr("image_id", "code", "if(place > 0, null, labels) as labels")
    images_df = (
        codes_df.join(classes_df, F.expr("code = label_code"), "left")
        .groupBy("image_id")
        .agg(
            F.expr("max(labels) as labels"),
            F.expr("int(count(code)) as obj_num"),
            F.expr("int(count(label_code)) as known_codes"),
            F.expr(
                "sort_array(collect_set(if(label_code is null, code, null))) as unknown_codes"
            ),
            *aggregates,
        )
    )
    reason_sql = "case when obj_num = 0 then 'no_labels' when known_codes < obj_num then 'unknown_class' end"
    return images_df.withColumn("reason", F.expr(reason_sql))


def get_rejected_images(images_df: DataFrame) -> DataFrame:
    """Return the images from `look_up_codes` that fail a strict class lookup."""
    return images_df.filter("reason is not null").select(
        "image_id", "reason", "unknown_codes", "known_codes"
    )


def upsert_profiles(
    profiles_df: DataFrame,
    new_annotations_df: DataFrame,
    class_counts: Mapping[str, int],
    num_buckets: int | None = None,
) -> DataFrame:
    """Merge new annotations into the `verdicts` of existing profiles and recompute all counts from `class_counts`.

    `status` is 'inserted', 'relabelled', 'recounted' (only its class counts changed) or 'unchanged'. Only images with
    new annotations are re-aggregated, using one task per output bucket. Counts for the remaining images are
    recomputed without repartitioning.
    """
    updates_df = materialise(
        new_annotations_df.groupBy("image_id").agg(
            F.expr("collect_list(struct(row_no, label_code)) as verdicts")
        )
    )
    updated_ids_df = broadcast_by_row_count(
        updates_df.select("image_id"), updates_df.count()
    )
    existing_df = profiles_df.selectExpr(
        "image_id", "verdicts", "total_counts as old_total"
    )
    merged_df = (
        existing_df.join(updated_ids_df, "image_id", "left_semi")
        .unionByName(updates_df, allowMissingColumns=True)
        .repartition(
            num_buckets or get_shuffle_partitions(profiles_df.sparkSession), "image_id"
        )
        .groupBy("image_id")
        .agg(
            F.expr("sort_array(flatten(collect_list(verdicts))) as verdicts"),
            F.expr("max(old_total) as old_total"),
        )
        .withColumn("status", F.expr("if(old_total is null, 'inserted', 'relabelled')"))
    )
    images_df = merged_df.unionByName(
        existing_df.join(updated_ids_df, "image_id", "left_anti"),
        allowMissingColumns=True,
    )
    counts_df = images_df.withColumn(
        "counts", F.transform("verdicts.label_code", constant_lookup(class_counts))
    )
    return counts_df.withColumn(
        "total_counts", F.expr("aggregate(counts, 0L, (total, n) -> total + n)")
    ).selectExpr(
        "image_id",
        "size(verdicts) as obj_num",
        "verdicts",
        "total_counts",
        "total_counts div size(verdicts) as avg_counts",
        "array_min(counts) as rare_counts",
        "coalesce(status, if(old_total = total_counts, 'unchanged', 'recounted')) as status",
    )
