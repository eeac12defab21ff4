"""Exact and approximate profiles of label tables, each computed in a single scan."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelloom.operators.labels import aggregate_by_image, is_usable_image
from labelloom.sizing import broadcast_if_small

FUNNEL_STAGES = ("all", "trainable", "positive", "usable_image")

# 2^15 HyperLogLog registers estimate a distinct count with a standard error of 0.6%.
SKETCH_BITS = 15
# A frequent-items sketch overcounts by at most FREQUENT_ITEMS_ERROR * total rows / tracked items.
FREQUENT_ITEMS_ERROR = 3.5


def _aggregate_by_image_and_label(labels: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `aggregates` over two grouping sets: `image_id` (flagged by `of_image`) and `label_name`."""
    grouped = labels.groupingSets(
        [["image_id"], ["label_name"]], "image_id", "label_name"
    )
    return grouped.agg((F.grouping("label_name") == 1).alias("of_image"), *aggregates)


def distinct_profile(labels: DataFrame) -> DataFrame:
    """Return one row with the counts of `label_rows`, distinct `images` and distinct `classes`."""
    return _aggregate_by_image_and_label(labels, F.count("*").alias("size")).selectExpr(
        "coalesce(sum(size) filter (where of_image), 0) as label_rows",
        "count(image_id) as images",
        "count(label_name) as classes",
    )


def compute_cleaning_funnel(
    human_labels: DataFrame, trainable_classes: DataFrame
) -> DataFrame:
    """Count the rows, images and classes remaining after each cleaning stage.

    Each row is tagged with the last stage it passes. An image or class is counted while any of its rows remain.
    """
    joined = human_labels.join(
        broadcast_if_small(trainable_classes), F.expr("label_name = label_code"), "left"
    )
    last_stage = (
        F.when(F.isnull("label_code"), 1)
        .when(F.expr("confidence is distinct from 1"), 2)
        .when(~is_usable_image(human_labels.sparkSession), 3)
        .otherwise(4)
    )
    stages = list(enumerate(FUNNEL_STAGES, 1))
    stage_counts = _aggregate_by_image_and_label(
        joined.withColumn("reached", last_stage),
        *(F.expr(f"count_if(reached >= {i}) as left_{i}") for i, _ in stages),
    )
    stage_summaries = [
        F.expr(f"""struct(
                {i} as stage_no,
                '{stage}' as stage,
                coalesce(sum(left_{i}) filter (where of_image), 0) as label_rows,
                count(image_id) filter (where left_{i} > 0) as images,
                count(label_name) filter (where left_{i} > 0) as classes)""")
        for i, stage in stages
    ]
    return stage_counts.agg(F.array(*stage_summaries).alias("reports")).select(
        F.inline("reports")
    )


def compute_cutoff_retention(labels: DataFrame) -> DataFrame:
    """Count the images and classes retained when each observed labels-per-image count is used as the maximum.

    A class is retained once the cutoff reaches the lowest label count among its images. The running totals cover one
    row per distinct label count, and n labels produce fewer than sqrt(2n) distinct counts.
    """
    images = aggregate_by_image(labels, F.collect_set("label_code").alias("codes"))
    exploded = images.select(
        "obj_num", F.posexplode("codes").alias("place", "label_code")
    )
    by_class = exploded.groupBy("label_code", "obj_num").agg(
        F.expr("count_if(place = 0) as images")
    )
    is_class_minimum = F.col("obj_num") == F.min("obj_num").over(
        Window.partitionBy("label_code")
    )
    by_label_count = (
        by_class.withColumn("enters", is_class_minimum)
        .groupBy("obj_num")
        .agg(F.sum("images").alias("size"), F.count_if("enters").alias("new_classes"))
    )
    return by_label_count.selectExpr(
        "obj_num as max_labels",
        "size as images",
        "sum(size) over (order by obj_num) as images_kept",
        "sum(size) over (order by obj_num) / sum(size) over () as share_kept",
        "sum(new_classes) over (order by obj_num) as classes_kept",
    )


def cardinality_sketches(labels: DataFrame) -> DataFrame:
    """Return one row with exact `label_rows` and mergeable HyperLogLog sketches of `images`, `classes` and `pairs`."""

    def build_sketch(*columns: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        all_non_null = F.expr(
            " and ".join(f"{column} is not null" for column in columns)
        )
        return F.hll_sketch_agg(F.when(all_non_null, F.xxhash64(*columns)), SKETCH_BITS)

    return labels.agg(
        F.count("*").alias("label_rows"),
        build_sketch("image_id").alias("images"),
        build_sketch("label_name").alias("classes"),
        build_sketch("image_id", "label_name").alias("pairs"),
    )


def estimate_cardinalities(sketches: DataFrame, total_name: str) -> DataFrame:
    """Estimate distinct counts from `cardinality_sketches` per `label_source`, plus a total row named `total_name`."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("images", "classes", "pairs")
    ]
    totals = sketches.rollup("label_source").agg(
        F.sum("label_rows").alias("label_rows"), *estimates
    )
    return totals.fillna({"label_source": total_name})


def estimate_frequent_classes(
    labels: DataFrame, min_share: float, tolerance: float
) -> DataFrame:
    """Return every label with at least `min_share` of the rows, and none below `min_share` - `tolerance`.

    The error in `estimated_rows` is less than `tolerance` * `total_rows`. Memory usage depends only on `tolerance`.
    """
    if not 0 < tolerance <= min_share:
        raise ValueError("the tolerance must be above 0 and at most the share")
    cutoff = min_share - tolerance / 2
    max_items_tracked = int(2 * FREQUENT_ITEMS_ERROR / tolerance) + 1
    summary = labels.filter("label_name is not null").selectExpr(
        "count(*) as total_rows",
        f"approx_top_k(label_name, {max_items_tracked}, {max_items_tracked}) as top",
    )
    candidates = summary.select(
        "total_rows", F.inline("top").alias("label_name", "estimated_rows")
    )
    frequent_classes = candidates.filter(
        F.col("estimated_rows") >= cutoff * F.col("total_rows")
    )
    return frequent_classes.select("label_name", "total_rows", "estimated_rows")
