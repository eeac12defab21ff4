"""Validate and deduplicate raw model outputs, and average scores over TTA passes and models."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import all_finite, array_literal, mean_of_vectors, take
from labelloom.functions.scores import apply_activation, top_k_indexes
from labelloom.numerics.views import FIRST_RANDOM_PASS
from labelloom.sizing import (
    broadcast_by_row_count,
    materialize_and_maybe_broadcast,
    is_broadcastable,
    prefilter_for_join,
)

# Maximum number of passes per image to collect into a single row for averaging.
MAX_GATHERED_PASSES = 64
# Limit the ensemble size, since the number of subsets doubles with each model.
MAX_COMPARED_MODELS = 10


def prepare_model_lookup(lookup: DataFrame, heads: DataFrame) -> DataFrame:
    """Broadcast a lookup table (one row per model, a few values per class) if it is small enough."""
    if is_broadcastable(heads):
        return F.broadcast(lookup)
    # Estimate the size from the class count: weights can make the stored heads large even with short class lists.
    return broadcast_by_row_count(lookup, heads.select(F.explode("classes")).count())


def with_model_metadata(
    df: DataFrame, heads: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `activation`, `classes` and `thresholds` of each row's model."""
    metadata = heads.select("model_name", "activation", "classes", "thresholds")
    return df.join(prepare_model_lookup(metadata, heads), "model_name", how)


def with_rejection_reason(outputs: DataFrame, heads: DataFrame) -> DataFrame:
    """Add a rejection `reason`, which is null for valid rows (one finite logit per model class)."""
    reason = (
        F.when(F.isnull("classes"), "unknown_model")
        .when(F.expr("size(logits) is distinct from size(classes)"), "wrong_length")
        .when(~all_finite(F.col("logits")), "not_finite")
    )
    return with_model_metadata(outputs, heads, "left").select(
        *outputs.columns, reason.alias("reason")
    )


def build_output_quality_report(
    validated: DataFrame, expected_images: DataFrame
) -> DataFrame:
    """Summarise `with_rejection_reason` output per model and pass: row counts, rejections and image coverage."""
    image_counts = validated.groupBy(
        "image_id", "model_name", "tta_pass", "reason"
    ).agg(F.count("*").alias("copies"))
    flagged = image_counts.join(
        expected_images.select("image_id", F.lit(True).alias("listed")),
        "image_id",
        "left",
    )
    return flagged.groupBy("model_name", "tta_pass").agg(
        F.expr("sum(copies) as delivered"),
        F.expr("count(*) as images"),
        F.expr("count_if(reason = 'wrong_length') as wrong_length"),
        F.expr("count_if(reason = 'not_finite') as not_finite"),
        F.expr("count_if(reason is null) as usable"),
        F.expr("count_if(listed is null) as unknown_images"),
        (expected_images.count() - F.expr("count_if(listed and reason is null)")).alias(
            "missing_images"
        ),
    )


def collect_valid_passes(
    outputs: DataFrame, heads: DataFrame, images: DataFrame | None = None
) -> DataFrame:
    """Collect the distinct valid outputs per model and image into `usable`, sorted by pass, and add model metadata.

    If `images` is given, keep only those images and add their columns. Supports streaming DataFrames.

    This is the only shuffle of logits. Duplicates are removed map-side, so repeated deliveries still yield one vector
    per image, model and pass. The result stays partitioned by image for downstream joins and ensembling.
    """
    outputs = outputs.filter(all_finite(F.col("logits")))
    if images is not None:
        outputs = prefilter_for_join(outputs, images, "image_id")
    output_struct = F.struct("model_name", "tta_pass", "logits", "count_output")
    by_image = outputs.groupBy("image_id").agg(
        F.sort_array(F.collect_set(output_struct)).alias("outputs")
    )
    if images is not None:
        by_image = by_image.join(images, "image_id")
    by_model = by_image.withColumn(
        "model_name", F.expr("explode(array_distinct(outputs.model_name))")
    )
    valid = F.expr(
        "filter(outputs, o -> o.model_name = model_name and size(o.logits) = size(classes))"
    )
    return (
        with_model_metadata(by_model, heads)
        .withColumn("usable", valid)
        .filter("size(usable) > 0")
        .drop("outputs")
    )


def get_valid_outputs(outputs: DataFrame, heads: DataFrame) -> DataFrame:
    """Return valid outputs, deduplicated by model, image and pass, with model metadata."""
    deduplicated = outputs.filter(all_finite(F.col("logits"))).dropDuplicates(
        ["model_name", "image_id", "tta_pass"]
    )
    return with_model_metadata(deduplicated, heads).filter(
        "size(logits) = size(classes)"
    )


def get_unaugmented_outputs(
    outputs: DataFrame, heads: DataFrame, images: DataFrame
) -> DataFrame:
    """Return the valid pass 0 `logits` and `count_output` per model and image, joined to `images` and model metadata."""
    passes = collect_valid_passes(outputs.filter("tta_pass = 0"), heads, images)
    output = F.get("usable", 0)
    return passes.withColumns(
        {"logits": output["logits"], "count_output": output["count_output"]}
    ).drop("usable")


def with_scores(outputs: DataFrame) -> DataFrame:
    """Add `scores` by applying the model's `activation` to `logits`."""
    return outputs.withColumn(
        "scores", apply_activation(F.col("logits"), F.col("activation"))
    )


def _scores_by_pass() -> Column:
    return F.transform(
        "usable", lambda output: apply_activation(output["logits"], F.col("activation"))
    )


def mean_over_passes(passes: DataFrame) -> DataFrame:
    """Reduce `collect_valid_passes` output to a `passes` count and mean `scores`, averaged after activation."""
    return passes.withColumns(
        {"passes": F.size("usable"), "scores": mean_of_vectors(_scores_by_pass())}
    ).drop("usable")


def mean_over_views(pass_scores: DataFrame) -> DataFrame:
    """Return each image's `passes` count, mean `scores`, and `plain_scores` (the mean excluding random passes)."""
    sorted_scores = F.expr(
        "sort_array(collect_list(struct(tta_pass, scores))).scores as views"
    )
    by_image = pass_scores.groupBy("image_id").agg(sorted_scores)
    return by_image.select(
        "image_id",
        F.size("views").alias("passes"),
        mean_of_vectors(F.slice("views", 1, FIRST_RANDOM_PASS)).alias("plain_scores"),
        mean_of_vectors(F.col("views")).alias("scores"),
    )


def _can_collect_passes(outputs: DataFrame) -> bool:
    return outputs.filter(F.col("tta_pass") >= MAX_GATHERED_PASSES).isEmpty()


def _mean_by_class(pass_scores: DataFrame, *group_keys: str) -> DataFrame:
    """Return the `passes` count and mean `scores` per group, using partial aggregation before the shuffle."""
    return (
        pass_scores.selectExpr(
            *group_keys, "posexplode_outer(scores) as (class_idx, score)"
        )
        .groupBy(*group_keys, "class_idx")
        .agg(F.expr("int(count(*)) as passes"), F.expr("avg(score) as score"))
        .groupBy(*group_keys, "passes")
        .agg(
            F.expr("sort_array(collect_list(struct(class_idx, score))).score as scores")
        )
    )


def mean_scores(outputs: DataFrame, heads: DataFrame) -> DataFrame:
    """Return the number of valid `passes` and their mean `scores` per model and image.

    With too many passes to collect into one row, aggregate per class, trading extra shuffles for bounded memory.
    """
    if _can_collect_passes(outputs):
        return mean_over_passes(collect_valid_passes(outputs, heads)).select(
            "model_name", "image_id", "passes", "scores"
        )
    return _mean_by_class(
        with_scores(get_valid_outputs(outputs, heads)), "model_name", "image_id"
    )


def cumulative_mean_over_passes(
    outputs: DataFrame, heads: DataFrame, images: DataFrame
) -> DataFrame:
    """Return cumulative mean `scores` up to each of a model's passes (`last_pass`), for `images` with a valid pass 0.

    Includes model metadata and the columns of `images`. Like `mean_scores`, supports any number of passes.
    """
    model_passes = materialize_and_maybe_broadcast(
        outputs.selectExpr("model_name", "tta_pass as last_pass").distinct()
    )
    if _can_collect_passes(outputs):
        passes = collect_valid_passes(outputs, heads, images).filter(
            "array_contains(usable.tta_pass, 0)"
        )
        scored_passes = passes.withColumn("by_pass", _scores_by_pass()).join(
            model_passes, "model_name"
        )
        prefix_scores = F.expr(
            "slice(by_pass, 1, size(filter(usable.tta_pass, pass -> pass <= last_pass)))"
        )
        return scored_passes.withColumn("scores", mean_of_vectors(prefix_scores))
    valid = get_valid_outputs(prefilter_for_join(outputs, images, "image_id"), heads)
    keys = ["model_name", "image_id"]
    included_passes = (
        with_scores(valid)
        .join(model_passes, "model_name")
        .filter("tta_pass <= last_pass")
    )
    means = _mean_by_class(included_passes, *keys, "last_pass").join(
        valid.filter("tta_pass = 0"), keys, "left_semi"
    )
    return with_model_metadata(means.join(images, "image_id"), heads)


def require_same_classes(classes_by_model: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the class list shared by all ensemble models. Raise ValueError if the lists differ or none is given."""
    distinct = {tuple(classes) for classes in classes_by_model.values()}
    if len(distinct) != 1:
        raise ValueError(
            f"the class lists of {', '.join(classes_by_model)} differ"
            if distinct
            else "no model given"
        )
    return list(distinct.pop())


def _collect_scores_by_model(scores: DataFrame) -> DataFrame:
    """Collect each image's score vectors into `by_model`, sorted by model name."""
    score_vectors = F.expr(
        "sort_array(collect_list(struct(model_name, scores))).scores"
    )
    return scores.groupBy("image_id").agg(score_vectors.alias("by_model"))


def mean_over_models(scores: DataFrame) -> DataFrame:
    """Return the number of `models` that scored each image and the unweighted mean of their `scores`."""
    return _collect_scores_by_model(scores).select(
        "image_id",
        F.size("by_model").alias("models"),
        mean_of_vectors(F.col("by_model")).alias("scores"),
    )


def filter_scored_by_all_models(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the images scored by every model in `models`, with the score vectors in `by_model`."""
    by_image = _collect_scores_by_model(
        scores.filter(F.col("model_name").isin(*models))
    )
    return by_image.filter(F.size("by_model") == len(set(models)))


def mean_over_model_subsets(images: DataFrame, models: Sequence[str]) -> DataFrame:
    """Expand `filter_scored_by_all_models` rows with `members` and mean `scores` per non-empty subset of `models`."""
    model_names = sorted(set(models))
    if len(model_names) > MAX_COMPARED_MODELS:
        raise ValueError(
            f"the ensembles of at most {MAX_COMPARED_MODELS} models can be compared"
        )
    subsets = [
        {
            "members": "+".join(model_names[index] for index in indexes),
            "places": indexes,
        }
        for subset_size in range(1, len(model_names) + 1)
        for indexes in combinations(range(len(model_names)), subset_size)
    ]
    expanded = images.select(
        "*",
        F.inline(array_literal(subsets, "struct<members: string, places: array<int>>")),
    )
    return expanded.withColumn(
        "scores", mean_of_vectors(take(F.col("by_model"), F.col("places")))
    )


def get_top_classes(scored_outputs: DataFrame, count: int) -> DataFrame:
    """Explode each `with_scores` row into its top `count` classes by logit, with the 1-based rank in `place`."""
    ranked = scored_outputs.withColumn("best", top_k_indexes(F.col("logits"), count))
    top_classes = ranked.select(
        "model_name",
        "image_id",
        F.col("best").alias("class_idx"),
        take(F.col("classes"), F.col("best")).alias("label_code"),
        take(F.col("scores"), F.col("best")).alias("score"),
    )
    exploded = top_classes.selectExpr(
        "model_name", "image_id", "posexplode(arrays_zip(class_idx, label_code, score))"
    )
    return exploded.selectExpr("model_name", "image_id", "pos + 1 as place", "col.*")
