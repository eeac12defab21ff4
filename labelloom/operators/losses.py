"""Compute training losses per model from rows with `logits`, `count_output` and ground-truth labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.functions.losses import (
    COUNT_LOSS_SHARE,
    cross_entropy,
    sigmoid_focal_term,
    softmax_focal_term,
    weighted_bce_term,
)
from labelloom.functions.weights import inverse_frequency_weight
from labelloom.operators.outputs import prepare_model_lookup


def with_class_weights(
    df: DataFrame, heads_df: DataFrame, class_counts_df: DataFrame
) -> DataFrame:
    """Add inverse-frequency `class_weights` in model class order, using the class counts for the model's `cls_type`."""
    classes_df = heads_df.selectExpr(
        "model_name", "cls_type", "posexplode(classes) as (class_idx, label_code)"
    )
    indexed_weight = F.struct(
        "class_idx", inverse_frequency_weight("counts").alias("weight")
    )
    weights_df = (
        classes_df.join(class_counts_df, ["cls_type", "label_code"], "left")
        .groupBy("model_name")
        .agg(
            F.sort_array(F.collect_list(indexed_weight))["weight"].alias(
                "class_weights"
            )
        )
    )
    return df.join(prepare_model_lookup(weights_df, heads_df), "model_name")


def count_error(labels_col: str) -> Column:
    """Return the squared error between `count_output` and the length of the `labels_col` array."""
    return F.expr(f"pow(double(count_output) - size({labels_col}), 2) as count_error")


def _with_total_loss(losses_df: DataFrame, class_loss_col: str) -> DataFrame:
    return losses_df.withColumn(
        "loss", F.col(class_loss_col) + COUNT_LOSS_SHARE * F.col("count_mse")
    )


def _explode_logits(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode to one row per `logit`. Whole-stage codegen aggregates these rows without materializing them."""
    return df.select("model_name", "logits", *columns).selectExpr(
        "*", "posexplode(logits) as (class_idx, logit)"
    )


def multi_label_loss(df: DataFrame, positive_weight: float) -> DataFrame:
    """Compute positive-weighted binary cross-entropy, with and without `class_weights`, and the label-count MSE."""
    term = weighted_bce_term(
        F.col("logit"), F.expr("array_contains(true_idx, class_idx)"), positive_weight
    )
    terms_df = _explode_logits(
        df, "true_idx", "class_weights", count_error("true_idx")
    ).withColumn("term", term)
    losses_df = terms_df.groupBy("model_name").agg(
        F.expr("count_if(class_idx = 0) as cases"),
        F.expr("avg(term) as bce"),
        F.expr("avg(term * class_weights[class_idx]) as class_weighted_bce"),
        F.expr("avg(count_error) as count_mse"),
    )
    return _with_total_loss(losses_df, "bce")


def single_label_loss(df: DataFrame) -> DataFrame:
    """Compute mean cross-entropy against `target`, with and without `class_weights`, and the label-count MSE."""
    terms_df = df.select(
        "model_name",
        cross_entropy(F.col("logits"), F.col("target")).alias("term"),
        F.expr("class_weights[target] as weight"),
        count_error("label_idx"),
    )
    losses_df = terms_df.groupBy("model_name").agg(
        F.expr("count(*) as cases"),
        F.expr("avg(term) as cross_entropy"),
        F.expr("sum(weight * term) / sum(weight) as class_weighted"),
        F.expr("avg(count_error) as count_mse"),
    )
    return _with_total_loss(losses_df, "cross_entropy")


def softmax_focal_loss(
    df: DataFrame,
    gammas: Sequence[float],
    class_factors: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute the focal loss at each `gamma`, scaled by the `class_factors` entry for the target's code (default 1)."""
    factor = F.lit(1.0)
    if class_factors:
        codes = array_literal(class_factors, "string")
        values = array_literal(class_factors.values(), "double")
        factor = F.coalesce(
            F.try_element_at(
                F.map_from_arrays(codes, values), F.expr("classes[target]")
            ),
            factor,
        )
    cross_entropy_df = df.select(
        "model_name",
        cross_entropy(F.col("logits"), F.col("target")).alias("entropy"),
        factor.alias("factor"),
    )
    term = F.col("factor") * softmax_focal_term(F.col("entropy"), F.col("gamma"))
    return (
        cross_entropy_df.withColumn("gamma", F.explode(F.lit(list(gammas))))
        .groupBy("model_name", "gamma")
        .agg(
            F.count("*").alias("cases"),
            F.avg(term).alias("loss_mean"),
            F.sum(term).alias("loss_sum"),
        )
    )


def sigmoid_focal_loss(df: DataFrame, alpha: float, gamma: float) -> DataFrame:
    """Compute the focal loss against the one-hot `target`, averaged over images and classes."""
    term = sigmoid_focal_term(
        F.col("logit"), F.expr("class_idx = target"), alpha, gamma
    )
    by_model = _explode_logits(df, "target").groupBy("model_name")
    return by_model.agg(
        F.expr("count_if(class_idx = 0) as cases"), F.avg(term).alias("loss")
    )
