"""Operators for submission tables with `image_id`, `row_no` and a `labels` string."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal, take
from labelloom.functions.scores import fbeta_of_sets
from labelloom.functions.text import join_codes, split_codes
from labelloom.operators.classes import count_label_codes, get_most_frequent_classes
from labelloom.operators.ordering import add_row_number_by_columns


def label_string(classes: Sequence[str], indexes: Column) -> Column:
    """Build a label string from the classes at `indexes`, preserving their order."""
    return join_codes(take(array_literal(classes, "string"), indexes))


def build_submission(
    sample_submission: DataFrame, predictions: DataFrame, labels: Column
) -> DataFrame:
    """Left join the predicted `labels` onto the sample submission. Images without a prediction get an empty string."""
    labels_df = predictions.select("image_id", labels.alias("labels"))
    return (
        sample_submission.drop("labels")
        .join(labels_df, "image_id", "left")
        .fillna({"labels": ""})
    )


def _concat_partner_labels() -> Column:
    return join_codes(
        F.concat(split_codes("labels"), split_codes("partner_labels"))
    ).alias("labels")


def merge_by_image(first: DataFrame, second: DataFrame) -> DataFrame:
    """Append the label codes from `second` to each row of `first`, joining on `image_id`."""
    right_df = second.selectExpr("image_id", "labels as partner_labels")
    return first.join(right_df, "image_id", "left").select(
        "image_id", "row_no", _concat_partner_labels()
    )


def merge_by_position(submissions: DataFrame, first: str, second: str) -> DataFrame:
    """Append the label codes from file `second` to each row of file `first`, joining on row position (`ordinal`).

    `same_image` is true if a matching row exists and has the same `image_id`.
    """
    filtered_df = submissions.filter(F.col("file_name").isin(first, second))
    numbered_df = add_row_number_by_columns(
        filtered_df, ["row_no", "image_id"], "ordinal", within=["file_name"]
    )
    right_df = numbered_df.filter(F.col("file_name") == second).selectExpr(
        "ordinal", "image_id as partner_id", "labels as partner_labels"
    )
    joined_df = numbered_df.filter(F.col("file_name") == first).join(
        right_df, "ordinal", "left"
    )
    same_image = F.expr("image_id <=> partner_id as same_image")
    return joined_df.select("ordinal", "image_id", _concat_partner_labels(), same_image)


def score_submissions(submissions: DataFrame, tuning_labels: DataFrame) -> DataFrame:
    """Compute each file's mean F2 over all tuning images. Images missing from a file score 0."""
    num_cases = F.lit(tuning_labels.count()).cast("bigint")
    ground_truth_df = tuning_labels.select(
        "image_id", split_codes("labels").alias("actual")
    )
    score = fbeta_of_sets(F.col("actual"), split_codes("labels"))
    return (
        submissions.join(ground_truth_df, "image_id", "left")
        .groupBy("file_name")
        .agg(
            num_cases.alias("cases"),
            (num_cases - F.count("actual")).alias("cases_missing"),
            F.try_divide(F.sum(score), num_cases).alias("f2"),
        )
    )


def get_most_frequent_codes(label_strings: DataFrame, limit: int) -> list[str]:
    """Return the top `limit` label codes in descending order of frequency."""
    top_df = get_most_frequent_classes(count_label_codes(label_strings), limit).select(
        "place", "label_code"
    )
    return [code for _, code in sorted(top_df.collect())]


def build_constant_submission(
    sample_submission: DataFrame, tuning_labels: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Predict `codes` for every image in the sample submission, using its tuning labels instead where available.

    `known` flags images with non-empty tuning labels, and `tuned` flags all images present in `tuning_labels`.
    """
    ground_truth_df = tuning_labels.selectExpr(
        "image_id", "nullif(labels, '') as truth", "true as in_tuning"
    )
    return sample_submission.join(ground_truth_df, "image_id", "left").select(
        "image_id",
        "row_no",
        F.coalesce("truth", F.lit(" ".join(codes))).alias("labels"),
        F.isnotnull("truth").alias("known"),
        F.isnotnull("in_tuning").alias("tuned"),
    )


def score_constant_predictions(
    tuning_labels: DataFrame, codes: Sequence[str], max_top_n: int
) -> DataFrame:
    """Compute the mean F2 of predicting the first `top_n` `codes` for all images, for each `top_n` to `max_top_n`."""
    codes_by_top_n = {top_n: codes[:top_n] for top_n in range(1, max_top_n + 1)}
    reports = [
        F.struct(
            F.lit(top_n).alias("top_n"),
            F.lit(" ".join(predicted)).alias("labels"),
            F.avg(
                fbeta_of_sets(F.col("actual"), array_literal(predicted, "string"))
            ).alias("f2"),
        )
        for top_n, predicted in codes_by_top_n.items()
    ]
    ground_truth_df = tuning_labels.select(split_codes("labels").alias("actual"))
    return ground_truth_df.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )
