"""Jobs that evaluate models and submissions against the tuning labels and tune decision thresholds."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.functions.scores import sigmoid
from labelloom.operators import evaluation, outputs, submissions
from labelloom.operators.class_thresholds import tune_class_thresholds
from labelloom.operators.classes import count_annotations, describe
from labelloom.operators.evaluation import STANDARD_THRESHOLDS, to_evaluation_cases
from labelloom.plans.project import DEFAULT_ENSEMBLE, Project
from labelloom.sizing import broadcast_if_small
from labelloom.sources.model_store import load_class_lists
from labelloom.sources.tables import ddl_to_arrow_schema

MODEL_KEYS = ("model_name",)


def _load_sigmoid_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return Project(spark, data_dir, activation="sigmoid").tuning_cases()


def fbeta_at_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = STANDARD_THRESHOLDS
) -> DataFrame:
    """Compute image-averaged F0.5, F1 and F2 for each model's sigmoid scores at the given thresholds."""
    outcomes = evaluation.compute_outcomes_at_thresholds(
        _load_sigmoid_cases(spark, data_dir), MODEL_KEYS, thresholds
    )
    fbeta_aggs = [
        evaluation.mean_fbeta(beta).alias(name)
        for name, beta in (("f_half", 0.5), ("f1", 1), ("f2", 2))
    ]
    return outcomes.groupBy("model_name", "threshold").agg(
        F.count("*").alias("cases"), *fbeta_aggs
    )


def confusion_at_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = STANDARD_THRESHOLDS
) -> DataFrame:
    """Count true and false positives for each model's sigmoid scores at the given thresholds."""
    outcomes = evaluation.compute_outcomes_at_thresholds(
        _load_sigmoid_cases(spark, data_dir), MODEL_KEYS, thresholds
    )
    return outcomes.groupBy("model_name", "threshold").agg(
        *evaluation.confusion_totals()
    )


def confusion_with_class_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's true and false positives using manually set per-class thresholds."""
    margins = F.zip_with(
        "logits", "thresholds", lambda logit, threshold: sigmoid(logit) - threshold
    )
    cases = to_evaluation_cases(
        Project(spark, data_dir).tuning_outputs().withColumn("scores", margins)
    )
    return (
        evaluation.compute_outcomes_at_thresholds(cases, MODEL_KEYS, [0.0])
        .groupBy("model_name")
        .agg(*evaluation.confusion_totals())
    )


def f2_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's image-averaged F2 at thresholds from 1 to 99 percent."""
    return evaluation.compute_f2_by_threshold(
        Project(spark, data_dir).tuning_cases(), MODEL_KEYS
    ).drop("cases")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best global threshold and the resulting F2."""
    return evaluation.find_best_thresholds(
        Project(spark, data_dir).tuning_cases(), MODEL_KEYS
    )


def per_class_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "slice_lo",
    activation: str = "sigmoid"
) -> DataFrame:
    """Tune per-class thresholds, one class at a time, to improve the image-averaged F2."""
    project = Project(spark, data_dir, activation=activation)
    classes = load_class_lists(project["model_heads"], [model])[model]
    tuning_result = tune_class_thresholds(project.tuning_cases([model]), len(classes))
    schema = ddl_to_arrow_schema(
        "class_idx int, label_code string, threshold double, f2_after double"
    )
    arrow_table = (
        pa.table([range(len(classes)), classes, *tuning_result[:2]], schema)
        if tuning_result
        else schema.empty_table()
    )
    return spark.createDataFrame(arrow_table)


def topk_accuracy(
    spark: SparkSession, data_dir: str, *, ks: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Compute each model's top-k accuracy, using an image's first true class as the target."""
    return evaluation.compute_topk_hits(
        evaluation.with_first_target(Project(spark, data_dir).tuning_outputs()),
        MODEL_KEYS,
        ks,
    )


def class_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each class's TP, FP and FN counts at the tuned threshold, along with its training frequency."""
    project = Project(spark, data_dir)
    heads = project["model_heads"]
    cases = project.tuning_cases()
    thresholds = outputs.prepare_model_lookup(
        evaluation.find_best_thresholds(cases, MODEL_KEYS).drop("cases", "f2"), heads
    )
    errors = evaluation.count_class_errors(
        cases.join(thresholds, "model_name"), MODEL_KEYS
    )
    frequencies = count_annotations(project["human_labels"]).withColumnRenamed(
        "counts", "train_counts"
    )
    class_stats = (
        heads.join(thresholds, "model_name")
        .selectExpr("model_name", "posexplode(classes) as (class_idx, label_code)")
        .join(errors, ["model_name", "class_idx"], "left")
        .join(frequencies, "label_code", "left")
        .fillna(0)
    )
    count_columns = (
        "true_positives",
        "false_positives",
        "false_negatives",
        "train_counts",
    )
    return describe(class_stats, project["class_descriptions"]).select(
        "model_name", "label_code", *count_columns, "description"
    )


def ensemble_threshold_tuning(
    spark: SparkSession, data_dir: str, *, models: Sequence[str] = DEFAULT_ENSEMBLE
) -> DataFrame:
    """Evaluate every non-empty subset of `models` as an ensemble, each at its own best threshold."""
    project = Project(spark, data_dir)
    classes = outputs.require_same_classes(
        load_class_lists(project["model_heads"], models)
    )
    tuning_outputs = project.outputs(models).join(
        broadcast_if_small(project["tuning_labels"]), "image_id", "left_semi"
    )
    scored_images = outputs.filter_scored_by_all_models(
        outputs.mean_scores(tuning_outputs, project["model_heads"]), models
    )
    labelled = evaluation.with_true_labels(
        scored_images, project["tuning_labels"], array_literal(classes, "string")
    )
    return evaluation.find_best_thresholds(
        to_evaluation_cases(outputs.mean_over_model_subsets(labelled, models)),
        ["members"],
    )


def tta_pass_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's tuned F2 after each additional test-time augmentation (TTA) pass."""
    project = Project(spark, data_dir)
    cumulative_means = outputs.cumulative_mean_over_passes(
        project["model_outputs"], project["model_heads"], project["tuning_labels"]
    )
    cases = to_evaluation_cases(
        evaluation.index_labels(cumulative_means, F.col("classes"))
    )
    return evaluation.find_best_thresholds(cases, ["model_name", "last_pass"])


def submission_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score submission files against the tuning labels by image-averaged F2."""
    project = Project(spark, data_dir)
    return submissions.score_submissions(
        project["submissions"], project["tuning_labels"]
    )


def naive_baseline_f2(
    spark: SparkSession, data_dir: str, *, longest: int = 10
) -> DataFrame:
    """Score a baseline that always predicts the N most frequent tuning labels, for N from 1 to `longest`."""
    tuning_labels = Project(spark, data_dir)["tuning_labels"]
    top_codes = submissions.get_most_frequent_codes(tuning_labels, longest)
    return submissions.score_constant_predictions(tuning_labels, top_codes, longest)
