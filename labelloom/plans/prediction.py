"""Prediction jobs that produce a submission ordered by the test image list.

Unless documented as writing a single file, jobs write CSV part files under `submission` for `export_prediction` to merge.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.functions.scores import indexes_above
from labelloom.functions.seeded import DEFAULT_SEED
from labelloom.functions.text import TEST_FOLDER, extract_image_id
from labelloom.numerics.head import Head
from labelloom.numerics.views import PLAIN_PASS
from labelloom.operators import submissions
from labelloom.operators.class_thresholds import (
    INITIAL_THRESHOLD,
    tune_class_thresholds,
)
from labelloom.operators.evaluation import (
    MIN_THRESHOLD,
    TunedThreshold,
    find_best_thresholds,
    tune_threshold,
)
from labelloom.operators.heads import (
    build_multi_label_cases,
    with_best_classes,
    with_classes_above,
    with_head_scores,
)
from labelloom.operators.labels import look_up_codes
from labelloom.operators.outputs import (
    MAX_GATHERED_PASSES,
    require_same_classes,
    mean_over_models,
    mean_over_views,
    mean_scores,
)
from labelloom.operators.pictures import extract_features, unusable_pictures
from labelloom.operators.submissions import build_submission, label_string
from labelloom.plans.project import DEFAULT_ENSEMBLE, MULTI_LABEL_LIMIT, Project
from labelloom.session import make_temp_path, run_in_parallel, materialise
from labelloom.sizing import broadcast_if_small, prefilter_for_join
from labelloom.sources.model_store import load_backbone, load_class_lists, load_head
from labelloom.sources.score_matrix import read_mean_scores
from labelloom.sources.score_store import ScoreStore, model_partition_dir
from labelloom.sources.storage import report
from labelloom.sources.submission_files import (
    SUBMISSION_COLUMNS,
    export_single_files,
    export_submission,
    read_submission_files,
    read_submission_parts,
    write_submission,
)
from labelloom.sources.tables import ddl_to_arrow_schema, write_table

log = logging.getLogger(__name__)

# Image limits for the check and development modes.
PREVIEW_IMAGES = 10
PREVIEW_PICTURES = 256

TUNED_THRESHOLD_SCHEMA = "threshold double, f2 double, cases bigint"
CLASS_THRESHOLD_SCHEMA = "class_idx int, label_code string, threshold double"


@dataclass(frozen=True)
class RunMode:
    """Job options: `tune_only` stops after threshold tuning; `check` previews rows without writing a submission."""

    tune_only: bool = False
    check: bool = False


def _labels_above(classes: Sequence[str], threshold: float) -> Column:
    return label_string(classes, indexes_above(F.col("scores"), threshold))


def _submit(submission_df: DataFrame, output_dir: str | None) -> DataFrame:
    output_dir = output_dir or make_temp_path(submission_df.sparkSession, "prediction")
    return write_submission(submission_df, f"{output_dir}/submission").select(
        *SUBMISSION_COLUMNS
    )


def _preview(df: DataFrame, count: int = PREVIEW_IMAGES) -> DataFrame:
    return df.orderBy("row_no").limit(count)


def _report_threshold(
    spark: SparkSession, output_dir: str, model: str, tuning_result: TunedThreshold
) -> DataFrame:
    """Report a threshold and return it as a single-row DataFrame, the result of a tune-only run."""
    report(spark, output_dir, model=model, **tuning_result._asdict())
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [tuning_result._asdict()], ddl_to_arrow_schema(TUNED_THRESHOLD_SCHEMA)
        )
    )


def _store_and_submit(
    project: Project,
    output_dir: str | None,
    head: Head,
    passes: int | None,
    resolve_threshold: Callable[[], TunedThreshold],
    mode: RunMode,
) -> DataFrame:
    """Store a model's mean scores and resolve its threshold in parallel, then write the submission."""
    spark = project.spark
    output_dir = output_dir or make_temp_path(project.spark, "prediction")
    if mode.tune_only:
        return _report_threshold(spark, output_dir, head.name, resolve_threshold())
    store = ScoreStore(spark, f"{output_dir}/scores")
    store_scores = partial(
        store.write, project.mean_scores([head.name], passes), {head.name: head.classes}
    )
    tuning_result, _ = run_in_parallel(spark, resolve_threshold, store_scores)
    _report_threshold(spark, output_dir, head.name, tuning_result)
    labels = _labels_above(head.classes, tuning_result.threshold)
    submission_df = build_submission(
        project["sample_submission"], store.read([head.name]), labels
    )
    result_df = (
        _preview(submission_df).select(*SUBMISSION_COLUMNS)
        if mode.check
        else _submit(submission_df, output_dir)
    )
    return result_df.withColumn("threshold", F.lit(tuning_result.threshold))


def _build_head_submission(
    project: Project, head: Head, predict: Callable[[DataFrame, Head], DataFrame]
) -> DataFrame:
    test_images_df = project["sample_submission"]
    predictions_df = predict(
        project.with_features(test_images_df.select("image_id"), head), head
    )
    return build_submission(
        test_images_df,
        predictions_df,
        label_string(head.classes, F.col("predicted_idx")),
    )


def predict_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "net_a",
    activation: str = "softmax",
    passes: int | None = None,
    threshold: float | None = None,
    mode: RunMode = RunMode(),
    prepared_dir: str | None = None,
) -> DataFrame:
    """Average a model's scores over augmentation passes, store them for ensembling, and write the submission.

    If `threshold` is not given, it is tuned on the validation split and reported with its F2 score. If set,
    `prepared_dir` (the output directory of `prepare_labels`) supplies the validation images.
    """
    project = Project(spark, data_dir, prepared_dir, activation)
    head = load_head(project["model_heads"], model)

    def resolve_threshold() -> TunedThreshold:
        if threshold is not None:
            return TunedThreshold(float(threshold))
        return tune_threshold(
            build_multi_label_cases(
                project.held_out_images(head, MULTI_LABEL_LIMIT), head
            )
        )

    return _store_and_submit(project, output_dir, head, passes, resolve_threshold, mode)


def predict_submission_from_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "net_a",
    activation: str = "softmax",
    passes: int | None = None,
    mode: RunMode = RunMode(),
) -> DataFrame:
    """Predict as `predict_submission` does, with the threshold tuned on the tuning labels."""
    project = Project(spark, data_dir, activation=activation)
    head = load_head(project["model_heads"], model)
    cases_df = project.tuning_cases([model])
    return _store_and_submit(
        project, output_dir, head, passes, partial(tune_threshold, cases_df), mode
    )


def predict_from_pictures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    body: str = "body_a",
    model: str = "net_a",
    activation: str = "softmax",
    passes: int = 4,
    seed: int = DEFAULT_SEED,
    threshold: float | None = None,
    files_table: str = "scene_files",
    mode: RunMode = RunMode(),
) -> DataFrame:
    """From JPEG files to the one file `submission.csv`: run a saved network over all passes of the test pictures.

    Unless a `threshold` is given, it is tuned on the plain pass of the soundly labelled tuning pictures. The mean
    `scores` are stored for later ensembles; `plain_scores` is the mean of the plain and the mirrored pass alone. Listed
    images without a usable picture have neither, and go to `unusable_pictures` with the reason.
    """
    if not 0 < passes <= MAX_GATHERED_PASSES:
        raise ValueError(f"there must be from 1 to {MAX_GATHERED_PASSES} passes")
    project = Project(spark, data_dir, activation=activation)
    head = load_head(project["model_heads"], model)
    backbone_loader = load_backbone(project["network_bodies"], body)
    output_dir, test_images_df = (
        output_dir or make_temp_path(spark, "prediction"),
        project["sample_submission"],
    )

    def extract_image_features(images_df: DataFrame, count: int) -> DataFrame:
        features_df = extract_features(
            project.test_files(images_df, files_table),
            backbone_loader,
            range(count),
            seed,
        )
        return features_df.select(
            extract_image_id().alias("image_id"), "tta_pass", "fault", "features"
        )

    def resolve_threshold() -> TunedThreshold:
        if threshold is not None:
            return TunedThreshold(float(threshold))
        tuning_df = look_up_codes(
            project["tuning_labels"], project.per_class(project["trainable_classes"])
        )
        valid_df = broadcast_if_small(
            tuning_df.filter("reason is null"), bound=project["tuning_labels"]
        )
        tuning_features_df = (
            extract_image_features(valid_df, 1)
            .filter("fault is null")
            .join(project.tuning_images(head.classes), "image_id")
        )
        return tune_threshold(build_multi_label_cases(tuning_features_df, head))

    if mode.tune_only:
        return _report_threshold(spark, output_dir, model, resolve_threshold())
    test_images_df = (
        _preview(test_images_df, PREVIEW_PICTURES) if mode.check else test_images_df
    )
    tuning_result, features_df = run_in_parallel(
        spark,
        resolve_threshold,
        lambda: materialise(extract_image_features(test_images_df, passes)),
    )
    _report_threshold(spark, output_dir, model, tuning_result)
    scores_df = materialise(
        mean_over_views(with_head_scores(features_df.filter("fault is null"), head))
    )
    labels = _labels_above(head.classes, tuning_result.threshold)
    submission_df = (
        test_images_df.drop("labels")
        .join(scores_df, "image_id", "left")
        .withColumn("labels", labels)
    )
    if not mode.check:
        unusable_df = unusable_pictures(
            test_images_df,
            features_df.filter(F.col("tta_pass") == PLAIN_PASS),
            TEST_FOLDER,
        )
        mean_scores_df = scores_df.drop("plain_scores").withColumn(
            "model_name", F.lit(model)
        )
        run_in_parallel(
            spark,
            partial(write_table, unusable_df, f"{output_dir}/unusable_pictures"),
            partial(
                ScoreStore(spark, f"{output_dir}/scores").write,
                mean_scores_df,
                {model: head.classes},
            ),
            partial(export_submission, submission_df, output_dir),
        )
    return submission_df.select(
        "image_id",
        "plain_scores",
        "scores",
        F.lit(tuning_result.threshold).alias("threshold"),
        "labels",
    )


def class_threshold_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "slice_lo",
    activation: str = "sigmoid",
    mode: RunMode = RunMode(),
) -> DataFrame:
    """Tune one threshold per class, apply them to the test images, and write the one file `submission.csv`.

    The thresholds are stored as `class_thresholds`, which is also what a tune-only run returns; without tuning cases
    they all keep their starting value. The lines are returned as read back, with the F2 that tuning reached.
    """
    project = Project(spark, data_dir, activation=activation)
    classes = load_class_lists(project["model_heads"], [model])[model]
    tuning_result = tune_class_thresholds(project.tuning_cases([model]), len(classes))
    thresholds = (
        tuning_result.thresholds.tolist()
        if tuning_result
        else [INITIAL_THRESHOLD] * len(classes)
    )
    f2 = tuning_result and float(tuning_result.f2_after[-1])
    output_dir = output_dir or make_temp_path(spark, "prediction")
    threshold_table = pa.table(
        [range(len(classes)), classes, thresholds],
        ddl_to_arrow_schema(CLASS_THRESHOLD_SCHEMA),
    )
    thresholds_df = write_table(
        spark.createDataFrame(threshold_table).coalesce(1),
        f"{output_dir}/class_thresholds",
    )
    report(spark, output_dir, model=model, f2=f2)
    if mode.tune_only:
        return thresholds_df

    margins = F.zip_with(
        "scores",
        array_literal(thresholds, "double"),
        lambda score, threshold: score - threshold,
    )
    labels = label_string(classes, indexes_above(margins, 0.0))
    submission_df = build_submission(
        project["sample_submission"], project.mean_scores([model]), labels
    )
    if mode.check:
        submission_df = _preview(submission_df).withColumn(
            "line_no", F.expr("bigint(row_number() over (order by row_no))")
        )
    else:
        submission_df = read_submission_files(
            spark, [export_submission(submission_df, output_dir)]
        )
    return submission_df.select(
        "image_id", "line_no", "labels", F.lit(f2).cast("double").alias("tuning_f2")
    )


def fixed_threshold_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "slice_hi",
    threshold: float = 0.2,
    development: bool = False,
) -> DataFrame:
    """Write a submission of the classes scored above `threshold`; `development` limits it to the first images."""
    project = Project(spark, data_dir)
    classes = load_class_lists(project["model_heads"], [model])[model]
    test_images_df = project["sample_submission"]
    outputs_df = project.outputs([model])
    if development:
        test_images_df = _preview(test_images_df)
        outputs_df = prefilter_for_join(outputs_df, test_images_df, "image_id")
    scores_df = mean_scores(outputs_df, project["model_heads"])
    return _submit(
        build_submission(test_images_df, scores_df, _labels_above(classes, threshold)),
        output_dir,
    )


def ensemble_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: Sequence[str] = DEFAULT_ENSEMBLE,
    threshold: float | None = 0.05,
    score_dir: str | None = None,
    check: bool = False,
) -> DataFrame:
    """Average several models' stored scores, apply a threshold and write the submission.

    Scores are read from `score_dir` if given; otherwise they are first computed and stored under the output directory.
    With `check`, only the first rows are returned and no submission is written.
    """
    if threshold is None:
        raise ValueError("an ensemble needs a threshold")
    project = Project(spark, data_dir)
    output_dir = output_dir or make_temp_path(spark, "prediction")
    store = ScoreStore(spark, score_dir or f"{output_dir}/scores")
    class_lists = (
        store.class_lists(models)
        if score_dir
        else load_class_lists(project["model_heads"], models)
    )
    labels = _labels_above(require_same_classes(class_lists), threshold)
    if not score_dir:
        store.write(project.mean_scores(models), class_lists)
    submission_df = build_submission(
        project["sample_submission"], mean_over_models(store.read(models)), labels
    )
    if check:
        return _preview(submission_df).select(*SUBMISSION_COLUMNS)
    return _submit(submission_df, output_dir)


def matrix_ensemble_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matrices: Sequence[str],
    threshold: float,
    classes_of: str = "net_a",
) -> DataFrame:
    """Average positional `.npy` score matrices from any source, apply a threshold and write the submission.

    Each matrix has one row per listed test image and one column per class of the model `classes_of`. Scores are
    converted to labels in the task that reads them, so only label strings are joined with the image list.
    """
    if not matrices:
        raise ValueError("no score matrix given")
    project = Project(spark, data_dir)
    classes, (row_index_df, row_count) = (
        load_class_lists(project["model_heads"], [classes_of])[classes_of],
        project.matrix_rows(),
    )
    mean_scores_df = read_mean_scores(spark, matrices, row_count, len(classes))
    labels_df = mean_scores_df.select(
        F.col("ordinal").alias("matrix_row"),
        _labels_above(classes, threshold).alias("labels"),
    )
    return _submit(labels_df.join(row_index_df, "matrix_row"), output_dir)


def slice_models_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: Sequence[str] = ("slice_lo", "slice_hi"),
) -> DataFrame:
    """Write a submission for each class-slice model using its own tuned threshold, then merge them."""
    project, output_dir = Project(spark, data_dir), output_dir or make_temp_path(
        spark, "prediction"
    )
    class_lists = load_class_lists(project["model_heads"], models)
    thresholds_df = find_best_thresholds(
        project.tuning_cases(models), ["model_name"]
    ).select("model_name", "threshold")
    thresholds = dict.fromkeys(models, MIN_THRESHOLD) | dict(thresholds_df.collect())
    report(spark, output_dir, thresholds=thresholds)

    def write_slice(model: str) -> DataFrame:
        labels = _labels_above(class_lists[model], thresholds[model])
        submission_df = build_submission(
            project["sample_submission"], project.mean_scores([model]), labels
        )
        return write_submission(
            submission_df, f"{output_dir}/slices/{model_partition_dir(model)}"
        )

    slice_dfs = run_in_parallel(
        spark, *(partial(write_slice, model) for model in class_lists)
    )
    return _submit(reduce(submissions.merge_by_image, slice_dfs), output_dir)


def softmax_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "net_full",
    threshold: float = 0.03,
) -> DataFrame:
    """Apply a head to the test image features and write a submission of the classes with softmax above `threshold`."""
    project = Project(spark, data_dir, activation="softmax")
    head = load_head(project["model_heads"], model)
    return _submit(
        _build_head_submission(
            project, head, partial(with_classes_above, threshold=threshold)
        ),
        output_dir,
    )


def top_three_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "net_full",
    count: int = 3,
) -> DataFrame:
    """Apply a head to the test image features and write a submission of each image's top `count` classes."""
    project = Project(spark, data_dir)
    head = load_head(project["model_heads"], model)
    return _submit(
        _build_head_submission(project, head, partial(with_best_classes, count=count)),
        output_dir,
    )


def naive_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, count: int = 3
) -> DataFrame:
    """Write a baseline submission: each image's tuning labels if known, otherwise the most frequent tuning labels."""
    project = Project(spark, data_dir)
    output_dir = output_dir or make_temp_path(spark, "prediction")
    default_codes = submissions.get_most_frequent_codes(project["tuning_labels"], count)
    submission_df = submissions.build_constant_submission(
        project["sample_submission"], project["tuning_labels"], default_codes
    )
    submission_df = write_submission(submission_df, f"{output_dir}/submission")
    report(
        spark,
        output_dir,
        default_labels=default_codes,
        images_with_tuning_row=submission_df.filter("tuned").count(),
    )
    return submission_df.select(*SUBMISSION_COLUMNS, "known")


def merge_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first: str = "sub_a",
    second: str = "sub_b",
) -> DataFrame:
    """Merge two submissions by image ID, preserving the row order of the first."""
    submissions_df = Project(spark, data_dir)["submissions"]
    file_name = F.col("file_name")
    return _submit(
        submissions.merge_by_image(
            submissions_df.filter(file_name == first),
            submissions_df.filter(file_name == second),
        ),
        output_dir,
    )


def concat_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first: str = "sub_a",
    second: str = "sub_c",
) -> DataFrame:
    """Merge two submissions by row position and flag rows with mismatched image IDs.

    If the second file is shorter than the first, a warning is logged and nothing is written.
    """
    submissions_df = Project(spark, data_dir)["submissions"]
    output_dir = output_dir or make_temp_path(spark, "prediction")
    (row_count_diff,) = submissions_df.agg(
        F.count_if(submissions_df.file_name == first)
        - F.count_if(submissions_df.file_name == second)
    ).first()
    merged_df = submissions.merge_by_position(submissions_df, first, second)
    if row_count_diff > 0:
        log.warning(
            "%s is %d lines shorter than %s, so no submission is written",
            second,
            row_count_diff,
            first,
        )
    else:
        merged_df = write_submission(
            merged_df, f"{output_dir}/submission", order="ordinal"
        )
    return merged_df


def export_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each submission as a single ordered CSV file ready for upload, and read the files back as text."""
    paths = export_single_files(
        Project(spark, data_dir)["submissions"],
        output_dir or make_temp_path(spark, "export"),
    )
    return read_submission_files(spark, paths)


def export_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the parts that a prediction job wrote to its output folder `data_dir` into the file `submission.csv`."""
    path = export_submission(
        read_submission_parts(spark, f"{data_dir}/submission"), data_dir
    )
    return read_submission_files(spark, [path]).drop("file_name")
