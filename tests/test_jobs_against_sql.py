"""Compare every job that has an exact result with its reference SQL on generated, edge-case and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from labelloom.plans import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    prediction,
    prediction_sql,
    preparation,
    preparation_sql,
    refresh,
    refresh_sql,
    scoring,
    scoring_sql,
    validation,
    validation_sql,
)
from tests.comparing import assert_tables_equal, run_sql

SQL_BY_JOB = {
    preparation.prepare_labels: preparation_sql.RARITY_PROFILE,
    preparation.class_counts: preparation_sql.CLASS_COUNTS,
    preparation.tuning_class_counts: preparation_sql.TUNING_CLASS_COUNTS,
    preparation.tuning_rarity_profile: preparation_sql.TUNING_RARITY_PROFILE,
    preparation.rejected_tuning_labels: preparation_sql.REJECTED_TUNING_LABELS,
    preparation.missing_image_files: preparation_sql.MISSING_IMAGE_FILES,
    preparation.class_slices: preparation_sql.CLASS_SLICES,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    refresh.refresh_label_profiles: refresh_sql.REFRESHED_PROFILES,
    exploration.label_funnel: exploration_sql.LABEL_FUNNEL,
    exploration.label_source_profile: exploration_sql.LABEL_SOURCE_PROFILE,
    exploration.top_class_coverage: exploration_sql.TOP_CLASS_COVERAGE,
    exploration.top_tuning_classes: exploration_sql.TOP_TUNING_CLASSES,
    exploration.described_labels: exploration_sql.DESCRIBED_LABELS,
    exploration.label_count_cutoffs: exploration_sql.LABEL_COUNT_CUTOFFS,
    exploration.tuning_overlap: exploration_sql.TUNING_OVERLAP,
    datasets.train_val_split: datasets_sql.TRAIN_VAL_SPLIT,
    datasets.image_weights: datasets_sql.IMAGE_WEIGHTS,
    datasets.multi_hot_targets: datasets_sql.MULTI_HOT_TARGETS,
    datasets.multi_label_validation_set: datasets_sql.MULTI_LABEL_VALIDATION_SET,
    datasets.single_label_validation_sample: datasets_sql.SINGLE_LABEL_VALIDATION_SAMPLE,
    datasets.tuning_set: datasets_sql.TUNING_SET,
    datasets.prediction_image_list: datasets_sql.PREDICTION_IMAGE_LIST,
    scoring.check_model_outputs: scoring_sql.OUTPUT_CHECKS,
    scoring.head_scores: scoring_sql.HEAD_SCORES,
    scoring.activated_scores: scoring_sql.ACTIVATED_SCORES,
    scoring.tta_mean_scores: scoring_sql.TTA_MEAN_SCORES,
    scoring.ensemble_mean_scores: scoring_sql.ENSEMBLE_MEAN_SCORES,
    scoring.top_classes_per_image: scoring_sql.TOP_CLASSES_PER_IMAGE,
    evaluation.fbeta_at_thresholds: evaluation_sql.FBETA_AT_THRESHOLDS,
    evaluation.confusion_at_thresholds: evaluation_sql.CONFUSION_AT_THRESHOLDS,
    evaluation.confusion_with_class_thresholds: evaluation_sql.CONFUSION_WITH_CLASS_THRESHOLDS,
    evaluation.f2_threshold_sweep: evaluation_sql.F2_THRESHOLD_SWEEP,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.topk_accuracy: evaluation_sql.TOPK_ACCURACY,
    evaluation.class_error_report: evaluation_sql.CLASS_ERROR_REPORT,
    evaluation.ensemble_threshold_tuning: evaluation_sql.ENSEMBLE_THRESHOLDS,
    evaluation.tta_pass_gain: evaluation_sql.TTA_PASS_GAIN,
    evaluation.submission_f2: evaluation_sql.SUBMISSION_F2,
    evaluation.naive_baseline_f2: evaluation_sql.NAIVE_BASELINE_F2,
    validation.weighted_bce_loss: validation_sql.WEIGHTED_BCE_LOSS,
    validation.cross_entropy_loss: validation_sql.CROSS_ENTROPY_LOSS,
    validation.focal_loss_softmax: validation_sql.FOCAL_LOSS_SOFTMAX,
    validation.focal_loss_sigmoid: validation_sql.FOCAL_LOSS_SIGMOID,
    validation.validate_multi_label: validation_sql.MULTI_LABEL_VALIDATION,
    validation.validate_on_tuning: validation_sql.VALIDATION_ON_TUNING,
    validation.validate_single_label: validation_sql.SINGLE_LABEL_VALIDATION,
    validation.checkpoint_decisions: validation_sql.CHECKPOINT_DECISIONS,
    prediction.predict_submission: prediction_sql.SUBMISSION_TUNED_ON_HELD_OUT,
    prediction.predict_submission_from_tuning: prediction_sql.SUBMISSION_TUNED_ON_TUNING,
    prediction.fixed_threshold_submission: prediction_sql.FIXED_THRESHOLD_SUBMISSION,
    prediction.ensemble_submission: prediction_sql.ENSEMBLE_SUBMISSION,
    prediction.slice_models_submission: prediction_sql.SLICE_MODELS_SUBMISSION,
    prediction.softmax_submission: prediction_sql.SOFTMAX_SUBMISSION,
    prediction.top_three_submission: prediction_sql.TOP_THREE_SUBMISSION,
    prediction.naive_submission: prediction_sql.NAIVE_SUBMISSION,
    prediction.merge_submissions: prediction_sql.MERGED_SUBMISSIONS,
    prediction.concat_submissions: prediction_sql.CONCATENATED_SUBMISSIONS,
    prediction.export_submissions: prediction_sql.EXPORTED_LINES,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Jobs run concurrently because a single job leaves most cores idle."""

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        case
        for case in cases
        if case["tables"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(request, results, job, tables):
    expected = run_sql(request.getfixturevalue(tables), SQL_BY_JOB[job])
    assert_tables_equal(results[job, tables].result(), expected)
