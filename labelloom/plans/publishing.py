"""Publish a trained model for use by the evaluation and prediction jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.seeded import DEFAULT_SEED
from labelloom.functions.text import extract_image_id
from labelloom.numerics.head import Head
from labelloom.numerics.views import PLAIN_PASS
from labelloom.operators.heads import with_logits
from labelloom.operators.pictures import extract_features
from labelloom.plans.project import Project
from labelloom.sources.model_store import (
    ModelStore,
    head_to_df,
    load_backbone,
    load_class_lists,
)
from labelloom.sources.tables import append_rows, has_table


def _extract_test_features(
    project: Project, head: Head, backbone_name: str | None, passes: int, seed: int
) -> DataFrame:
    test_images_df = project["sample_submission"]
    if backbone_name is None:
        return project.with_features(
            test_images_df.select("image_id", F.lit(PLAIN_PASS).alias("tta_pass")), head
        )
    backbone_loader = load_backbone(project["network_bodies"], backbone_name)
    features_df = extract_features(
        project.test_files(test_images_df), backbone_loader, range(passes), seed
    )
    return features_df.filter("fault is null").withColumn(
        "image_id", extract_image_id()
    )


def publish_model(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dir: str,
    name: str,
    body: str | None = None,
    passes: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score the test images with a training run's best head, and append the head and outputs to `data_dir` as `name`.

    If `body` names a backbone, the head scores `passes` augmentation passes of the images; otherwise it scores the
    stored features. The head is appended last, so an interrupted run can be retried: outputs it already appended are
    treated as duplicates. `model_outputs` and `model_heads` must be directories or not exist yet.
    """
    project = Project(spark, data_dir)
    if has_table(spark, data_dir, "model_heads") and name in load_class_lists(
        project["model_heads"]
    ):
        raise ValueError(f"there already is a model {name}")
    head = replace(ModelStore(spark, run_dir).best(), name=name)
    outputs_df = with_logits(
        _extract_test_features(project, head, body, passes, seed), head
    )
    outputs_df = outputs_df.withColumns(
        {"model_name": F.lit(name), "scored_at": F.localtimestamp()}
    )
    append_rows(outputs_df, data_dir, "model_outputs")
    append_rows(head_to_df(spark, head), data_dir, "model_heads")
    return project.outputs([name])
