"""Jobs that use epochs resampled by class rarity to build network input and train classification heads.

A training job writes its checkpoints and log to `<output_dir>/<model>/<class slice>` and resumes from there. The image
index and feature store are shared by all runs with the same `output_dir`. If `prepared_dir` (the output directory of
`prepare_labels`) is set, the job does not read raw annotations.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.functions.seeded import DEFAULT_SEED
from labelloom.functions.targets import distinct_ascending
from labelloom.functions.text import TRAIN_FOLDER
from labelloom.numerics.head import FEATURE_COUNT, validate_activation
from labelloom.operators import heads
from labelloom.operators.classes import ClassSlice
from labelloom.operators.feature_store import FeatureStore
from labelloom.operators.loading import (
    TrainingBatch,
    LoaderConfig,
    sample_batches,
    join_image_index,
    map_batches,
    build_unaugmented_requests,
    with_network_input,
)
from labelloom.operators.sampling import (
    SAMPLES_PER_EPOCH,
    sample_epochs,
    choose_weight_column,
)
from labelloom.operators.training import (
    MULTI_LABEL,
    Training,
    materialise_examples,
    sample_and_count_labels,
    train,
    with_prior_bias,
)
from labelloom.operators.validation import (
    make_multi_label_validator,
    make_single_label_validator,
)
from labelloom.plans.project import MULTI_LABEL_LIMIT, SINGLE_LABEL_LIMIT, Project
from labelloom.session import make_temp_path, run_in_parallel, materialise
from labelloom.sizing import broadcast_by_row_count
from labelloom.sources.model_store import ModelStore, load_backbone
from labelloom.sources.storage import report
from labelloom.sources.tables import write_table


def _prepare_valid_images(
    project: Project, class_index: DataFrame, files_table: str, output_dir: str
) -> DataFrame:
    """Return the multi-label examples that have a readable image file, materialised with their image index entry.

    The rest are written to `unusable_pictures` with their subset and reason, and their counts go to the report.
    """
    examples, image_index = run_in_parallel(
        project.spark,
        lambda: project.examples(class_index, MULTI_LABEL_LIMIT, counted=True),
        lambda: project.picture_index(files_table, f"{output_dir}/picture_index"),
    )
    indexed = materialise(join_image_index(examples, image_index, TRAIN_FOLDER))
    unusable = indexed.filter("fault is not null").selectExpr(
        "image_id", "subset", "file_path", "fault as reason"
    )
    reason_counts = (
        write_table(unusable, f"{output_dir}/unusable_pictures")
        .groupBy("reason")
        .count()
    )
    report(
        project.spark,
        output_dir,
        **{"missing": 0, "unreadable": 0} | dict(reason_counts.collect()),
    )
    return indexed.filter("fault is null").drop("file_path", "fault")


def _sample_epoch(
    valid_images: DataFrame, epoch: int, loading: LoaderConfig, seed: int
) -> DataFrame:
    return materialise(
        sample_batches(valid_images.filter("subset = 'train'"), [epoch], loading, seed)
    )


def epoch_network_input(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    class_slice: ClassSlice = ClassSlice(),
    loading: LoaderConfig = LoaderConfig(),
    tiles: int = 4,
    epoch: int = 0,
    seed: int = DEFAULT_SEED,
    files_table: str = "scene_files",
    prepared_dir: str | None = None,
) -> DataFrame:
    """Build shuffled batches of augmented images and their targets for one resampled epoch.

    Each row is a sample with its augmentation parameters. The network input is summarised as per-channel means over a
    `tiles` x `tiles` grid; `epoch_batches` returns the same samples in full. Only readable images are sampled.
    """
    project = Project(spark, data_dir, prepared_dir)
    output_dir = output_dir or make_temp_path(spark, "epoch_input")
    valid_images = _prepare_valid_images(
        project, project.slice_index(class_slice), files_table, output_dir
    )
    return with_network_input(
        _sample_epoch(valid_images, epoch, loading, seed), loading.input_size, tiles
    ).select(
        *(
            "draw_no",
            "batch_no",
            "image_id",
            "weight_column",
            "target_idx",
            "target_count",
        ),
        *("crop", "mirrored", "jitter", "jitter_order"),
        F.col("pixels").cast("array<double>").alias("tile_means"),
    )


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    class_slice: ClassSlice = ClassSlice(),
    loading: LoaderConfig = LoaderConfig(),
    epoch: int = 0,
    seed: int = DEFAULT_SEED,
    files_table: str = "scene_files",
    prepared_dir: str | None = None,
) -> DataFrame:
    """Export one resampled epoch for an external trainer, as one row per batch with its full network input.

    `pixels` (batch x 3 x size x size), the multi-hot `targets` (batch x classes) and the label `counts` are serialised
    as little-endian float32 bytes. `operators.loading.map_batches` exposes the same arrays without transferring them.
    """
    project = Project(spark, data_dir, prepared_dir)
    output_dir = output_dir or make_temp_path(spark, "epoch_input")
    classes = project.slice_classes(class_slice)
    valid_images = _prepare_valid_images(
        project, project.index_of(classes), files_table, output_dir
    )

    def serialise_batch(batch: TrainingBatch) -> list[dict]:
        fields = batch._asdict()
        return [
            fields
            | {
                name: fields[name].astype("<f4", copy=False).tobytes()
                for name in TrainingBatch._fields[-3:]
            }
        ]

    schema = "epoch int, batch_no int, image_ids array<string>, pixels binary, targets binary, counts binary"
    return map_batches(
        _sample_epoch(valid_images, epoch, loading, seed),
        len(classes),
        serialise_batch,
        schema,
        loading.input_size,
    )


def train_from_pictures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    body: str = "body_a",
    class_slice: ClassSlice = ClassSlice("trainable", 0, 100),
    activation: str = "softmax",
    training: Training = Training(epochs=2),
    loading: LoaderConfig = LoaderConfig(),
    files_table: str = "scene_files",
    prepared_dir: str | None = None,
) -> DataFrame:
    """Train a multi-label head on a frozen backbone from JPEG files, and score the validation set with the best head.

    Each epoch is resampled by class rarity and each sample is augmented independently. Validation uses unaugmented
    images and keeps the head with the highest F2 at its best threshold. Features are cached by image content, so
    resumed runs and runs for other class slices do not recompute them. Training is skipped if the training or
    validation set is empty.
    """
    validate_activation(activation)
    project = Project(spark, data_dir, prepared_dir)
    output_dir = output_dir or make_temp_path(spark, "models")
    backbone = load_backbone(project["network_bodies"], body)
    classes = project.slice_classes(class_slice)
    valid_images = _prepare_valid_images(
        project, project.index_of(classes), files_table, output_dir
    )
    if valid_images.select("subset").distinct().count() < 2:
        score_columns_ddl = (
            "scores array<double>, count_output double, threshold double, f2 double"
        )
        return spark.createDataFrame(
            [], f"image_id string, true_idx array<int>, {score_columns_ddl}"
        )

    feature_store = FeatureStore(
        spark, f"{output_dir}/features", backbone, loading.input_size
    )
    val_examples = materialise(
        feature_store.with_features(
            build_unaugmented_requests(valid_images.filter("subset = 'val'"))
        )
    )
    feature_count = val_examples.select(F.size("features")).first()[0]
    head = project.blank_head(
        f"{body}_head", class_slice, activation, feature_count, classes
    )

    def build_epoch_examples(epoch: int) -> DataFrame:
        samples = feature_store.with_features(
            _sample_epoch(valid_images, epoch, loading, training.seed)
        )
        return materialise_examples(
            samples.select("features", "target_idx", "target_count"), loading.draws
        )

    class_weights = project.class_weights(head) if training.weigh_classes else None
    validate = make_multi_label_validator(
        val_examples, training.positive_weight, class_weights
    )
    model_store = ModelStore(spark, f"{output_dir}/{head.name}/{class_slice.name}")
    head = train(
        head,
        build_epoch_examples,
        validate,
        model_store,
        training,
        class_weights,
        MULTI_LABEL,
    )
    return heads.with_scores_and_count(val_examples, head).select(
        "image_id",
        distinct_ascending("label_idx").alias("true_idx"),
        "scores",
        "count_output",
        F.lit(head.threshold).alias("threshold"),
        F.lit(model_store.history()[-1].best_score).alias("f2"),
    )


def train_all_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    class_slice: ClassSlice = ClassSlice(),
    max_labels: int = SINGLE_LABEL_LIMIT,
    training: Training = Training(steps=4, validate_every=2, epochs=2),
    draws: int = SAMPLES_PER_EPOCH,
    validate_only: bool = False,
    start_epoch: int | None = None,
    feature_count: int = FEATURE_COUNT,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Train a single-label head over all classes from stored features, and return the best head as one row per class.

    Images and their target labels are resampled every epoch; `picks` counts how often a class was the target. The
    head with the highest top-10 accuracy is kept. Each validation also logs the F2 at the best threshold on the
    multi-label validation set and the tuning set. `start_epoch` resumes from the saved head at that epoch.
    Training is skipped if the training or validation set is empty.
    """
    project = Project(spark, data_dir, prepared_dir)
    output_dir = output_dir or make_temp_path(spark, "models")
    head = project.blank_head("all_classes_head", class_slice, "softmax", feature_count)
    labelled = project.examples(
        project.index_of(head.classes), max(max_labels, MULTI_LABEL_LIMIT), counted=True
    )
    examples, tuning_examples = run_in_parallel(
        spark,
        lambda: materialise(project.with_features(labelled, head)),
        lambda: materialise(
            project.with_features(project.tuning_images(head.classes), head)
        ),
    )
    single_label_examples = examples.filter(
        f"obj_num <= {max_labels:d} and size(label_idx) > 0"
    )
    train_examples = single_label_examples.filter("subset = 'train'")
    model_store = ModelStore(spark, f"{output_dir}/{head.name}/{class_slice.name}")
    epochs = range(0 if validate_only else training.epochs)
    samples = sample_epochs(
        train_examples.drop("features"), epochs or [0], draws, training.seed
    )
    label_counts = materialise(sample_and_count_labels(samples, training.seed))

    def build_epoch_examples(epoch: int) -> DataFrame:
        epoch_counts = broadcast_by_row_count(
            label_counts.filter(F.col("epoch") == epoch), draws
        )
        return materialise_examples(
            train_examples.select("image_id", "features").join(
                epoch_counts, "image_id"
            ),
            draws,
        )

    if single_label_examples.select("subset").distinct().count() == 2:
        class_weights = project.class_weights(head) if training.weigh_classes else None
        multi_label_val = materialise(
            examples.filter(f"subset = 'val' and obj_num <= {MULTI_LABEL_LIMIT}")
        )
        validate = make_single_label_validator(
            single_label_examples.filter("subset = 'val'"),
            class_weights,
            val=multi_label_val,
            tuning=tuning_examples,
        )
        config = replace(training, steps=0) if validate_only else training
        initial_head = with_prior_bias(head, label_counts.filter("epoch = 0"))
        train(
            initial_head,
            build_epoch_examples,
            validate,
            model_store,
            config,
            class_weights,
            start_epoch=start_epoch,
        )

    by_class = label_counts.filter(F.col("epoch") < len(epochs)).groupBy(
        F.get("target_idx", 0).alias("class_idx")
    )
    class_counts = by_class.agg(F.sum("weight").alias("picks"))
    weight_columns = array_literal(
        (choose_weight_column(epoch, training.seed) for epoch in epochs), "string"
    )
    return (
        model_store.best_by_class()
        .join(
            broadcast_by_row_count(class_counts, len(head.classes)), "class_idx", "left"
        )
        .select(
            "label_code",
            "class_idx",
            F.coalesce("picks", F.lit(0)).alias("picks"),
            F.col("weights").cast("array<double>"),
            F.col("bias").cast("double"),
            weight_columns.alias("weight_columns"),
            F.col("count_weights").cast("array<double>"),
            F.col("count_bias").cast("double"),
            *(
                F.col("validation.figures")[name].alias(name)
                for name in ("top1", "top10")
            ),
            "validation.val_loss",
        )
    )
