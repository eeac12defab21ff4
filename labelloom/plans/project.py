"""Access to a data directory's input tables and the derived tables shared across jobs."""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.functions.text import TEST_FOLDER, build_image_path, split_codes
from labelloom.functions.weights import inverse_frequency_weight
from labelloom.numerics.head import Head, validate_activation
from labelloom.operators import classes, heads, labels
from labelloom.operators.classes import ClassSlice
from labelloom.operators.evaluation import to_evaluation_cases, index_labels
from labelloom.operators.ordering import add_row_number_by_columns
from labelloom.operators.outputs import (
    mean_scores,
    get_unaugmented_outputs,
    with_scores,
)
from labelloom.operators.pictures import filter_jpeg_files
from labelloom.operators.splits import split_images, split_by_ordinal
from labelloom.session import materialise
from labelloom.sizing import (
    broadcast_by_row_count,
    broadcast_if_small,
    is_broadcastable,
    repartition_if_few_splits,
)
from labelloom.sources.csv_files import read_csv
from labelloom.sources.picture_index import fetch_files, index_pictures
from labelloom.sources.tables import read_table, table_path

# Maximum number of labels per image for multi-label and single-label training.
MULTI_LABEL_LIMIT = 10
SINGLE_LABEL_LIMIT = 3

DEFAULT_ENSEMBLE = ("net_a", "net_b", "net_c")


def union_with_tag(
    tag_col: str, names: Iterable[str], build_df: Callable[[str], DataFrame]
) -> DataFrame:
    """Union the DataFrames built for each of `names`, with the name in a leading `tag_col` column."""
    return reduce(
        DataFrame.unionByName,
        (build_df(name).select(F.lit(name).alias(tag_col), "*") for name in names),
    )


def _explode_to_annotations(images_df: DataFrame, *keys: str) -> DataFrame:
    return images_df.select(*keys, F.posexplode("labels").alias("row_no", "label_code"))


class Project:
    """Table access for a data directory. `project[name]` returns an input table.

    If `prepared_dir` (the output directory of `prepare_labels`) is set, images and class counts are read from it
    instead of the raw annotations. If `activation` is set, it overrides every model's activation.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        prepared_dir: str | None = None,
        activation: str | None = None,
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._prepared_dir = prepared_dir
        self._tables: dict[str, DataFrame] = {}
        if activation is not None:
            validate_activation(activation)
            self._tables["model_heads"] = self["model_heads"].withColumn(
                "activation", F.lit(activation)
            )

    @cached_property
    def _prepared_images(self) -> DataFrame:
        profile_df = self.spark.read.parquet(f"{self._prepared_dir}/rarity_profile")
        return split_by_ordinal(
            profile_df.withColumn("labels", split_codes("labels")), profile_df.count()
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = read_table(self.spark, self._data_dir, table)
        return self._tables[table]

    def per_class(self, df: DataFrame) -> DataFrame:
        """Broadcast a lookup table with at most one row per trainable class, if it is small enough."""
        return broadcast_if_small(df, bound=self["trainable_classes"])

    def label_counts(self, cls_type: str) -> DataFrame:
        """Return `label_code` and `counts` for every code in the labels of `cls_type`."""
        classes.validate_class_type(cls_type)
        if cls_type == "tuning":
            return classes.count_label_codes(self["tuning_labels"])
        if self._prepared_dir:
            column_types = {"label_code": "string", "counts": "bigint"}
            return read_csv(
                self.spark,
                f"{self._prepared_dir}/class_counts",
                column_types,
                keep_text=True,
            )
        return classes.count_annotations(self["human_labels"])

    def class_counts(self, cls_type: str) -> DataFrame:
        """Return the label counts of the trainable classes."""
        return classes.filter_trainable(
            self.label_counts(cls_type), self["trainable_classes"]
        )

    def ranking(self, cls_type: str) -> DataFrame:
        """Return the class counts with each class's rank as `class_idx`."""
        return classes.rank_classes(
            self.class_counts(cls_type), self["trainable_classes"]
        )

    def slice_index(self, class_slice: ClassSlice) -> DataFrame:
        """Return a slice's `label_code` to `class_idx` lookup table, broadcast if small."""
        return self.per_class(
            classes.select_class_slice(
                self.ranking(class_slice.cls_type), class_slice
            ).drop("counts")
        )

    def slice_classes(self, class_slice: ClassSlice) -> list[str]:
        """Return a slice's label codes ordered by `class_idx`, as stored in a model's class list."""
        slice_df = classes.select_class_slice(
            self.ranking(class_slice.cls_type), class_slice
        )
        return [
            code
            for _, code in sorted(slice_df.select("class_idx", "label_code").collect())
        ]

    def blank_head(
        self,
        name: str,
        class_slice: ClassSlice,
        activation: str,
        feature_count: int,
        codes: Sequence[str] | None = None,
    ) -> Head:
        """Create a zero-initialised head for a class slice. Pass `codes` to avoid recounting the classes."""
        codes = tuple(self.slice_classes(class_slice) if codes is None else codes)
        return Head(
            name,
            class_slice.cls_type,
            activation,
            codes,
            np.zeros((feature_count + 1, len(codes) + 1), np.float32),
        )

    def class_weights(self, head: Head) -> list[float]:
        """Return inverse-frequency loss weights for a head's classes, using the label counts of its class type."""
        counts_df = self.index_of(head.classes).join(
            self.label_counts(head.cls_type), "label_code", "left"
        )
        weights_df = counts_df.select("class_idx", inverse_frequency_weight("counts"))
        return [weight for _, weight in sorted(weights_df.collect())]

    def index_of(self, codes: Iterable[str]) -> DataFrame:
        """Build a `label_code` to `class_idx` lookup table from a model's class list, broadcast if small."""
        code_array = pa.array(list(codes), pa.string())
        index_table = pa.table(
            {
                "label_code": code_array,
                "class_idx": pa.array(range(len(code_array)), pa.int32()),
            }
        )
        return broadcast_if_small(self.spark.createDataFrame(index_table))

    def verdicts(
        self, class_index_df: DataFrame | None = None, counted: bool = False
    ) -> DataFrame:
        """Return positive annotations, with `class_idx` if `class_index_df` is given and `counts` if `counted`."""
        classes_df = (
            self.class_counts("trainable") if counted else self["trainable_classes"]
        )
        if self._prepared_dir:
            annotations_df = _explode_to_annotations(
                self._prepared_images, "image_id"
            ).join(self.per_class(classes_df), "label_code")
        else:
            annotations_df = labels.get_positive_annotations(
                self["human_labels"], self.per_class(classes_df)
            )
        return (
            annotations_df
            if class_index_df is None
            else annotations_df.join(class_index_df, "label_code", "left")
        )

    def examples(
        self, class_index_df: DataFrame, max_labels: int, counted: bool = False
    ) -> DataFrame:
        """Return the images with at most `max_labels` labels.

        Rows include `subset`, `obj_num`, `label_idx` from `class_index_df` and, if `counted`, rarity features.
        """
        label_idx = labels.collect_in_row_order("class_idx").alias("label_idx")
        if self._prepared_dir:
            group_keys = [
                "image_id",
                "subset",
                "obj_num",
                *(["avg_counts", "rare_counts"] if counted else []),
            ]
            annotations_df = _explode_to_annotations(
                self._prepared_images.filter(F.col("obj_num") <= max_labels),
                *group_keys,
            )
            images_df = (
                annotations_df.join(class_index_df, "label_code", "left")
                .groupBy(group_keys)
                .agg(label_idx)
            )
            # Materialise for rarity sampling, which rereads the images; other jobs rely on subset predicate pushdown.
            return materialise(images_df) if counted else images_df
        rarity_aggregates = labels.rarity_features() if counted else []
        images_df = labels.aggregate_with_label_limit(
            self.verdicts(class_index_df, counted),
            max_labels,
            label_idx,
            *rarity_aggregates,
        )
        return (
            split_images(images_df.drop("total_counts"))
            .filter("eligible")
            .drop("eligible")
        )

    def training_labels(self, max_labels: int) -> DataFrame:
        """Return the `labels` and rarity features of training images with at most `max_labels` labels."""
        if self._prepared_dir:
            return self._prepared_images.filter(
                f"obj_num <= {max_labels:d} and subset = 'train'"
            )
        aggregates = [
            labels.collect_in_row_order("label_code").alias("labels"),
            *labels.rarity_features(),
        ]
        images_df = split_images(
            labels.aggregate_with_label_limit(
                self.verdicts(counted=True), max_labels, *aggregates
            )
        )
        return images_df.filter("eligible and subset = 'train'")

    def tuning_images(self, codes: Iterable[str]) -> DataFrame:
        """Return the tuning images with `label_idx` and `true_idx` indexed against a model's class list."""
        return index_labels(self["tuning_labels"], array_literal(codes, "string")).drop(
            "labels"
        )

    def with_features(self, images_df: DataFrame, head: Head) -> DataFrame:
        """Add `features` to `images_df`, keeping only the images that `head` can score."""
        return heads.with_features(
            images_df, self["image_features"], head.feature_count
        )

    def held_out_images(self, head: Head, max_labels: int) -> DataFrame:
        """Return the validation images that `head` can score, with `features` and `label_idx` into its class list."""
        return self.with_features(
            self.examples(self.index_of(head.classes), max_labels).filter(
                "subset = 'val'"
            ),
            head,
        )

    def training_rarities(self) -> DataFrame:
        """Return every training image with its rarity features."""
        images_df = labels.aggregate_by_image(
            self.verdicts(counted=True), *labels.rarity_features()
        )
        return split_images(
            images_df.select("image_id", "avg_counts", "rare_counts")
        ).filter("subset = 'train'")

    def picture_files(self, folder: str | None = None) -> DataFrame:
        """Return the JPEG files in `folder` (all folders by default), repartitioned for decoding if needed."""
        return repartition_if_few_splits(
            filter_jpeg_files(self["image_files"], folder), "file_path"
        )

    def picture_index(self, table: str, index_dir: str) -> DataFrame:
        """Return the index of an image table's JPEG files, cached under `index_dir` for later runs."""
        return index_pictures(
            self.spark, table_path(self._data_dir, table), f"{index_dir}/{table}"
        )

    def test_files(self, images_df: DataFrame, table: str = "image_files") -> DataFrame:
        """Return the files of the test images in `images_df`, ready for decoding.

        A small list filters the scan with a broadcast semi join. A large one is joined with the file locations only,
        so the join never shuffles file contents.
        """
        files_df = filter_jpeg_files(self[table], TEST_FOLDER)
        paths_df = images_df.select(build_image_path(TEST_FOLDER).alias("file_path"))
        if not is_broadcastable(images_df):
            return fetch_files(paths_df, table_path(self._data_dir, table))
        return repartition_if_few_splits(
            files_df.join(F.broadcast(paths_df), "file_path", "left_semi"),
            "file_path",
            files_df,
        )

    def matrix_rows(self) -> tuple[DataFrame, int]:
        """Return the test images with their `row_no` and score matrix position (`matrix_row`), and the row count."""
        test_images_df = self["sample_submission"].drop("labels")
        row_count = test_images_df.count()
        return (
            broadcast_by_row_count(
                add_row_number_by_columns(
                    test_images_df, ["row_no", "image_id"], "matrix_row"
                ),
                row_count,
            ),
            row_count,
        )

    def outputs(
        self, models: Sequence[str] | None = None, passes: int | None = None
    ) -> DataFrame:
        """Return the raw outputs filtered to `models` and the first `passes` passes; None disables that filter."""
        outputs_df = self["model_outputs"]
        if models is not None:
            outputs_df = outputs_df.filter(F.col("model_name").isin(*models))
        if passes is not None:
            if passes < 1:
                raise ValueError("at least one pass is needed")
            outputs_df = outputs_df.filter(F.col("tta_pass") < passes)
        return outputs_df

    def mean_scores(
        self, models: Sequence[str] | None = None, passes: int | None = None
    ) -> DataFrame:
        """Return the number of valid `passes` and their mean `scores` per model and image."""
        return mean_scores(self.outputs(models, passes), self["model_heads"])

    def tuning_outputs(self, models: Sequence[str] | None = None) -> DataFrame:
        """Return the valid unaugmented outputs for the tuning images, with model metadata and ground-truth labels."""
        outputs_df = get_unaugmented_outputs(
            self.outputs(models), self["model_heads"], self["tuning_labels"]
        )
        return index_labels(outputs_df, F.col("classes"))

    def tuning_cases(self, models: Sequence[str] | None = None) -> DataFrame:
        """Return the tuning outputs as evaluation cases, scored with each model's activation."""
        return to_evaluation_cases(with_scores(self.tuning_outputs(models)))
