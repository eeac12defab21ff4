"""Incrementally maintained class counts and image label profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.text import join_codes
from labelloom.operators.classes import count_annotations, filter_trainable
from labelloom.operators.labels import upsert_profiles, get_positive_annotations
from labelloom.plans.project import Project
from labelloom.session import make_temp_path
from labelloom.sizing import broadcast_if_small
from labelloom.sources.tables import get_table_schema
from labelloom.sources.upsert_table import (
    VERSION_COLUMN,
    BucketedUpsertTable,
    UpsertTable,
)

COUNT_SCHEMA = "label_code string, counts bigint"
PROFILE_SCHEMA = """image_id string, obj_num int, verdicts array<struct<row_no: bigint, label_code: string>>,
    total_counts bigint, avg_counts bigint, rare_counts bigint, status string"""


class LabelProfileStore:
    """Incrementally updated `counts` and `profiles` tables that match a full rebuild after every batch.

    Profiles are bucketed by image, so an upsert shuffles only the incoming batch, never the stored rows.
    """

    def __init__(self, trainable_classes: DataFrame, base_dir: str):
        spark = trainable_classes.sparkSession
        self._trainable = trainable_classes
        self.counts = UpsertTable(
            spark, f"{base_dir}/class_counts", COUNT_SCHEMA, ["label_code"]
        )
        self.profiles = BucketedUpsertTable(
            spark, f"{base_dir}/profiles", PROFILE_SCHEMA, ["image_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of new human labels into both tables.

        Batch IDs are sequential from 0. Reapplying a completed batch is a no-op, and retrying an interrupted batch
        starts from the table versions that preceded it.
        """
        applied_versions = self.profiles.versions()
        next_batch_id = applied_versions[-1] + 1 if applied_versions else 0
        if batch_id < next_batch_id:
            return
        if batch_id > next_batch_id:
            raise ValueError(
                f"delivery {next_batch_id} has to be applied before delivery {batch_id}"
            )

        deltas_df = filter_trainable(
            count_annotations(batch_df), self._trainable
        ).withColumnRenamed("counts", "gain")
        totals_df = deltas_df.join(
            self.counts.read(before=batch_id), "label_code", "left"
        )
        self.counts.upsert(
            totals_df.selectExpr("label_code", "gain + coalesce(counts, 0) as counts"),
            batch_id,
        )

        positives_df = get_positive_annotations(
            batch_df, broadcast_if_small(self._trainable)
        )
        counts = dict(self.counts.read().drop(VERSION_COLUMN).collect())
        merged_df = upsert_profiles(
            self.profiles.read(before=batch_id),
            positives_df,
            counts,
            self.profiles.buckets,
        )
        self.profiles.upsert(merged_df.filter("status <> 'unchanged'"), batch_id)

    def compared_with_previous(self) -> DataFrame:
        """Return all profiles, with a `status` column describing how the latest batch changed each one."""
        latest_version = max(self.profiles.versions(), default=0)
        status = F.when(
            F.col(VERSION_COLUMN) == latest_version, F.col("status")
        ).otherwise("unchanged")
        return self.profiles.read().withColumns(
            {"labels": join_codes("verdicts.label_code"), "status": status}
        )


def apply_delivery(
    spark: SparkSession, data_dir: str, output_dir: str, *, delivery: str, number: int
) -> DataFrame:
    """Upsert the annotations at Parquet path `delivery` into the stored profiles and count images by change status."""
    store = LabelProfileStore(Project(spark, data_dir)["trainable_classes"], output_dir)
    store.apply(
        spark.read.schema(get_table_schema("human_labels")).parquet(delivery), number
    )
    return (
        store.compared_with_previous()
        .groupBy("status")
        .agg(F.count("*").alias("images"))
    )


def refresh_label_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_origin: str = "staff",
) -> DataFrame:
    """Build profiles from `first_origin` annotations, upsert the rest, and return each with its change status."""
    project = Project(spark, data_dir)
    store = LabelProfileStore(
        project["trainable_classes"],
        output_dir or make_temp_path(spark, "label_profiles"),
    )
    is_first_origin = F.col("origin").eqNullSafe(first_origin)
    store.apply(project["human_labels"].filter(is_first_origin), 0)
    store.apply(project["human_labels"].filter(~is_first_origin), 1)
    return store.compared_with_previous().select(
        "image_id", "labels", "total_counts", "rare_counts", "status"
    )
