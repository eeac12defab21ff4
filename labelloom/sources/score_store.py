"""Storage of mean scores for later ensembling, with one Parquet partition per model."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.sources.storage import Folder

SCORE_SCHEMA = "model_name string, image_id string, passes int, scores array<double>"

# The characters that Spark percent-encodes in partition directory names.
ESCAPED_CHARACTERS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def model_partition_dir(model: str) -> str:
    """Return the name of a model's partition directory."""
    return "model_name=" + ESCAPED_CHARACTERS.sub(
        lambda match: f"%{ord(match[0]):02X}", model
    )


def _class_list_path(model: str) -> str:
    return f"{model_partition_dir(model)}/_classes.json"


class ScoreStore:
    """Scores partitioned by model. A partition's class list is written last and marks it as complete."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self, scores: DataFrame, class_lists: Mapping[str, Sequence[str]]
    ) -> None:
        """Overwrite only the partitions of the models in `class_lists` with their rows from `scores`."""
        scores = scores.filter(F.col("model_name").isin(*class_lists))
        writer = scores.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("model_name").parquet(self._folder.path)
        for model, classes in class_lists.items():
            # A partition that survived the dynamic overwrite is stale: its model no longer has any scores.
            if self._folder.has(_class_list_path(model)):
                empty_df = scores.drop("model_name").limit(0)
                empty_df.write.mode("overwrite").parquet(
                    f"{self._folder.path}/{model_partition_dir(model)}"
                )
            self._folder.write_json(_class_list_path(model), list(classes))

    def class_lists(self, models: Sequence[str]) -> dict[str, list[str]]:
        """Return the class list that corresponds to each model's stored scores."""
        self._require(models)
        return {
            model: self._folder.read_json(_class_list_path(model)) for model in models
        }

    def read(self, models: Sequence[str]) -> DataFrame:
        """Read the stored scores of `models` into one DataFrame."""
        self._require(models)
        scores = self._spark.read.schema(SCORE_SCHEMA).parquet(self._folder.path)
        return scores.filter(F.col("model_name").isin(*models)).select(
            "model_name", "image_id", "passes", "scores"
        )

    def _require(self, models: Sequence[str]) -> None:
        missing = [
            model for model in models if not self._folder.has(_class_list_path(model))
        ]
        if missing:
            raise ValueError(
                f"{self._folder.path} holds no score set for {', '.join(missing)}"
            )
