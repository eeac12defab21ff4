"""Readers for the label and class CSV input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.text import split_codes
from labelloom.sources.csv_files import normalize_nulls, read_csv
from labelloom.sources.tables import COLUMNS, write_table

VERDICT_COLUMNS = {
    name: data_type
    for name, data_type in COLUMNS["human_labels"].items()
    if name != "origin"
}


def load_verdicts(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Load human verdicts from CSV files with headers, overwriting the table `<output_dir>/verdicts`."""
    return write_table(
        read_csv(spark, csv_path, VERDICT_COLUMNS), f"{output_dir}/verdicts"
    )


def read_tuning_labels(spark: SparkSession, csv_path: str) -> DataFrame:
    """Parse the headerless tuning label file into `image_id`, `codes` and the code count `obj_num`."""
    labels_df = read_csv(
        spark, csv_path, COLUMNS["tuning_labels"], header=False, keep_text=True
    )
    codes = split_codes(normalize_nulls(F.col("labels")))
    return labels_df.select("image_id", codes.alias("codes")).withColumn(
        "obj_num", F.size("codes")
    )


def read_class_table(
    spark: SparkSession, classes_path: str, descriptions_path: str
) -> DataFrame:
    """Return one row per class in either file, with a `trainable` flag and the raw and null-normalized description.

    The raw `description_text` differs from `description` when the class name happens to be a null token.
    """
    trainable_df = read_csv(
        spark, classes_path, COLUMNS["trainable_classes"], keep_text=True
    )
    descriptions_df = read_csv(
        spark, descriptions_path, COLUMNS["class_descriptions"], keep_text=True
    )
    return descriptions_df.join(
        trainable_df.withColumn("listed", F.lit(True)), "label_code", "full"
    ).select(
        "label_code",
        F.isnotnull("listed").alias("trainable"),
        F.coalesce("description", F.lit("")).alias("description_text"),
        normalize_nulls(F.col("description")).alias("description"),
    )
