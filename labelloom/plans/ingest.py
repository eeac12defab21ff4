"""Ingestion jobs for CSV files, image folders and score matrices.

Imports never overwrite an input table: `import_picture_folders` appends, and the others fail if the table exists.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.text import IMAGE_EXTENSION, extract_folder, extract_image_id
from labelloom.operators.ordering import (
    add_row_number_by_block,
    add_row_number_by_columns,
)
from labelloom.session import materialise
from labelloom.sources.csv_files import parse_cell, read_raw_csv, source_file_name
from labelloom.sources.model_store import load_class_lists
from labelloom.sources.picture_decoder import decode_pictures
from labelloom.sources.picture_folders import (
    PICTURE_TABLE_WRITE_OPTIONS,
    list_picture_folders,
    picture_folders,
    read_listed_files,
    read_picture_folders,
)
from labelloom.sources.picture_index import fetch_files
from labelloom.sources.score_matrix import read_score_matrix
from labelloom.sources.score_store import ScoreStore
from labelloom.sources.tables import (
    COLUMNS,
    has_table,
    read_table,
    get_table_schema,
    table_path,
)

# Mapping from table column to source CSV column, per table.
CSV_COLUMNS = {
    "human_labels": {
        "image_id": "ImageID",
        "origin": "Source",
        "label_name": "LabelName",
        "confidence": "Confidence",
    },
    "machine_labels": {
        "image_id": "ImageID",
        "label_name": "LabelName",
        "confidence": "Confidence",
    },
    "trainable_classes": {"label_code": "label_code"},
    "class_descriptions": {"label_code": "label_code", "description": "description"},
    "tuning_labels": {"image_id": "image_id", "labels": "labels"},
    "sample_submission": {"image_id": "image_id", "labels": "labels"},
    "submissions": {"image_id": "image_id", "labels": "labels"},
}
HEADERLESS_TABLES = ("tuning_labels",)
FREE_TEXT_TABLES = ("class_descriptions", "submissions")


def _add_table(df: DataFrame, data_dir: str, table: str) -> DataFrame:
    df.select(*COLUMNS[table]).write.parquet(table_path(data_dir, table))
    return read_table(df.sparkSession, data_dir, table)


def import_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    csv_path: str,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load CSV files as an input table.

    `columns` overrides the default mapping from table column to CSV header. `row_no` is the row's position across the
    files, sorted by name, and `file_name` is the source file name without its extension.
    """
    if table not in CSV_COLUMNS:
        raise ValueError(
            f"{table!r} is not delivered as CSV; choose from {', '.join(CSV_COLUMNS)}"
        )
    column_mapping = {**CSV_COLUMNS[table], **(columns or {})}
    column_types = COLUMNS[table]
    raw_df = read_raw_csv(
        spark,
        csv_path,
        list(column_mapping.values()),
        header=table not in HEADERLESS_TABLES,
    )
    parsed_df = raw_df.select(
        *(
            parse_cell(source, column_types[name], table in FREE_TEXT_TABLES).alias(
                name
            )
            for name, source in column_mapping.items()
        ),
        source_file_name().alias("file_name"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
    )
    if "row_no" in column_types:
        parsed_df = add_row_number_by_block(parsed_df, "split", "row_no")
    return _add_table(parsed_df, data_dir, table)


def import_pictures(
    spark: SparkSession, data_dir: str, *, folders: Sequence[str]
) -> DataFrame:
    """Load the files in the `train` and `test` image folders into the `image_files` table."""
    return _add_table(read_picture_folders(spark, *folders), data_dir, "image_files")


def _check_files_unchanged(modified_files: DataFrame, table: str) -> None:
    """Raise ValueError if any file with a changed modification time differs in content from its stored copy."""
    if not modified_files.isEmpty():
        file_versions = read_listed_files(modified_files), fetch_files(
            modified_files.select("file_path"), table
        )
        source_hashes, stored_hashes = (
            files.select("file_path", F.sha2("content", 256)) for files in file_versions
        )
        if mismatch := source_hashes.subtract(stored_hashes).first():
            raise ValueError(
                f"{mismatch.file_path} differs from the one in {table}; import into a new data folder"
            )


def import_picture_folders(
    spark: SparkSession, data_dir: str, *, root: str
) -> DataFrame:
    """Load JPEG files from the folders under `root` into `image_files`, and return metadata for every stored file.

    Files are stored byte for byte, including empty or unreadable ones. Reruns are incremental: only new files are
    read and appended. If a stored file's content has changed, the import fails and leaves the table unchanged.
    """
    target_path = table_path(data_dir, "image_files")
    existing_files = spark.read.schema(get_table_schema("image_files")).parquet(
        *[target_path] * has_table(spark, data_dir, "image_files")
    )
    listing = list_picture_folders(
        spark, *picture_folders(spark, root), ending=IMAGE_EXTENSION
    )
    stored_mtimes = existing_files.selectExpr("file_path", "modified_at as stored_at")
    listing = materialise(listing.join(stored_mtimes, "file_path", "left"))
    _check_files_unchanged(listing.filter("stored_at != modified_at"), target_path)
    read_listed_files(listing.filter("stored_at is null")).write.mode("append").options(
        **PICTURE_TABLE_WRITE_OPTIONS
    ).parquet(target_path)
    stored_files = read_table(spark, data_dir, "image_files").select(
        "file_path",
        extract_folder().alias("folder"),
        extract_image_id().alias("image_id"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.md5("content").alias("content_md5"),
        "content",
    )
    return decode_pictures(stored_files, max_side=0).select(
        *stored_files.columns[:-1], F.isnull("fault").alias("readable")
    )


def import_scores(
    spark: SparkSession, data_dir: str, output_dir: str, *, model: str, matrix_path: str
) -> DataFrame:
    """Import a model's `.npy` score matrix (one row per test image, in sample submission order) for ensembling.

    All-NaN rows mark images without scores and are skipped.
    """
    classes = load_class_lists(read_table(spark, data_dir, "model_heads"), [model])[
        model
    ]
    test_images = read_table(spark, data_dir, "sample_submission").drop("labels")
    matrix = read_score_matrix(spark, matrix_path, test_images.count(), len(classes))
    scored_images = matrix.filter("scores is not null").join(
        add_row_number_by_columns(test_images, ["row_no"], "ordinal"), "ordinal"
    )
    scores = scored_images.select(
        F.lit(model).alias("model_name"),
        "image_id",
        F.lit(None).cast("int").alias("passes"),
        "scores",
    )
    store = ScoreStore(spark, f"{output_dir}/scores")
    store.write(scores, {model: classes})
    return store.read([model])
