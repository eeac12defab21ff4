"""An index over an image table that lets tasks fetch individual images instead of joining against their bytes.

Each entry maps a `file_path` to its location (Parquet file `stored_in`, row `stored_row`), its content `digest` and its
decode error (`fault`), if any. Entries are only a few dozen bytes, so they are joined, sampled and shuffled instead of
the images. A task that needs an image then reads only the Parquet page containing it.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.text import IMAGE_EXTENSION
from labelloom.session import materialise
from labelloom.sizing import compute_num_tasks
from labelloom.sources.growing_table import AppendOnlyTable
from labelloom.sources.java_functions import register_java_udf
from labelloom.sources.picture_decoder import decode_pictures

# An entry stays valid as long as its Parquet file's path, size and modification time are unchanged.
FILE_VERSION_COLUMNS = ["stored_in", "stored_bytes", "stored_at"]
ROW_LOCATION_COLUMNS = ["stored_in", "stored_row"]
ENTRY_SCHEMA = """file_path string, stored_in string, stored_bytes bigint, stored_at timestamp, stored_row bigint,
    digest binary, fault string"""
FETCHES_PER_TASK = 4096


def index_pictures(spark: SparkSession, table: str, index_dir: str) -> DataFrame:
    """Return index entries for all JPEG files in the Parquet table at `table`, saving them in `index_dir` for reuse.

    The first run decodes every image in the task that reads it. Later runs are incremental: they read only new or
    rewritten Parquet files and decode only images whose content is not yet indexed.
    """
    index = AppendOnlyTable(spark, index_dir, ENTRY_SCHEMA)
    if index.is_empty():
        index.append(_with_decode_error(_scan(spark, table)))
        return index.read().select(
            "file_path", *ROW_LOCATION_COLUMNS, "digest", "fault"
        )
    current_files_df = materialise(
        _scan(spark, table).select(FILE_VERSION_COLUMNS).distinct()
    )
    changed_files = current_files_df.join(
        index.read().select(FILE_VERSION_COLUMNS).distinct(),
        FILE_VERSION_COLUMNS,
        "left_anti",
    ).collect()
    if changed_files:
        scanned_df = _scan(
            spark, *(unquote(row.stored_in) for row in changed_files)
        ).drop("content")
        known_digests_df = (
            index.read()
            .select("digest", "fault", F.lit(True).alias("known"))
            .distinct()
        )
        new_entries_df = materialise(
            scanned_df.join(known_digests_df, "digest", "left")
        )
        to_decode_df = repartition_by_location(
            new_entries_df.filter("known is null").drop("fault")
        )
        index.append(
            new_entries_df.filter("known").unionByName(
                _with_decode_error(
                    to_decode_df.withColumn("content", fetch_content(spark))
                )
            )
        )
    # Deduplicate, because two runs sharing the index may have appended the same entry.
    entries_df = (
        index.read()
        .join(current_files_df, FILE_VERSION_COLUMNS, "left_semi")
        .dropDuplicates(["file_path"])
    )
    return entries_df.select("file_path", *ROW_LOCATION_COLUMNS, "digest", "fault")


def repartition_by_location(entries_df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Range-partition and sort materialised entries so each task reads an even, contiguous range of the image table.

    `tie_breakers` let one image's rows span several partitions, which avoids skew from heavily sampled images.
    """
    sort_columns = [*ROW_LOCATION_COLUMNS, *tie_breakers]
    num_partitions = compute_num_tasks(
        entries_df.sparkSession, entries_df.count(), FETCHES_PER_TASK
    )
    return entries_df.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)


def fetch_content(spark: SparkSession) -> Column:
    """Fetch the image bytes at each row's `stored_in` and `stored_row`. Fastest after `repartition_by_location`."""
    return register_java_udf(spark, "ContentReader", "binary", opens_files=True)(
        *ROW_LOCATION_COLUMNS
    )


def is_new_picture(spark: SparkSession) -> Column:
    """Flag rows that start a partition or differ from the previous row in `stored_in` or `stored_row`."""
    return register_java_udf(spark, "RunOpener", "boolean", in_row_order=True)(
        F.monotonically_increasing_id(), *ROW_LOCATION_COLUMNS
    )


def fetch_files(paths: DataFrame, table: str) -> DataFrame:
    """Fetch `file_path` and `content` from `table` for the JPEG files in `paths`, without needing a saved index."""
    locations_df = (
        _scan(paths.sparkSession, table)
        .select("file_path", *ROW_LOCATION_COLUMNS)
        .join(paths, "file_path", "left_semi")
    )
    return repartition_by_location(materialise(locations_df)).select(
        "file_path", fetch_content(paths.sparkSession).alias("content")
    )


def _scan(spark: SparkSession, *paths: str) -> DataFrame:
    files_df = spark.read.schema("file_path string, content binary").parquet(*paths)
    return files_df.filter(F.col("file_path").endswith(IMAGE_EXTENSION)).selectExpr(
        "file_path",
        "_metadata.file_path as stored_in",
        "_metadata.file_size as stored_bytes",
        "_metadata.file_modification_time as stored_at",
        "_metadata.row_index as stored_row",
        "unhex(sha2(content, 256)) as digest",
        "content",
    )


def _with_decode_error(files_df: DataFrame) -> DataFrame:
    return decode_pictures(files_df, max_side=0).select(
        *files_df.drop("content").columns, "fault"
    )
