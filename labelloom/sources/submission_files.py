"""Submissions as CSV with the header `image_id,labels`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.operators.ordering import add_row_number_by_block
from labelloom.session import materialise
from labelloom.sources.csv_files import (
    WRITE_OPTIONS,
    read_raw_csv,
    source_file_name,
    percent_decode,
    write_csv,
)
from labelloom.sources.part_joiner import concat_part_files
from labelloom.sources.storage import Folder

SUBMISSION_COLUMNS = ("image_id", "labels")
HEADER = ",".join(SUBMISSION_COLUMNS) + "\n"


def write_submission(lines: DataFrame, path: str, order: str = "row_no") -> DataFrame:
    """Write `lines` as CSV part files globally sorted by `order`, and return them materialised for reuse."""
    lines = materialise(lines)
    write_csv(lines.orderBy(order, "image_id").select(*SUBMISSION_COLUMNS), path)
    return lines


def export_single_files(submissions: DataFrame, output_dir: str) -> list[str]:
    """Write a single `<file_name>.csv` per `file_name`, sorted by `row_no`, and return the paths.

    Executors sort the rows and write headerless part files in parallel. An upload requires a single file, so one task
    per file then concatenates the header and the parts. The driver only renames the results.
    """
    spark = submissions.sparkSession
    folder, names = Folder(spark, output_dir), []
    # Materialise first: range partitioning samples the input, so the sort reads it twice.
    lines = materialise(submissions.select("file_name", "row_no", *SUBMISSION_COLUMNS))
    sorted_lines = lines.orderBy("file_name", "row_no", "image_id").select(
        "file_name", *SUBMISSION_COLUMNS
    )
    with folder.staging() as staging:
        sorted_lines.write.options(**WRITE_OPTIONS, header=False).partitionBy(
            "file_name"
        ).csv(f"{folder.path}/{staging}")
        for merged_file in concat_part_files(
            spark, folder, folder.find(f"{staging}/file_name=*/part-*"), HEADER
        ):
            names.append(merged_file.split("/")[1].removeprefix("file_name=") + ".csv")
            folder.publish(merged_file, names[-1])
    return [f"{folder.path}/{name}" for name in names]


def export_submission(lines: DataFrame, output_dir: str) -> str:
    """Write `lines` as the one file `submission.csv`, which has its header even without lines, and return the path."""
    folder = Folder(lines.sparkSession, output_dir)
    if not export_single_files(
        lines.withColumn("file_name", F.lit("submission")), output_dir
    ):
        folder.write_file("submission.csv", HEADER.encode())
    return f"{folder.path}/submission.csv"


def read_submission_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read the part files that `write_submission` wrote to `path`, adding a `row_no` that preserves row order."""
    block_key = F.struct(
        F.length("_metadata.file_name"),
        "_metadata.file_name",
        "_metadata.file_block_start",
    ).alias("part")
    lines = read_raw_csv(spark, path, SUBMISSION_COLUMNS).select(
        block_key, *SUBMISSION_COLUMNS
    )
    return add_row_number_by_block(lines, "part", "row_no")


def read_submission_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read submission records as raw strings, adding their `file_name` and 1-based `line_no`."""
    file_name = percent_decode(
        source_file_name()
    )  # The export escapes characters that are invalid in file names.
    records = read_raw_csv(spark, paths, SUBMISSION_COLUMNS).select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        *SUBMISSION_COLUMNS,
    )
    numbered = add_row_number_by_block(records, "split", "place", within=["file_name"])
    return numbered.selectExpr(
        "file_name", "place + 1 as line_no", *SUBMISSION_COLUMNS
    ).fillna("")
