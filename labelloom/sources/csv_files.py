"""Read and write CSV in the common dialect: UTF-8, doubled inner quotes, preserved whitespace, nulls as empty cells."""

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Cell values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Set lineSep explicitly: with auto-detection, Spark rewrites carriage returns inside quoted cells.
DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {**DIALECT, "emptyValue": ""}


def normalize_nulls(cell: Column) -> Column:
    """Replace values in `NULL_TOKENS` with null."""
    return F.when(~cell.isin(*NULL_TOKENS), cell)


def percent_decode(name: Column) -> Column:
    """Decode a percent-encoded name, preserving literal plus signs."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def source_file_name() -> Column:
    """Return the name of each row's source CSV file, without the extension."""
    return percent_decode(F.regexp_replace("_metadata.file_name", r"\.csv$", ""))


def _has_multiline_cells(lines_df: DataFrame, header_line: str | None) -> bool:
    """Return whether any quoted cell spans multiple lines. The same scan validates that each file has `header_line`."""
    has_header = F.lit(True) if header_line is None else F.col("value") == header_line
    file_stats_df = lines_df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.bool_or(has_header).alias("has_header"),
        F.expr(
            """bool_or(contains(value, '"') and regexp_count(value, '"') % 2 = 1) as spans_lines"""
        ),
    )
    invalid_file, is_multiline = file_stats_df.selectExpr(
        "min(file) filter (where not has_header)", "bool_or(spans_lines)"
    ).first()
    if invalid_file:
        raise ValueError(
            f"{invalid_file} lacks the header {header_line.strip()} of the files beside it"
        )
    return bool(is_multiline)


def read_raw_csv(
    spark: SparkSession,
    path: str | list[str],
    column_names: Sequence[str],
    header: bool = True,
) -> DataFrame:
    """Read CSV files with all columns as strings and empty cells as null.

    With `header`, all files must share the same header, and it must include `column_names`. Otherwise `column_names`
    defines the columns. Large files are split across tasks unless a quoted cell spans multiple lines.
    """
    lines_df = spark.read.text(path, lineSep="\n")
    (first_line,) = lines_df.first() or [""]
    file_columns = (
        next(csv.reader([first_line])) if header and first_line else list(column_names)
    )
    if missing := [name for name in column_names if name not in file_columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    is_multiline = _has_multiline_cells(lines_df, first_line if header else None)
    reader = spark.read.options(
        **DIALECT,
        header=header,
        multiLine=is_multiline,
        enforceSchema=False,
        mode="FAILFAST",
    )
    schema = ", ".join(f"`{name}` string" for name in file_columns)
    if not first_line.endswith("\r") or first_line.count('"') % 2:
        return reader.schema(schema).csv(path)

    # CRLF files leave a carriage return on blank lines and on every unquoted last cell, including the header's.
    last_column = (
        f"`{file_columns[-1]}`"
        if first_line.endswith('"\r')
        else f"`{file_columns[-1]}\r`"
    )
    raw_df = (
        reader.option("comment", "\r")
        .schema(schema.replace(f"`{file_columns[-1]}`", last_column))
        .csv(path)
    )
    return raw_df.withColumn(
        file_columns[-1],
        F.nullif(F.regexp_replace(last_column, r"\r\z", ""), F.lit("")),
    )


def parse_cell(name: str, data_type: str, keep_text: bool = False) -> Column:
    """Cast column `name` to `data_type`, converting null tokens to null.

    With `keep_text`, string columns are kept verbatim and are never null.
    """
    if keep_text and data_type == "string":
        return F.coalesce(name, F.lit("")).alias(name)
    return normalize_nulls(F.col(name)).cast(data_type).alias(name)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    header: bool = True,
    keep_text: bool = False,
) -> DataFrame:
    """Read `columns` (a name-to-type mapping) from CSV files, parsing each with `parse_cell`."""
    raw_df = read_raw_csv(spark, path, list(columns), header)
    return raw_df.select(
        [parse_cell(name, data_type, keep_text) for name, data_type in columns.items()]
    )


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite `path` with `df` as CSV part files. Sorted input keeps its order when the parts are ordered by name."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS, header=header).csv(path)
