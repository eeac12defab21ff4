"""Schemas and I/O for the input tables, each stored as `<name>.parquet` in a data directory."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelloom.session import run_in_parallel
from labelloom.sources.storage import Folder

COLUMNS = {
    "human_labels": {
        "row_no": "bigint",
        "image_id": "string",
        "origin": "string",
        "label_name": "string",
        "confidence": "int",
    },
    "machine_labels": {
        "image_id": "string",
        "label_name": "string",
        "confidence": "double",
    },
    "trainable_classes": {"label_code": "string"},
    "class_descriptions": {"label_code": "string", "description": "string"},
    "tuning_labels": {"image_id": "string", "labels": "string"},
    "tuning_order": {"image_id": "string", "row_no": "bigint"},
    "sample_submission": {"image_id": "string", "row_no": "bigint", "labels": "string"},
    "submissions": {
        "file_name": "string",
        "row_no": "bigint",
        "image_id": "string",
        "labels": "string",
    },
    "image_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    "scene_files": {"file_path": "string", "content": "binary"},
    "network_bodies": {"body_name": "string", "onnx": "binary"},
    "image_features": {"image_id": "string", "features": "array<float>"},
    "model_heads": {
        "model_name": "string",
        "cls_type": "string",
        "activation": "string",
        "classes": "array<string>",
        "weights": "array<array<float>>",
        "bias": "array<float>",
        "count_weights": "array<float>",
        "count_bias": "float",
        "thresholds": "array<double>",
    },
    "model_outputs": {
        "image_id": "string",
        "model_name": "string",
        "tta_pass": "int",
        "logits": "array<float>",
        "count_output": "float",
        "scored_at": "timestamp_ntz",
    },
    "validation_log": {
        "run_id": "bigint",
        "iteration": "int",
        "trainer": "string",
        "always_save": "boolean",
        "score": "double",
        "val_loss": "double",
        "logged_at": "timestamp_ntz",
    },
}


def get_table_schema(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(get_table_schema(table)).parquet(
        table_path(data_dir, table)
    )


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether an input table exists in the data directory."""
    return Folder(spark, data_dir).has(f"{table}.parquet")


def append_rows(rows: DataFrame, data_dir: str, table: str) -> None:
    """Cast `rows` to the declared schema and append them. The table must be a directory or not exist yet."""
    columns = [rows[name].cast(dtype) for name, dtype in COLUMNS[table].items()]
    rows.select(columns).write.mode("append").parquet(table_path(data_dir, table))


def validate_table_schemas(spark: SparkSession, data_dir: str, *tables: str) -> None:
    """Raise a `ValueError` listing every declared column that is missing or has the wrong type."""
    dfs = run_in_parallel(
        spark,
        *(partial(spark.read.parquet, table_path(data_dir, table)) for table in tables),
    )
    errors = [
        f"{table}.{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for table, actual_types in zip(tables, (dict(df.dtypes) for df in dfs))
        for name, expected_type in COLUMNS[table].items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise ValueError("; ".join(errors))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows`, and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
