"""Parallel reads and writes of score matrices in NumPy's `.npy` format, split by row range.

Rows have a fixed width, so every range has a known byte offset. An all-NaN row represents an image without scores.
"""

import io
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.arrays import constant_lookup
from labelloom.numerics.batches import from_matrix, to_matrix
from labelloom.sources.part_joiner import concat_files
from labelloom.sources.storage import Folder, task_file_system

BYTES_PER_TASK = 1 << 25
FILE_NAME = "pred.npy"
WRITTEN_NUMBER = np.dtype("<f4")


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = task_file_system(uri)
    return fs.open_input_file(path)


def _rows_per_task(classes: int, number: np.dtype) -> int:
    return max(1, BYTES_PER_TASK // max(classes * number.itemsize, 1))


def _build_npy_header(rows: int, classes: int) -> bytes:
    header = io.BytesIO()
    metadata = {
        "descr": WRITTEN_NUMBER.str,
        "fortran_order": False,
        "shape": (rows, classes),
    }
    np.lib.format.write_array_header_1_0(header, metadata)
    return header.getvalue()


class _Matrix(NamedTuple):
    """A `.npy` file with a validated header, described by its URI, data offset, dtype and column count."""

    uri: str
    offset: int
    number: np.dtype
    classes: int

    @classmethod
    def at(cls, spark: SparkSession, path: str, rows: int, classes: int) -> "_Matrix":
        if not Folder(spark, path).has(""):
            raise ValueError(f"there is no score matrix {path}")
        with _open_input_file(uri := Folder(spark, path).uri) as file:
            np.lib.format.read_magic(file)
            shape, fortran_order, dtype = np.lib.format.read_array_header_1_0(file)
            if shape != (rows, classes) or fortran_order or dtype.kind != "f":
                raise ValueError(
                    f"{path} should hold {rows} x {classes} floats row by row, not {shape} of {dtype}"
                )
            return cls(uri, file.tell(), dtype, classes)

    def read(self, first: int, count: int) -> np.ndarray:
        row_bytes = self.classes * self.number.itemsize
        with _open_input_file(self.uri) as file:
            content = file.read_at(count * row_bytes, self.offset + first * row_bytes)
        return np.frombuffer(content, self.number).reshape(count, self.classes)


def read_mean_scores(
    spark: SparkSession, paths: Sequence[str], rows: int, classes: int
) -> DataFrame:
    """Return each row's `ordinal` and mean `scores` across the files, which must be accessible to all executors.

    Each task reads the same range of every file, so there is no shuffle. All-NaN rows are excluded from the mean, and
    `scores` is null if the row is all-NaN in every file. Raises `ValueError` for a missing file or a shape mismatch.
    """
    matrices = [_Matrix.at(spark, path, rows, classes) for path in paths]
    range_size = _rows_per_task(classes, np.dtype(np.float64))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            offsets = np.arange(min(range_size, rows - start))
            sums = np.zeros((len(offsets), classes))
            counts = np.zeros((len(offsets), 1))
            for scores in (matrix.read(start, len(offsets)) for matrix in matrices):
                is_scored = ~np.isnan(scores).all(axis=1, keepdims=True)
                np.add(sums, scores, out=sums, where=is_scored)
                counts += is_scored
            means = from_matrix(sums / np.maximum(counts, 1)).take(
                pa.array(offsets, mask=counts[:, 0] == 0)
            )
            yield pa.record_batch({"ordinal": start + offsets, "scores": means})

    range_starts = spark.range(
        0, rows, range_size, numPartitions=rows // range_size + 1
    )
    return range_starts.mapInArrow(read_ranges, "ordinal bigint, scores array<double>")


def read_score_matrix(
    spark: SparkSession, path: str, rows: int, classes: int
) -> DataFrame:
    """Read a single score matrix in the format of `read_mean_scores`, with its scores unchanged."""
    return read_mean_scores(spark, [path], rows, classes)


class ScoreMatrices:
    """Per-model score matrices at `<path>/<model>/pred.npy`, each with `rows` rows and one column per class."""

    def __init__(
        self, spark: SparkSession, path: str, rows: int, classes: Mapping[str, int]
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rows, self._classes = rows, dict(classes)
        # Escape dots as well, to prevent path traversal through a model name.
        self._names = {
            model: quote(model, safe="").replace(".", "%2E") for model in classes
        }

    def path_of(self, model: str) -> str:
        """Return the path of a model's matrix."""
        return f"{self._folder.path}/{self._names[model]}/{FILE_NAME}"

    def write(self, scores: DataFrame) -> None:
        """Overwrite each model's file with `scores`, keyed by `model_name` and `matrix_row`. Missing rows become NaN.

        Tasks build and write row ranges of bounded size, without a sort. One task per model then concatenates the
        header and the ranges, and the result atomically replaces the previous file.
        """
        with self._folder.staging() as staging:
            staging_dirs = {
                model: f"{staging}/{index}" for index, model in enumerate(self._classes)
            }
            parts = defaultdict(list)
            for model, _, name in sorted(
                self._write_ranges(scores, staging_dirs).collect()
            ):
                parts[staging_dirs[model]].append(name)
            headers = {
                staging_dirs[model]: _build_npy_header(self._rows, classes)
                for model, classes in self._classes.items()
            }
            merged_files = concat_files(self._spark, self._folder, headers, parts)
            for model, name in self._names.items():
                self._folder.publish(
                    merged_files[staging_dirs[model]], f"{name}/{FILE_NAME}"
                )

    def read(self) -> DataFrame:
        """Read all matrices as rows of `model_name`, `matrix_row` and `scores`."""

        def read_model_scores(model: str) -> DataFrame:
            matrix = read_score_matrix(
                self._spark, self.path_of(model), self._rows, self._classes[model]
            )
            return matrix.select(
                F.lit(model), "ordinal", F.col("scores").cast("array<float>")
            )

        return reduce(DataFrame.union, map(read_model_scores, self._classes)).toDF(
            "model_name", "matrix_row", "scores"
        )

    def _write_ranges(self, scores: DataFrame, parents: Mapping[str, str]) -> DataFrame:
        """Write one part file per model and `range`, and return its `name`, which is unique to the task attempt."""
        root = self._folder.uri
        rows = self._rows
        classes = self._classes
        range_sizes = {
            model: _rows_per_task(count, WRITTEN_NUMBER)
            for model, count in classes.items()
        }

        def write_range(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            model, range_id = (field.as_py() for field in key)
            start = range_id * range_sizes[model]
            group = group.drop_null()
            matrix = np.full(
                (min(range_sizes[model], rows - start), classes[model]),
                np.nan,
                WRITTEN_NUMBER,
            )
            if group.num_rows:
                matrix[group["matrix_row"].to_numpy() - start] = to_matrix(
                    group["scores"].combine_chunks()
                )
            (fs, folder), name = (
                task_file_system(f"{root}/{parents[model]}"),
                f"{range_id}-{uuid.uuid4().hex}",
            )
            fs.create_dir(folder)
            with fs.open_output_stream(f"{folder}/{name}") as stream:
                stream.write(matrix.tobytes())
            return pa.table(
                {"model_name": [model], "range": [range_id], "name": [name]}
            )

        def build_model_ranges(model: str) -> DataFrame:
            range_ids = self._spark.range(
                -(-rows // range_sizes[model]), numPartitions=1
            )
            return range_ids.select(
                F.lit(model).alias("model_name"), F.col("id").alias("range")
            )

        with_range_size = scores.withColumn(
            "step", constant_lookup(range_sizes)(F.col("model_name"))
        ).filter("step is not null")
        with_range_id = with_range_size.selectExpr(
            "model_name",
            "matrix_row div step as range",
            "matrix_row",
            "cast(scores as array<float>) as scores",
        )
        # Add a placeholder row per range so that ranges without any scores are written too.
        all_ranges = with_range_id.unionByName(
            reduce(DataFrame.union, map(build_model_ranges, classes)),
            allowMissingColumns=True,
        )
        output_schema = "model_name string, range bigint, name string"
        return all_ranges.groupBy("model_name", "range").applyInArrow(
            write_range, output_schema
        )
