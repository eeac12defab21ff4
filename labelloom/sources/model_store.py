"""Model persistence: `model_heads` table rows, training checkpoints and exported backbones."""

import hashlib
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime, timezone
from types import MappingProxyType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.numerics.head import MAX_MODEL_BYTES, Head, get_class_blocks
from labelloom.session import run_in_parallel
from labelloom.sources.storage import MARK_SUCCESS, Folder
from labelloom.sources.tables import ddl_to_arrow_schema, get_table_schema, table_path

CHECKPOINT_SCHEMA = f"""{get_table_schema("model_heads")}, block int, threshold double,
    history array<struct<iteration: int, epoch: int, step: int, val_loss: double, threshold: double, score: double,
                         figures: map<string, double>, trainer: string, always_save: boolean, saved: boolean,
                         best_score: double, logged_at: timestamp_ntz>>"""
PER_CLASS_COLUMNS = ("classes", "weights", "bias", "thresholds")
LOG_SCHEMA = f"{get_table_schema('validation_log')}, epoch int, threshold double, figures map<string, double>"
OPTIMISER_SCHEMA = "block int, values binary, slot int"

# By default Parquet checks its buffer sizes only every 100 rows, which is too late for multi-megabyte rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
    **MARK_SUCCESS,
}
BYTES_PER_TASK = 32 << 20

# Maps N x 3 x size x size network input to N x features.
Backbone = Callable[[np.ndarray], np.ndarray]


class TrainingProgress(NamedTuple):
    """Position in a training run: `iteration` is the global step, and `step` is the step within the current `epoch`."""

    iteration: int = 0
    epoch: int = 0
    step: int = 0


class ValidationMetrics(NamedTuple):
    """Metrics from one validation. `score` drives model selection; the extra metrics in `figures` are only logged."""

    val_loss: float | None
    threshold: float
    score: float
    figures: Mapping[str, float | None] = MappingProxyType({})


class Validation(NamedTuple):
    """One entry in a run's validation history. `saved` means its head became the run's best model."""

    iteration: int
    epoch: int
    step: int
    val_loss: float | None
    threshold: float
    score: float
    figures: dict[str, float | None]
    trainer: str
    always_save: bool
    saved: bool
    best_score: float
    logged_at: datetime

    @classmethod
    def after(
        cls,
        history: Sequence["Validation"],
        progress: TrainingProgress,
        metrics: ValidationMetrics,
        trainer: str,
        always_save: bool,
    ) -> "Validation":
        """Create the next entry for `history`.

        The first entry sets the baseline score. Later ones are saved on a strictly higher score or with `always_save`.
        """
        saved = bool(history) and (
            always_save or metrics.score > history[-1].best_score
        )
        best_score = metrics.score if saved or not history else history[-1].best_score
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        return cls(
            *progress,
            *metrics._replace(figures=dict(metrics.figures)),
            trainer,
            always_save,
            saved,
            best_score,
            now,
        )

    @property
    def progress(self) -> TrainingProgress:
        """The training progress at the time of this validation."""
        return TrainingProgress(self.iteration, self.epoch, self.step)

    def describe(self) -> str:
        """Format this validation as a log line."""
        metrics = {
            "score": self.score,
            "val_loss": self.val_loss,
            "threshold": self.threshold,
            **self.figures,
        }
        summary = ", ".join(
            f"{name} {value:.4f}"
            for name, value in metrics.items()
            if value is not None
        )
        return (
            f"epoch {self.epoch}, step {self.step}: {summary}{', saved' * self.saved}"
        )


class Checkpoint(NamedTuple):
    """A model head and the validation history up to and including its own validation."""

    head: Head
    history: Sequence[Validation] = ()


def _require_models(requested: Sequence[str], available: Sequence[str]) -> None:
    unknown = [name for name in requested if name not in available]
    if unknown or not requested:
        raise ValueError(
            f"unknown model {', '.join(unknown)}" if unknown else "no model given"
        )


def load_class_lists(
    heads_df: DataFrame, models: Sequence[str] | None = None
) -> dict[str, list[str]]:
    """Map each of `models` (default: all) to its classes in output order. Raise ValueError for unknown models."""
    if models is None:
        return dict(heads_df.select("model_name", "classes").collect())
    classes_by_model = dict(
        heads_df.filter(F.col("model_name").isin(*models))
        .select("model_name", "classes")
        .collect()
    )
    _require_models(models, list(classes_by_model))
    return {name: classes_by_model[name] for name in models}


def _head_from_blocks(blocks: pa.Table, **head_kwargs) -> Head:
    """Build a head by concatenating class blocks in row order. `blocks` uses the `model_heads` schema."""
    first_row = blocks.drop_columns(list(PER_CLASS_COLUMNS)).slice(0, 1).to_pylist()[0]
    classes, weights, bias = (
        pc.list_flatten(blocks[name], recursive=True)
        for name in ("classes", "weights", "bias")
    )
    layer = np.empty(
        (len(first_row["count_weights"]) + 1, len(classes) + 1), np.float32
    )
    layer[:-1, :-1] = weights.to_numpy().reshape(len(classes), len(layer) - 1).T
    layer[-1, :-1], layer[:, -1] = bias.to_numpy(), [
        *first_row["count_weights"],
        first_row["count_bias"],
    ]
    metadata = (
        first_row[column] for column in ("model_name", "cls_type", "activation")
    )
    return Head(*metadata, tuple(classes.to_pylist()), layer, **head_kwargs)


def _history_from_blocks(blocks: pa.Table) -> list[Validation]:
    entries = pc.list_flatten(blocks["history"][:1]).to_pylist()
    return [
        Validation(**entry | {"figures": dict(entry["figures"])}) for entry in entries
    ]


def _make_head_column_builder(head: Head) -> Callable[[slice, np.ndarray], dict]:
    """Return a closure that builds the `model_heads` columns for a slice of classes. It does not capture the layer."""
    metadata = {
        "model_name": head.name,
        "cls_type": head.cls_type,
        "activation": head.activation,
    }
    classes, threshold = head.classes, head.threshold

    def build_columns(class_slice: slice, layer: np.ndarray) -> dict:
        class_params = layer[:, :-1][:, class_slice].T.astype(np.float32, order="C")
        count_params = layer[:, -1].astype(np.float32)
        per_class = (
            classes[class_slice],
            list(class_params[:, :-1]),
            class_params[:, -1].copy(),
            [threshold] * len(class_params),
        )
        return dict(
            zip(PER_CLASS_COLUMNS, per_class),
            **metadata,
            count_weights=count_params[:-1],
            count_bias=count_params[-1],
        )

    return build_columns


def _create_single_partition_df(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, ddl_to_arrow_schema(schema)), schema
    ).coalesce(1)


def build_class_block_df(
    spark: SparkSession,
    layer: np.ndarray,
    build_row: Callable[[int, slice, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Build a DataFrame with one row per class block of `layer`, using `build_row(block_id, class_slice, layer)`."""
    blocks = get_class_blocks(layer.shape)
    if len(blocks) == 1:
        return spark.createDataFrame(
            pa.table(build_row(0, blocks[0], layer)), schema
        ).coalesce(1)
    broadcast_layer = spark.sparkContext.broadcast(layer)

    def build_block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_row(block_id, blocks[block_id], broadcast_layer.value)
            for batch in batches
            for block_id in batch["id"].to_pylist()
        )

    return spark.range(
        len(blocks), numPartitions=layer.nbytes // BYTES_PER_TASK + 1
    ).mapInArrow(build_block_rows, schema)


def head_to_df(spark: SparkSession, head: Head) -> DataFrame:
    """Convert a head to a single-row DataFrame with the `model_heads` schema."""
    return _create_single_partition_df(
        spark,
        [_make_head_column_builder(head)(slice(None), head.layer)],
        get_table_schema("model_heads"),
    )


def load_head(heads_df: DataFrame, model_name: str) -> Head:
    """The head of `model` from a table in the layout of `model_heads`. An unknown model is refused."""
    head_table = heads_df.filter(F.col("model_name") == model_name).toArrow()
    _require_models([model_name], head_table["model_name"].to_pylist())
    return _head_from_blocks(head_table.slice(0, 1))


class SerializedBackbone(NamedTuple):
    """A broadcast ONNX backbone that tasks call to load the model. `digest` changes whenever any weight does."""

    name: str
    digest: str
    exported: Broadcast

    def __call__(self) -> Backbone:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(self.exported.value, options)
        model_input = session.get_inputs()[0]

        def extract_pooled_features(images: np.ndarray) -> np.ndarray:
            batches = images[:, None] if model_input.shape[:1] == [1] else [images]
            feature_maps = np.concatenate(
                [session.run(None, {model_input.name: batch})[0] for batch in batches]
            )
            return feature_maps.reshape(*feature_maps.shape[:2], -1).mean(axis=2)

        return extract_pooled_features


def load_backbone(backbones_df: DataFrame, name: str) -> SerializedBackbone:
    """Load backbone `name` from `network_bodies` and broadcast it. Its feature maps are global-average-pooled.

    Raise ValueError if the backbone is unknown or too large to broadcast.
    """
    onnx_within_limit = F.when(F.octet_length("onnx") <= MAX_MODEL_BYTES, F.col("onnx"))
    row = (
        backbones_df.filter(F.col("body_name") == name)
        .select(onnx_within_limit)
        .first()
    )
    if row is None or row[0] is None:
        raise ValueError(
            f"unknown body {name}"
            if row is None
            else f"body {name} is too large to send to every task"
        )
    onnx_bytes = bytes(row[0])
    return SerializedBackbone(
        name,
        hashlib.sha256(onnx_bytes).hexdigest(),
        backbones_df.sparkSession.sparkContext.broadcast(onnx_bytes),
    )


class ModelStore:
    """Storage for one training run: a checkpoint table per validation, the optimiser state and `validation_log`.

    Heads and optimiser state are stored as one row per class block, so row size does not grow with the number of
    classes. Each row of a head uses the `model_heads` schema and holds only that block's classes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._own_state: str | None = None

    def save(
        self, checkpoint: Checkpoint, optimiser_state: DataFrame | None = None
    ) -> None:
        """Save a checkpoint and overwrite the log from its history, so an interrupted run cannot duplicate log rows.

        The head is written last and commits the checkpoint. This run's previous optimiser state is then discarded.
        """
        head = checkpoint.head
        history = [entry._asdict() for entry in checkpoint.history]
        iteration = history[-1]["iteration"] if history else 0
        root = self._folder.path
        run_columns = {"run_id": zlib.crc32(root.encode())}
        state_name = self._name(iteration, "optimiser")
        log_df = _create_single_partition_df(
            self.spark, [run_columns | entry for entry in history], LOG_SCHEMA
        )
        writes = [
            lambda: log_df.write.mode("overwrite").parquet(
                table_path(root, "validation_log")
            )
        ]
        if optimiser_state is not None:
            writes.append(lambda: self._write(optimiser_state, state_name))
        run_in_parallel(self.spark, *writes)

        build_columns = _make_head_column_builder(head)
        arrow_schema = ddl_to_arrow_schema(CHECKPOINT_SCHEMA)
        shared_columns = {"threshold": head.threshold, "history": history}

        def build_row(
            block_id: int, class_slice: slice, layer: np.ndarray
        ) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [
                    {
                        "block": block_id,
                        **build_columns(class_slice, layer),
                        **shared_columns,
                    }
                ],
                arrow_schema,
            )

        self._write(
            build_class_block_df(self.spark, head.layer, build_row, CHECKPOINT_SCHEMA),
            self._name(iteration),
        )
        if self._own_state not in (None, state_name):
            self._folder.discard(self._own_state)
        self._own_state = None if optimiser_state is None else state_name

    def checkpoints(self) -> DataFrame:
        """Return one row per committed checkpoint, with its class blocks merged into the full head."""
        blocks_df = self._read(self._folder.finished_writes("step-*"))
        shared_columns = [
            name
            for name in blocks_df.columns
            if name not in ("block", *PER_CLASS_COLUMNS)
        ]
        sorted_blocks = F.sort_array(
            F.collect_list(F.struct("block", *PER_CLASS_COLUMNS))
        )
        return blocks_df.groupBy(
            F.try_element_at("history", F.lit(-1))["iteration"].alias("iteration")
        ).agg(
            *(F.flatten(sorted_blocks[name]).alias(name) for name in PER_CLASS_COLUMNS),
            *(F.any_value(name).alias(name) for name in shared_columns),
        )

    def latest(self) -> Checkpoint | None:
        """Load the latest committed checkpoint, or return None if there is none."""
        checkpoint_names = self._folder.finished_writes("step-*")
        return self._load(checkpoint_names[-1]) if checkpoint_names else None

    def history(self) -> list[Validation]:
        """Return the full validation history without reading any head weights."""
        history_df = (
            self._read(self._folder.finished_writes("step-*")[-1:])
            .filter("block = 0")
            .select("history")
        )
        return _history_from_blocks(history_df.toArrow())

    def optimiser_state(self, iteration: int) -> DataFrame:
        """Read the optimiser state of the latest checkpoint, given its `iteration`. Later saves will not discard it."""
        self._own_state = None
        path = f"{self._folder.path}/{self._name(iteration, 'optimiser')}"
        return self.spark.read.schema(OPTIMISER_SCHEMA).parquet(path)

    def best(self) -> Head:
        """Load the head to use for inference: the latest one marked `saved`, falling back to the initial one.

        Raise ValueError if the store has no checkpoints.
        """
        return self._load(self._best_name()).head

    def best_by_class(self) -> DataFrame:
        """Return the `best` head as one row per class, with its count output and `validation`.

        The result is empty if the store has no checkpoints.
        """
        blocks_df = self._read(
            [self._best_name()] if self._folder.finished_writes("step-*") else []
        )
        block_size = blocks_df.agg(F.max(F.size("classes"))).first()[0] or 0
        exploded_classes = F.posexplode(
            F.arrays_zip("classes", "weights", "bias")
        ).alias("place", "own")
        return blocks_df.select("*", exploded_classes).select(
            F.col("own.classes").alias("label_code"),
            (F.col("block") * block_size + F.col("place")).alias("class_idx"),
            "own.weights",
            "own.bias",
            "count_weights",
            "count_bias",
            F.try_element_at("history", F.lit(-1)).alias("validation"),
        )

    @staticmethod
    def _name(iteration: int, prefix: str = "step") -> str:
        return f"{prefix}-{iteration:06d}"

    def _best_name(self) -> str:
        if not self._folder.finished_writes("step-*"):
            raise ValueError(f"{self._folder.path} holds no saved model")
        return self._name(
            max((entry.iteration for entry in self.history() if entry.saved), default=0)
        )

    def _write(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").options(**LARGE_ROW_WRITE_OPTIONS).parquet(
            f"{self._folder.path}/{name}"
        )

    def _read(self, names: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(CHECKPOINT_SCHEMA).parquet(
            *(f"{self._folder.path}/{name}" for name in names)
        )

    def _load(self, name: str) -> Checkpoint:
        blocks = self._read([name]).toArrow().sort_by("block")
        return Checkpoint(
            _head_from_blocks(blocks, threshold=blocks["threshold"][0].as_py()),
            _history_from_blocks(blocks),
        )
