"""Train a linear head with full-batch L-BFGS.

Each step aggregates the loss, gradient and curvature over all examples on the cluster, so the fitted head is
independent of partitioning and failed tasks can be retried safely.

Each example has `features`, class indices in `target_idx`, a `target_count` and an optional frequency `weight`.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.functions.losses import COUNT_LOSS_SHARE, POSITIVE_WEIGHT
from labelloom.functions.seeded import DEFAULT_SEED
from labelloom.functions.targets import multi_label_target, single_label_target
from labelloom.numerics.batches import to_coordinates, to_matrix
from labelloom.numerics.head import (
    MAX_MODEL_BYTES,
    Head,
    get_class_blocks,
    to_scores,
    weighted_bce_terms,
)
from labelloom.numerics.lbfgs import LossEvaluation, LbfgsState, minimise
from labelloom.operators.class_blocks import select_backend
from labelloom.operators.heads import rows_per_block
from labelloom.operators.regression import compute_second_moments
from labelloom.session import materialise
from labelloom.sources.model_store import (
    Checkpoint,
    ModelStore,
    ValidationMetrics,
    TrainingProgress,
    Validation,
)

log = logging.getLogger(__name__)

MULTI_LABEL = "multi_label"
SINGLE_LABEL = "single_label"

# Damping, as a fraction of the mean curvature. Keeps steps finite for rare classes and near-constant features.
CURVATURE_FLOOR = 1e-3

# Additive smoothing for the class priors, as a fraction of the mean sample count per class.
PRIOR_SMOOTHING = 0.3

# Each task sends a full gradient, which costs about as much as computing it from this many examples.
MIN_EXAMPLES_PER_TASK = 1024


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. Each epoch runs `steps` steps, each roughly one pass over that epoch's examples.

    `weight_decay` is relative to the per-class loss.
    """

    steps: int = 10
    validate_every: int = 5
    weight_decay: float = 0.0001
    positive_weight: float = POSITIVE_WEIGHT
    weigh_classes: bool = False
    always_save: bool = False
    seed: int = DEFAULT_SEED
    epochs: int = 1

    def __post_init__(self):
        if (
            min(self.validate_every, self.epochs) < 1
            or min(self.steps, self.weight_decay, self.positive_weight) < 0
        ):
            raise ValueError(f"{self} describes no training run")


def get_default_trainer(head: Head) -> str:
    """Return the trainer whose loss matches the head's activation."""
    return MULTI_LABEL if head.activation == "sigmoid" else SINGLE_LABEL


def with_targets(images: DataFrame, head: Head, seed: int) -> DataFrame:
    """Select `features`, `target_idx` and `target_count`.

    A sigmoid head targets all of an image's classes, and a softmax head targets one sampled at random.
    """
    if get_default_trainer(head) == MULTI_LABEL:
        return images.select("features", *multi_label_target())
    sampled_df = images.select("features", *single_label_target(seed, "image_id"))
    return sampled_df.withColumn("target_idx", F.array("target_idx"))


def sample_and_count_labels(draws: DataFrame, seed: int) -> DataFrame:
    """Sample a label for each draw and aggregate duplicates within an epoch, storing their count as `weight`.

    Training on the result is equivalent to training on the draws, but avoids rescoring repeatedly sampled images.
    """
    sampled_df = draws.select(
        "epoch", "image_id", *single_label_target(seed, "epoch", "draw_no")
    )
    counts_df = sampled_df.groupBy(sampled_df.columns).agg(F.count("*").alias("weight"))
    return counts_df.withColumn("target_idx", F.array("target_idx"))


def with_prior_bias(head: Head, label_counts: DataFrame) -> Head:
    """Initialise an untrained single-label head's biases to the class priors and the mean label count.

    `label_counts` is the output of `sample_and_count_labels`. With zero initialisation and thousands of highly
    imbalanced classes, the first steps would be spent learning only these priors.
    """
    agg_exprs = F.sum("weight"), F.sum(F.col("weight") * F.col("target_count"))
    stats = np.array(
        label_counts.groupBy(F.get("target_idx", 0)).agg(*agg_exprs).collect(), np.int64
    ).reshape(-1, 3)
    layer = head.layer.copy()
    total_weight = max(stats[:, 1].sum(), 1)
    relative_freq = (
        np.bincount(stats[:, 0], stats[:, 1], len(head.classes))
        * len(head.classes)
        / total_weight
    )
    layer[-1] = (
        *np.log(relative_freq + PRIOR_SMOOTHING),
        stats[:, 2].sum() / total_weight,
    )
    return replace(head, layer=layer)


def materialise_examples(examples: DataFrame, max_examples: int) -> DataFrame:
    """Repartition and materialise the examples for reuse across steps.

    `max_examples` is an upper bound on the row count, used to size partitions so that each amortises the cost of
    sending its gradient.
    """
    num_tasks = min(
        examples.sparkSession.sparkContext.defaultParallelism,
        math.ceil(max_examples / MIN_EXAMPLES_PER_TASK),
    )
    return materialise(examples.repartition(max(num_tasks, 1)))


@dataclass(frozen=True)
class _Loss:
    """Training loss computed as a sum over tasks. `shares` scales the summed class and count losses to their means."""

    trainer: str
    positive_weight: float
    class_weights: np.ndarray
    shares: np.ndarray
    decay_per_weight: float

    def sums(
        self, batches: Iterator[pa.RecordBatch], shared_layer: Broadcast
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one task's partial sums: the gradient, and an array of the loss followed by per-output curvature."""
        layer = shared_layer.value
        gradient = np.zeros(layer.shape)
        curvature = np.zeros(layer.shape[1])
        loss = 0.0
        total_weight = 0.0
        class_loss_fn = (
            self._binary_entropies
            if self.trainer == MULTI_LABEL
            else self._cross_entropies
        )
        block_size = rows_per_block(layer)
        for block in (
            batch.slice(start, block_size)
            for batch in batches
            for start in range(0, batch.num_rows, block_size)
        ):
            inputs = np.column_stack(
                [to_matrix(block["features"]), np.ones(block.num_rows)]
            )
            outputs = inputs @ layer
            weights = block["weight"].to_numpy().astype(np.float64)
            count_residuals = outputs[:, -1] - block["target_count"].to_numpy()
            losses, outputs[:, :-1], hess = class_loss_fn(
                outputs[:, :-1], to_coordinates(block["target_idx"])
            )
            outputs[:, -1] = 2 * count_residuals
            loss += self.shares @ (weights @ losses, weights @ count_residuals**2)
            gradient += (inputs.T * weights) @ outputs
            curvature += np.append(weights @ hess, 2 * weights.sum())
            total_weight += weights.sum()
        gradient *= self.shares.repeat([layer.shape[1] - 1, 1])
        # Each task applies weight decay in proportion to its example weight. Biases and the count output are excluded.
        decay = self.decay_per_weight * total_weight
        coefs = layer[:-1, :-1]
        gradient[:-1, :-1] += decay * coefs
        return gradient, np.append(
            loss + decay * np.einsum("ij,ij", coefs, coefs) / 2, curvature
        )

    def _binary_entropies(
        self, logits: np.ndarray, targets: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return per-example binary cross-entropy, and its gradient and Hessian diagonal with respect to the logits."""
        weights = np.tile(self.class_weights, (len(logits), 1))
        weights[targets] *= 1 + self.positive_weight
        errors = to_scores(logits, "sigmoid")
        hess = weights * errors * (1 - errors)
        errors[targets] -= 1
        return (
            weighted_bce_terms(logits, targets, self.positive_weight)
            @ self.class_weights,
            weights * errors,
            hess,
        )

    def _cross_entropies(
        self, logits: np.ndarray, targets: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return softmax cross-entropy, and its gradient and Hessian diagonal, for each single-label example."""
        weights = self.class_weights[targets[1]]
        scores = logits - logits.max(axis=1, keepdims=True)
        target_logits = scores[targets]
        exp_sums = np.exp(scores, out=scores).sum(axis=1)
        scores /= exp_sums[:, None]
        grad = scores * weights[:, None]
        hess = grad * np.subtract(1, scores, out=scores)
        grad[targets] -= weights
        return weights * (np.log(exp_sums) - target_logits), grad, hess


def _compute_preconditioner(moments: np.ndarray) -> np.ndarray:
    moments = moments / (moments[-1, -1] or 1)
    return np.linalg.inv(
        moments
        + CURVATURE_FLOOR * np.diag(np.where(moments.diagonal(), moments.diagonal(), 1))
    )


def make_loss_function(
    examples: DataFrame,
    head: Head,
    training: Training,
    class_weights: Sequence[float] | None,
    trainer: str | None = None,
) -> Callable[[np.ndarray], LossEvaluation]:
    """Build a function that evaluates the loss over all `examples`, given the flattened layer of `head`.

    The multi-label `trainer` uses positive-weighted binary cross-entropy and the single-label one uses cross-entropy.
    Both add a weighted squared error on the label count. Steps are preconditioned with the features' second moments
    and per-output curvature, so that correlated features and rare classes do not slow convergence.
    """
    shape = head.layer.shape
    num_classes = len(head.classes)
    trainer = trainer or get_default_trainer(head)
    if shape[0] ** 2 * np.dtype(np.float64).itemsize > MAX_MODEL_BYTES:
        raise ValueError(
            f"the second moments of {head.feature_count} features are too large to send to every task"
        )
    weight = F.col("weight") if "weight" in examples.columns else F.lit(1)
    examples = examples.select(
        "features", "target_idx", "target_count", weight.alias("weight")
    )
    moments = compute_second_moments(
        examples, head.feature_count, weight=F.col("weight")
    )
    total_weight = class_normaliser = moments[-1, -1] or 1
    if trainer == MULTI_LABEL:
        class_normaliser *= max(num_classes, 1)
    decay_per_weight = training.weight_decay / class_normaliser
    if trainer == SINGLE_LABEL and class_weights is not None:
        target_weight = array_literal(map(float, class_weights), "double")[
            F.get("target_idx", 0)
        ]
        class_normaliser = (
            examples.agg(F.sum(F.col("weight") * target_weight)).first()[0] or 1
        )

    loss_scales = np.array([1 / class_normaliser, COUNT_LOSS_SHARE / total_weight])
    weights = (
        np.ones(num_classes)
        if class_weights is None
        else np.array(class_weights, np.float64)
    )
    loss = _Loss(
        trainer, training.positive_weight, weights, loss_scales, decay_per_weight
    )
    sc = examples.sparkSession.sparkContext
    backend = select_backend(examples.sparkSession, shape)
    whitening_bc = sc.broadcast(_compute_preconditioner(moments))
    class_blocks = get_class_blocks(shape)

    def evaluate(point: np.ndarray) -> LossEvaluation:
        layer_bc = sc.broadcast(point.reshape(shape))
        gradient, stats = backend.summed(
            examples, partial(loss.sums, shared_layer=layer_bc), num_classes + 2
        )
        layer_bc.destroy()
        curvature = (
            stats[1:] + CURVATURE_FLOOR * (stats[1:].mean() or 1)
        ) * loss_scales.repeat([num_classes, 1])

        def precondition(block_idx: int, vectors: np.ndarray) -> np.ndarray:
            whitened = whitening_bc.value @ vectors.reshape(len(vectors), shape[0], -1)
            return (whitened / curvature[class_blocks[block_idx]]).reshape(
                vectors.shape
            )

        return LossEvaluation(stats[0], gradient, precondition)

    return evaluate


def train(
    head: Head,
    examples: DataFrame | Callable[[int], DataFrame],
    validate: Callable[[Head], ValidationMetrics],
    store: ModelStore,
    training: Training,
    class_weights: Sequence[float] | None = None,
    trainer: str | None = None,
    start_epoch: int | None = None,
) -> Head:
    """Validate `head`, train it on `examples`, and return the best validated head, preferring the earliest on ties.

    `examples` may be a function returning each epoch's examples; it is not called for completed epochs. Every
    validation is checkpointed with the optimiser state, so an interrupted run resumes from its last checkpoint with
    identical results, and a completed run is not retrained. If `start_epoch` is set, training instead restarts from
    the best saved head at the beginning of that epoch.
    """
    if start_epoch is not None and not 0 <= start_epoch < training.epochs:
        raise ValueError(
            f"epoch {start_epoch} is not among the {training.epochs} epochs"
        )
    backend, trainer = select_backend(
        store.spark, head.layer.shape
    ), trainer or get_default_trainer(head)

    def validate_and_save(
        state: LbfgsState, progress: TrainingProgress, history: Sequence[Validation]
    ) -> Checkpoint:
        current = replace(
            head, layer=state.point.reshape(head.layer.shape).astype(np.float32)
        )
        result = Validation.after(
            history,
            progress,
            ValidationMetrics(*validate(current)),
            trainer,
            training.always_save,
        )
        log.info("%s: %s", head.name, result.describe())
        checkpoint = Checkpoint(
            replace(current, threshold=result.threshold), [*history, result]
        )
        store.save(checkpoint, backend.to_table(state))
        return checkpoint

    last_checkpoint, state = store.latest(), None
    if last_checkpoint is None:
        last_checkpoint = validate_and_save(
            state := LbfgsState(head.layer.astype(np.float64).ravel()),
            TrainingProgress(),
            [],
        )
    saved = last_checkpoint.head
    if (saved.classes, saved.activation, saved.layer.shape) != (
        head.classes,
        head.activation,
        head.layer.shape,
    ):
        raise ValueError(
            f"the saved {head.name} has other classes, features or another activation; use a new folder"
        )
    iteration, first_epoch, step = last_checkpoint.history[-1].progress
    if start_epoch is not None:
        state, first_epoch, step = (
            LbfgsState(store.best().layer.astype(np.float64).ravel()),
            start_epoch,
            0,
        )

    for epoch in range(first_epoch, training.epochs):
        if step < training.steps:
            epoch_df = examples(epoch) if callable(examples) else examples
            state = state or backend.from_table(store.optimiser_state(iteration))
            states = minimise(
                make_loss_function(epoch_df, head, training, class_weights, trainer),
                state,
                backend,
            )
            while steps := min(training.validate_every, training.steps - step):
                state, iteration, step = (
                    next(islice(states, steps - 1, None)),
                    iteration + steps,
                    step + steps,
                )
                last_checkpoint = validate_and_save(
                    state,
                    TrainingProgress(iteration, epoch, step),
                    last_checkpoint.history,
                )
        step = 0
    return store.best()
