"""A linear classification head on the pooled features of a backbone network."""

from dataclasses import dataclass

import numpy as np

ACTIVATIONS = ("softmax", "sigmoid")

# Default feature dimension of `image_features`; jobs can override it.
FEATURE_COUNT = 32

# Every task receives a copy of the model and processes the head in double precision. Larger heads must be split into
# class slices.
MAX_MODEL_BYTES = 1 << 28

# Head-sized arrays are aggregated and stored in blocks, each limited to this many outputs and this many values.
MAX_BLOCK_OUTPUTS = 1024
MAX_BLOCK_VALUES = 1 << 18


def validate_activation(activation: str) -> None:
    """Raise ValueError if `activation` is not supported."""
    if activation not in ACTIVATIONS:
        raise ValueError(
            f"unknown activation {activation!r}; choose from {', '.join(ACTIVATIONS)}"
        )


@dataclass(frozen=True, eq=False)
class Head:
    """A linear head. `layer` has a row per feature then a bias row, and a column per class then a label count column."""

    name: str
    cls_type: str
    activation: str
    classes: tuple[str, ...]
    layer: np.ndarray
    threshold: float = 0.5

    def __post_init__(self):
        validate_activation(self.activation)
        if self.layer.size * np.dtype(np.float64).itemsize > MAX_MODEL_BYTES:
            raise ValueError(
                f"model {self.name} is too large to send to every task; use one model per class slice"
            )

    @property
    def feature_count(self) -> int:
        """The number of pooled input features."""
        return len(self.layer) - 1


def get_class_blocks(shape: tuple[int, int]) -> list[slice]:
    """Return the column slice for each block of a layer. The last block ends with the label count output."""
    width = max(1, min(MAX_BLOCK_OUTPUTS, MAX_BLOCK_VALUES // shape[0]))
    return [slice(start, start + width) for start in range(0, shape[1], width)]


def apply_layer(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Compute `inputs @ weights + bias` along the last axis."""
    outputs = inputs @ layer[:-1]
    outputs += layer[-1]
    return outputs


def to_scores(logits: np.ndarray, activation: str) -> np.ndarray:
    """Apply row-wise softmax or element-wise sigmoid. Numerically stable for any finite logits."""
    if activation == "sigmoid":
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-logits))
    scores = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def weighted_bce_terms(
    logits: np.ndarray,
    positive_idx: tuple[np.ndarray, np.ndarray],
    positive_weight: float,
) -> np.ndarray:
    """Compute element-wise binary cross-entropy, weighting the entries at `positive_idx` by 1 + `positive_weight`."""
    losses = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
    losses[positive_idx] = (1 + positive_weight) * np.logaddexp(
        0, -logits[positive_idx]
    )
    return losses


def log_sum_exp(logits: np.ndarray) -> np.ndarray:
    """Return the row-wise log-sum-exp as a column vector. Subtracting a logit from it gives its cross-entropy."""
    row_max = logits.max(axis=1, keepdims=True)
    return row_max + np.log(np.exp(logits - row_max).sum(axis=1, keepdims=True))
