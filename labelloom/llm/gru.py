"""Forward and backward passes of a bidirectional GRU with attention pooling that outputs one logit per input window.

Arrays are laid out as (step, direction, feature, window), so each gate of a step is contiguous across the batch.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Outputs and intermediate activations of a forward pass."""

    logits: np.ndarray
    pooled: np.ndarray
    attention: np.ndarray
    outputs: np.ndarray
    states: np.ndarray
    gates: list[tuple]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights. Each direction's matrix rows are ordered by gate: reset, update, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape)
        for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_directions(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def forward(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> ForwardCache:
    """Run the forward pass on `inputs` (step, feature, window), ignoring steps where `mask` (step, window) is false."""
    num_steps, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    states = np.zeros((num_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    gates = []
    for step, (step_input, step_mask) in enumerate(
        zip(
            _stack_directions(inputs),
            _stack_directions(mask[:, None].astype(inputs.dtype)),
        )
    ):
        input_proj = weights["input"] @ step_input + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gate_values = sigmoid(
            input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
        )
        reset = gate_values[:, :hidden_size]
        update = gate_values[:, hidden_size:] * step_mask
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        states[step + 1] = states[step] + update * (candidate - states[step])
        gates.append((reset, update, candidate, hidden_proj[:, -hidden_size:]))
    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention, outputs)
    return ForwardCache(
        weights["output"] @ pooled + weights["output_bias"],
        pooled,
        attention,
        outputs,
        states,
        gates,
    )


def backward(
    weights: Weights, inputs: np.ndarray, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the weight and input gradients by backpropagation through time."""
    hidden_size = weights["recurrent"].shape[2]
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = cache.attention * ((cache.outputs - cache.pooled) * d_pooled).sum(axis=1)
    d_outputs = (
        cache.attention[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )
    d_states = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    d_input_proj = np.empty(
        (len(inputs), 2, 3 * hidden_size, len(d_logits)), inputs.dtype
    )
    d_hidden_proj = np.empty_like(d_input_proj)
    d_state_next = 0
    for step, (reset, update, candidate, candidate_hidden_proj) in reversed(
        list(enumerate(cache.gates))
    ):
        d_state = d_states[step] + d_state_next
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - cache.states[step]) * update * (1 - update)
        d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
        d_input_proj[step] = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_hidden_proj[step] = np.concatenate(
            [d_reset, d_update, d_candidate * reset], axis=1
        )
        d_state_next = (
            d_state * (1 - update)
            + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj[step]
        )

    gradients = {
        "input": (d_input_proj @ _stack_directions(inputs).swapaxes(2, 3)).sum(axis=0),
        "recurrent": (d_hidden_proj @ cache.states[:-1].swapaxes(2, 3)).sum(axis=0),
        "attention": np.einsum("sw,sfw->f", d_scores, cache.outputs),
        "output": cache.pooled @ d_logits,
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].swapaxes(1, 2) @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba) with the standard decay rates. Updates the weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step to all weights."""
        self.steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for name, (first_moment, second_moment) in self.moments.items():
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.001 * (gradients[name] ** 2 - second_moment)
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
