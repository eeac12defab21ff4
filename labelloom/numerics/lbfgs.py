"""Limited-memory BFGS with a backtracking line search (Nocedal and Wright, "Numerical Optimization", chapter 7).

Gradients and history vectors may be partitioned into distributed blocks. As in Chen, Wang and Zhou, "Large-scale L-BFGS
using MapReduce", the two-loop recursion runs on their dot products, and the search direction is then built per block.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import repeat
from typing import Any, NamedTuple, Protocol

import numpy as np

HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4
CONVERGENCE_TOLERANCE = 1e-12

# A vector in the representation used by its `BlockVectorBackend`.
Vector = Any

# Takes a block index and a matrix in which each row is one vector's slice for that block.
BlockFunction = Callable[[int, np.ndarray], np.ndarray]


class BlockVectorBackend(Protocol):
    """Storage backend for equal-length vectors that share the same block partitioning."""

    def combine(self, vectors: Sequence[Vector], block_fn: BlockFunction) -> Vector:
        """Build a new vector by applying `block_fn` to each block of `vectors`."""

    def total(self, vectors: Sequence[Vector], block_fn: BlockFunction) -> np.ndarray:
        """Apply `block_fn` to each block of `vectors` and sum the small results into a flat array."""

    def gather(self, vector: Vector) -> np.ndarray:
        """Collect a vector's blocks into a single local array."""


class LossEvaluation(NamedTuple):
    """The loss and gradient at a point, with a preconditioner that cheaply approximates the inverse Hessian product."""

    loss: float
    gradient: Vector
    precondition: BlockFunction


class LbfgsState(NamedTuple):
    """The current iterate and its recent history, stored as alternating steps and gradient differences."""

    point: np.ndarray
    memory: Sequence[Vector] = ()


def _compute_direction_coefficients(
    step_dots: np.ndarray, precond_dots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the search direction as coefficients of the previous steps and of the preconditioned gradient terms.

    The gradient terms are the gradient differences followed by the current gradient. `step_dots` holds their dot
    products with the steps, and `precond_dots` their dot products with the preconditioned gradient terms.
    """
    step_coefs = np.zeros(len(step_dots))
    grad_coefs = np.append(np.zeros(len(step_dots)), -1.0)
    positive_curvature_idx = np.flatnonzero(step_dots.diagonal() > 0)
    for i in positive_curvature_idx[::-1]:
        grad_coefs[i] = -(step_dots[i] @ grad_coefs) / step_dots[i, i]
    alphas = -grad_coefs
    if len(positive_curvature_idx):
        grad_coefs *= (
            step_dots.diagonal()[positive_curvature_idx[-1]]
            / precond_dots.diagonal()[positive_curvature_idx[-1]]
        )
    for i in positive_curvature_idx:
        step_coefs[i] = (
            alphas[i]
            - (precond_dots[i] @ grad_coefs + step_dots[:, i] @ step_coefs)
            / step_dots[i, i]
        )
    return step_coefs, grad_coefs


def _compute_search_direction(
    current: LossEvaluation, history: Sequence[Vector], backend: BlockVectorBackend
) -> tuple[Vector, float]:
    """Return the search direction and the first-order estimate of the loss decrease for a full step."""
    vectors = [*history[::2], *history[1::2], current.gradient]
    num_pairs = len(history) // 2
    precondition = current.precondition

    def compute_dot_products(block: int, parts: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                parts[:num_pairs] @ parts[num_pairs:].T,
                precondition(block, parts[num_pairs:]) @ parts[num_pairs:].T,
            ]
        )

    products = backend.total(vectors, compute_dot_products).reshape(
        len(vectors), num_pairs + 1
    )
    step_coefs, grad_coefs = _compute_direction_coefficients(
        products[:num_pairs], products[num_pairs:]
    )

    def compute_block_direction(block: int, parts: np.ndarray) -> np.ndarray:
        return (
            step_coefs @ parts[:num_pairs]
            + precondition(block, (grad_coefs @ parts[num_pairs:])[None])[0]
        )

    return (
        backend.combine(vectors, compute_block_direction),
        -np.append(step_coefs, grad_coefs) @ products[:, -1],
    )


def minimise(
    evaluate: Callable[[np.ndarray], LossEvaluation],
    state: LbfgsState,
    backend: BlockVectorBackend,
) -> Iterator[LbfgsState]:
    """Yield the state after each iteration indefinitely. After convergence, repeat the final state at no cost."""
    current = evaluate(state.point)
    while True:
        step, predicted_decrease = _compute_search_direction(
            current, state.memory, backend
        )
        direction, step_size = backend.gather(step), 1.0
        while (
            scaled_decrease := step_size * predicted_decrease
        ) > CONVERGENCE_TOLERANCE:
            trial = evaluate(point := state.point + step_size * direction)
            if trial.loss <= current.loss - SUFFICIENT_DECREASE * scaled_decrease:
                break
            step_size *= np.clip(
                scaled_decrease / (2 * (trial.loss - current.loss + scaled_decrease)),
                0.1,
                0.5,
            )
        else:
            break
        if step_size < 1:
            step = backend.combine(
                [step], lambda _, parts, step_size=step_size: step_size * parts[0]
            )
        grad_diff = backend.combine(
            [trial.gradient, current.gradient], lambda _, parts: parts[0] - parts[1]
        )
        current = trial
        state = LbfgsState(point, [*state.memory, step, grad_diff][-2 * HISTORY_SIZE :])
        yield state
    yield from repeat(state)
