"""Fit per-text mixtures of known components with expectation-maximisation (EM) and select the number of components.

Fitting is vectorised across all texts in a batch. The log-likelihood is concave in the proportions, so each text
converges to its global maximum. Converged texts are excluded from later iterations, and each result is independent of
the rest of the batch.
"""

from typing import NamedTuple

import numpy as np

from labelloom.llm.ragged import counts_to_bounds, concat_ranges

# A fit has converged when no proportion changes by more than this in one iteration.
TOLERANCE = 1e-3
MAX_ITERATIONS = 500


class Observations(NamedTuple):
    """Items grouped by text: `likelihoods` (components x items), item `weights`, and item counts per text (`sizes`).

    Every text must have at least one item, and all likelihoods must be positive.
    """

    likelihoods: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the items of each text, along the last axis."""
        return np.add.reduceat(values, counts_to_bounds(self.sizes)[:-1], axis=-1)

    def of_texts(self, mask: np.ndarray) -> "Observations":
        """Return the observations for the texts selected by a boolean mask."""
        if mask.all():
            return self
        indices = concat_ranges(
            counts_to_bounds(self.sizes)[:-1][mask], self.sizes[mask]
        )
        return Observations(
            self.likelihoods.take(indices, axis=1),
            self.weights[indices],
            self.sizes[mask],
        )

    def joint(self, proportions: np.ndarray) -> np.ndarray:
        """Return the joint probability of each component and item: the text's proportion times the likelihood."""
        joint = np.repeat(proportions, self.sizes, axis=1)
        return np.multiply(joint, self.likelihoods, out=joint)

    def log_likelihoods(self, proportions: np.ndarray) -> np.ndarray:
        """Return each text's log-likelihood under its column of `proportions`."""
        return self.per_text(self.weights * np.log(self.joint(proportions).sum(axis=0)))


def fit_proportions(observations: Observations, initial: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood proportions (components x texts) for the components that are positive in `initial`."""
    proportions = initial / initial.sum(axis=0)
    active = np.arange(len(observations.sizes))
    unconverged = np.count_nonzero(initial, axis=0) > 1
    for _ in range(MAX_ITERATIONS):
        if not unconverged.any():
            break
        observations = observations.of_texts(unconverged)
        active = active[unconverged]
        responsibilities = observations.joint(proportions[:, active])
        responsibilities *= observations.weights / responsibilities.sum(axis=0)
        updated = observations.per_text(responsibilities)
        updated /= updated.sum(axis=0)
        unconverged = np.abs(updated - proportions[:, active]).max(axis=0) > TOLERANCE
        proportions[:, active] = updated
    return proportions


def select_mixtures(observations: Observations, penalties: np.ndarray) -> np.ndarray:
    """Return each text's proportions for the component subset with the best log-likelihood minus summed `penalties`.

    Components are ranked by their proportion in the full mixture, then the top k are refitted for increasing k. The
    full mixture's log-likelihood is an upper bound for any subset, so the search for a text stops once that bound,
    minus the next subset's penalties, cannot beat the best score.
    """
    full_mixture = fit_proportions(
        observations, np.ones((len(penalties), len(observations.sizes)))
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    upper_bounds = observations.log_likelihoods(full_mixture)
    active = np.arange(len(observations.sizes))

    # Single-component mixtures need no fitting, so evaluate all of them.
    single_scores = (
        observations.per_text(np.log(observations.likelihoods) * observations.weights)
        - penalties[:, None]
    )
    selected = (
        np.arange(len(penalties))[:, None] == single_scores.argmax(axis=0)
    ).astype(float)
    best_scores = single_scores.max(axis=0)
    for k in range(2, len(penalties) + 1):
        can_improve = (
            upper_bounds[active] - penalties @ (ranks[:, active] < k)
            > best_scores[active]
        )
        if not can_improve.any():
            break
        observations = observations.of_texts(can_improve)
        active = active[can_improve]
        top_k_mask = ranks[:, active] < k
        proportions = fit_proportions(
            observations, full_mixture[:, active] * top_k_mask
        )
        scores = observations.log_likelihoods(proportions) - penalties @ top_k_mask
        improved = scores > best_scores[active]
        selected[:, active[improved]], best_scores[active[improved]] = (
            proportions[:, improved],
            scores[improved],
        )
    return selected
