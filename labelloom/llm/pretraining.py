"""Pretrain the embeddings of a recurrent text classifier with a bag-of-words surrogate model.

Labels apply to whole texts in which few words matter, so the gradient that reaches an embedding through an untrained
network is mostly noise. In the surrogate model, a word's logit is the sum of its feature weights, and a text's odds
are the sum of its words' odds. This is attention pooling with the logit as the attention score: the words that best
explain a label receive nearly all of its gradient, and unrelated words in the same text receive almost none.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from labelloom.llm.gru import Adam
from labelloom.llm.ragged import counts_to_bounds

# Each word starts with positive-class odds of about 1 to 3,000.
INITIAL_BIAS = -8.0


@dataclass(frozen=True)
class PretrainingSettings:
    """Schedule and regularisation settings for pretraining.

    Each step drops a `dropout` fraction of each text's words, so that the most predictive word does not prevent the
    others from being learned. The `lasso` (L1) and `ridge` (L2) penalties are scaled by the square root of the number
    of texts with label 1, because gradient noise grows at that rate.
    """

    steps: int = 50
    learning_rate: float = 0.4
    dropout: float = 0.5
    lasso: float = 0.004
    ridge: float = 0.001


class Bags(NamedTuple):
    """Texts as lists of distinct words, and words as lists of feature indices. All lists are non-empty."""

    words: np.ndarray
    text_bounds: np.ndarray
    features: np.ndarray
    word_bounds: np.ndarray

    def thinned(self, dropout: float, rng: np.random.Generator) -> "Bags":
        """Return a copy with word dropout applied, keeping at least one word per text."""
        keep_mask = rng.random(len(self.words)) >= dropout
        keep_mask[rng.integers(self.text_bounds[:-1], self.text_bounds[1:])] = True
        return self._replace(
            words=self.words[keep_mask],
            text_bounds=counts_to_bounds(keep_mask)[self.text_bounds],
        )


def loss_and_gradient(
    bags: Bags, labels: np.ndarray, weights: np.ndarray, bias: float
) -> tuple:
    """Return the summed cross-entropy loss and its gradients with respect to the feature weights and the bias."""
    starts = bags.text_bounds[:-1]
    sizes = np.diff(bags.text_bounds)
    word_logits = np.add.reduceat(weights[bags.features], bags.word_bounds[:-1]) + bias
    attention_scores = word_logits[bags.words]
    max_scores = np.maximum.reduceat(attention_scores, starts)
    odds = np.exp(attention_scores - np.repeat(max_scores, sizes))
    totals = np.add.reduceat(odds, starts)
    logits = max_scores + np.log(totals)
    softplus = np.logaddexp(0, logits)
    d_logits = np.exp(logits - softplus) - labels
    d_words = np.bincount(
        bags.words, odds * np.repeat(d_logits / totals, sizes), len(word_logits)
    )
    d_weights = np.bincount(
        bags.features, np.repeat(d_words, np.diff(bags.word_bounds)), len(weights)
    )
    return (softplus - labels * logits).sum(), d_weights, d_logits.sum()


def pretrain(
    bags: Bags,
    labels: np.ndarray,
    n_features: int,
    settings: PretrainingSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit and return `n_features` feature weights using full-batch Adam.

    A weight stays at 0 unless its gradient exceeds the lasso penalty, and is clipped to 0 if an update flips its sign.
    """
    weights = np.zeros(n_features)
    bias = np.array([INITIAL_BIAS])
    lasso, ridge = np.sqrt(labels.sum()) * np.array([settings.lasso, settings.ridge])
    optimiser = Adam({"weights": weights, "bias": bias})
    for step in range(settings.steps):
        _, d_weights, d_bias = loss_and_gradient(
            bags.thinned(settings.dropout, rng), labels, weights, bias[0]
        )
        signs = np.sign(weights)
        d_weights += np.where(
            signs == 0, -d_weights.clip(-lasso, lasso), lasso * signs + ridge * weights
        )
        optimiser.step(
            {"weights": d_weights, "bias": d_bias},
            settings.learning_rate * (1 - step / settings.steps),
        )
        weights[signs * weights < 0] = 0
    return weights
