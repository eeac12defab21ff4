"""Toxicity scoring with a bidirectional GRU and attention pooling, applied to overlapping sliding windows of a text.

The network has only two inputs per word: a hashed word embedding, and character n-gram embeddings, which generalise
to unseen spellings. The embeddings are pretrained without the recurrent layer, so a few dozen toxic examples are
enough, and then fine-tuned jointly with the network. Labels are document-level, so a document's score is the maximum
over its windows, in both training and inference.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelloom.llm import gru
from labelloom.llm.joins import prepare_lookup_table
from labelloom.llm.pretraining import Bags, PretrainingSettings, pretrain
from labelloom.llm.ragged import counts_to_bounds, parent_indexes, concat_ranges
from labelloom.llm.steps import (
    bounded_sample,
    broadcast_model,
    select_id_and_text,
    map_slices,
    checkpoint_rows,
)
from labelloom.llm.words import (
    GOLDEN,
    LOW_BYTE_MASKS,
    deduplicate_per_text,
    split_normalised_words,
)

NGRAM_BYTES = 4, 6
FEATURE_BITS = 22
EMBEDDING_SIZE = 4
HIDDEN_SIZE = 8
WINDOW, STRIDE = 128, 96
WINDOW_BATCH_SIZE = 384

# Pretrained word logits reach about 10, which would saturate the gates of a newly initialised network.
PRETRAINED_SCALE = 0.5


@dataclass(frozen=True)
class TrainingSettings:
    """Sample size limits and training hyperparameters.

    The toxic class prior is estimated from at most `max_labelled` documents. Of those within `max_sample_bytes`, up to
    `toxic_sample` toxic and `other_sample` non-toxic ones are used for training, untruncated. Scoring has no limits.
    """

    max_labelled: int = 30_000
    toxic_sample: int = 1000
    other_sample: int = 3000
    max_sample_bytes: int = 32 << 10
    pretraining: PretrainingSettings = PretrainingSettings()
    steps: int = 160
    batch_per_class: int = 16
    learning_rate: float = 0.03
    embedding_rate: float = 0.2
    seed: int = 0


class EncodedTexts(NamedTuple):
    """Texts as dictionary-encoded word ids, with the hashed features of each distinct word."""

    words: np.ndarray
    bounds: np.ndarray
    word_features: np.ndarray
    gram_features: np.ndarray
    gram_bounds: np.ndarray

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-gram features of the given words and the feature count per word."""
        counts = self.gram_bounds[word_ids + 1] - self.gram_bounds[word_ids]
        return (
            self.gram_features[concat_ranges(self.gram_bounds[word_ids], counts)],
            counts,
        )

    def bags(self, feature_to_row: np.ndarray) -> Bags:
        """Build a bag of words for each text that has words, mapping word and n-gram features to embedding rows."""
        word_ids, bounds = deduplicate_per_text(self.words, self.bounds)
        features = feature_to_row[
            np.insert(self.gram_features, self.gram_bounds[:-1], self.word_features)
        ]
        word_bounds = self.gram_bounds + np.arange(len(self.gram_bounds))
        return Bags(
            word_ids.astype(np.int64),
            np.unique(bounds),
            features.astype(np.int64),
            word_bounds,
        )

    def windows(
        self, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into windows. Return (step, window) word ids, a non-padding mask and window counts per text."""
        lengths = self.bounds[text_ids + 1] - self.bounds[text_ids]
        counts = (lengths > 0) + np.maximum(lengths - WINDOW + STRIDE - 1, 0) // STRIDE
        text_idx = parent_indexes(counts)
        offsets = concat_ranges(0, counts) * STRIDE + np.arange(WINDOW)[:, None]
        mask = offsets < lengths[text_idx]
        return (
            self.words[self.bounds[text_ids[text_idx]] + offsets * mask],
            mask,
            counts,
        )


def encode(texts: pa.Array) -> EncodedTexts:
    """Encode texts as normalised words, with n-grams taken from each word's space-padded UTF-8 bytes."""
    words = split_normalised_words(texts)
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    occurrence_idx = np.zeros(len(encoded.dictionary), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_idx] - 1
    ends = words.ends[occurrence_idx] + 1
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    padded[starts] = padded[ends - 1] = ord(" ")
    counts = np.maximum(ends - starts - min(NGRAM_BYTES) + 1, 1)
    offsets = concat_ranges(starts, counts)
    packed_bytes = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))[offsets]
    packed_bytes &= LOW_BYTE_MASKS[np.minimum(np.repeat(ends, counts) - offsets, 8)]
    ngrams = np.column_stack(
        [(packed_bytes & LOW_BYTE_MASKS[size]) * GOLDEN for size in NGRAM_BYTES]
    ).ravel()
    shift = np.uint64(64 - FEATURE_BITS)
    features = (
        (hashes >> shift).view(np.int64)
        for hashes in (encoded.dictionary.to_numpy(), ngrams)
    )
    return EncodedTexts(
        word_ids, words.bounds, *features, counts_to_bounds(counts * len(NGRAM_BYTES))
    )


class ToxicityModel(NamedTuple):
    """A fitted model of bounded size. `prior` is the log-odds of the toxic class among the labelled documents.

    `rows` maps each hashed feature to a row of `embeddings`. Features unseen in training map to the all-zero row 0.
    """

    rows: np.ndarray
    embeddings: np.ndarray
    weights: gru.Weights
    prior: float

    def vectors(self, encoded: EncodedTexts, word_ids: np.ndarray) -> np.ndarray:
        """Return one row per word: its embedding concatenated with the sum of its n-gram embeddings."""
        ngrams, counts = encoded.grams_of(word_ids)
        ngram_sums = np.add.reduceat(
            self.embeddings.take(self.rows[ngrams], axis=0),
            counts_to_bounds(counts)[:-1],
        )
        return np.hstack(
            [self.embeddings[self.rows[encoded.word_features[word_ids]]], ngram_sums]
        )

    def move_embeddings(
        self, encoded: EncodedTexts, word_ids: np.ndarray, update: np.ndarray
    ) -> None:
        """Subtract `update`, shaped like these words' `vectors`, from their word and n-gram embeddings in place."""
        (word_update, ngram_update), (ngrams, counts) = np.hsplit(
            update, 2
        ), encoded.grams_of(word_ids)
        rows = self.rows[np.concatenate([encoded.word_features[word_ids], ngrams])]
        for values, deltas in zip(
            self.embeddings.T,
            np.vstack([word_update, np.repeat(ngram_update, counts, axis=0)]).T,
        ):
            np.subtract.at(values, rows, deltas)

    def window_logits(
        self, vectors: np.ndarray, word_ids: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the network's logit for each window, i.e. the log-odds of toxicity assuming balanced classes."""
        logits = np.zeros(word_ids.shape[1], np.float32)
        for start in range(0, len(logits), WINDOW_BATCH_SIZE):
            batch = slice(start, start + WINDOW_BATCH_SIZE)
            logits[batch] = gru.forward(
                self.weights,
                _gather_inputs(vectors, word_ids[:, batch]),
                mask[:, batch],
            ).logits
        return logits

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's score and the word offset of its highest-scoring window."""
        encoded = encode(texts)
        word_ids, mask, counts = encoded.windows(np.arange(len(texts)))
        vectors = self.vectors(encoded, np.arange(len(encoded.word_features)))
        logits = self.window_logits(vectors, word_ids, mask).astype(np.float64)
        top_windows = _argmax_windows(logits, counts)
        scores = np.zeros(len(texts))
        starts = np.zeros(len(texts), np.int64)
        scores[counts > 0] = gru.sigmoid(logits[top_windows] + self.prior)
        starts[counts > 0] = concat_ranges(0, counts)[top_windows] * STRIDE
        return scores, pa.array(starts, mask=counts == 0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per input row: doc_id, a score from 0 to 1 that depends only on the text, and worst_word.

    worst_word is the word offset of the highest-scoring window, with ties going to the first. A null text, or one with
    no words, scores 0 and has a null worst_word. Long texts are never truncated. Null and duplicate ids pass through,
    other columns are ignored, and empty input gives empty output. Does not shuffle.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return map_slices(
        select_id_and_text(docs),
        lambda batch: (batch["doc_id"], *model_broadcast.value.score(batch["text"])),
        "doc_id long, score double, worst_word long",
        slice_bytes=2 << 20,
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Texts are deduplicated and count as toxic if any duplicate is. If either class is missing (e.g. on empty input),
    every text with words gets the same score. Raises ValueError if both classes are present but all texts in one of
    them exceed `max_sample_bytes`.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = prepare_lookup_table(
        bounded_sample(valid_labels.distinct(), settings.max_labelled, F.col("doc_id"))
    )
    labelled = select_id_and_text(docs).dropna().join(sampled_labels, "doc_id")
    texts = checkpoint_rows(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    class_counts = dict(texts.groupBy("toxic").count().collect())
    toxic_rate = (class_counts.get(1, 0) + 0.1) / (sum(class_counts.values()) + 1)
    eligible = texts.filter(F.octet_length("text") <= settings.max_sample_bytes)
    samples = [
        bounded_sample(
            eligible.filter(F.col("toxic") == label), size, F.col("text")
        ).toArrow()
        for label, size in enumerate((settings.other_sample, settings.toxic_sample))
    ]
    if len(class_counts) == 2 and not all(sample.num_rows for sample in samples):
        raise ValueError(
            f"all texts of one class exceed max_sample_bytes ({settings.max_sample_bytes}); raise it"
        )
    sample = pa.concat_tables(samples)
    return _train(
        encode(sample["text"].combine_chunks()),
        sample["toxic"].to_numpy(),
        toxic_rate,
        settings,
    )


def _gather_inputs(vectors: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(vectors.take(word_ids, axis=0).swapaxes(1, 2))


def _argmax_windows(logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the index of the highest-logit window for each text that has windows. Ties go to the first."""
    return np.lexsort((-logits, parent_indexes(counts)))[
        counts_to_bounds(counts)[:-1][counts > 0]
    ]


def _init_model(
    sample: EncodedTexts, toxic_rate: float, rng: np.random.Generator
) -> ToxicityModel:
    """Initialise a model with random network weights and a zero embedding for every feature in the sample."""
    seen = np.zeros(1 << FEATURE_BITS, bool)
    seen[sample.word_features] = seen[sample.gram_features] = True
    return ToxicityModel(
        np.cumsum(seen, dtype=np.int32) * seen,
        np.zeros((seen.sum() + 1, EMBEDDING_SIZE), np.float32),
        gru.init_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng),
        math.log(toxic_rate / (1 - toxic_rate)),
    )


def _train(
    sample: EncodedTexts,
    labels: np.ndarray,
    toxic_rate: float,
    settings: TrainingSettings,
) -> ToxicityModel:
    """Pretrain the first embedding dimension, then train the full model on each text's highest-scoring window.

    Batches are class-balanced.
    """
    rng = np.random.default_rng(settings.seed)
    has_words = np.diff(sample.bounds) > 0
    model = _init_model(sample, toxic_rate, rng)
    ids_by_class = [np.flatnonzero(has_words & (labels == label)) for label in (0, 1)]
    if not all(map(len, ids_by_class)):
        model.weights["output"][:] = 0
        return model
    pretrained = pretrain(
        sample.bags(model.rows),
        labels[has_words],
        len(model.embeddings),
        settings.pretraining,
        rng,
    )
    model.embeddings[:, 0] = PRETRAINED_SCALE * pretrained
    targets = np.repeat(np.float32([0, 1]), settings.batch_per_class)
    optimiser = gru.Adam(model.weights)

    def sample_batch(use_network: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_ids = np.concatenate(
            [rng.choice(ids, settings.batch_per_class) for ids in ids_by_class]
        )
        word_ids, mask, counts = sample.windows(text_ids)
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        vectors = model.vectors(sample, unique_ids)
        inverse = inverse.reshape(word_ids.shape)
        if use_network:
            window_scores = model.window_logits(vectors, inverse, mask)
        else:
            window_scores = np.where(
                mask, vectors[:, ::EMBEDDING_SIZE].sum(axis=1)[inverse], -np.inf
            ).max(axis=0)
        top_windows = _argmax_windows(window_scores, counts)
        return (
            word_ids[:, top_windows],
            _gather_inputs(vectors, inverse[:, top_windows]),
            mask[:, top_windows],
        )

    for step in range(settings.steps):
        # An untrained network cannot rank windows, so initially select them by their highest pretrained word logit.
        word_ids, inputs, mask = sample_batch(use_network=2 * step >= settings.steps)
        trace = gru.forward(model.weights, inputs, mask)
        lr_decay = 1 - step / settings.steps
        d_logits = (gru.sigmoid(trace.logits) - targets) / len(targets)
        gradients, d_inputs = gru.backward(model.weights, inputs, trace, d_logits)
        optimiser.step(gradients, settings.learning_rate * lr_decay)
        update = settings.embedding_rate * lr_decay * d_inputs.swapaxes(1, 2)[mask]
        model.move_embeddings(sample, word_ids[mask], update)
    return model
