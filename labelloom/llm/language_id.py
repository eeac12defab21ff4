"""Language identification for multilingual documents.

As in Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", a language is
a distribution over character n-grams and a document is a mixture of languages. Here each word is drawn from a single
language and scored by the likelihood of its n-grams. Expectation-maximisation estimates the mixture weights, and a
language is selected only if its log-likelihood gain exceeds its penalty (see `mixtures`).

The entry points are `fit_language_model` and `identify_languages`. Neither shuffles document text.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelloom.llm.mixtures import Observations, select_mixtures
from labelloom.llm.ragged import counts_to_bounds, parent_indexes, to_lists
from labelloom.llm.steps import (
    broadcast_model,
    select_id_and_text,
    iter_slices,
    map_slices,
)
from labelloom.llm.words import extract_spans, split_words

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
HASH_FACTOR = np.uint32(0x9E3779B1)

# N-grams are hashed into 2^18 buckets per language. Above 32 languages the bucket count is reduced to keep the
# broadcast model within 32 MB.
MAX_BUCKET_BITS = 18
MIN_BUCKET_BITS = 8
MODEL_BITS = 23
SLICE_BYTES = 1 << 21

# Smoothing weight: each language is interpolated with the mean of all, so its unseen n-grams get a small probability.
BACKGROUND_SHARE = 0.001
# Any word may be a name or a loanword, so its likelihood in every language is at least this fraction of its maximum.
FOREIGN_WORD_PROBABILITY = 1e-3
# A longer run of letters, such as a sentence in a script without spaces, counts as several words of this length.
LETTERS_PER_WORD = 8

RESULT_SCHEMA = "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class WordCounts(NamedTuple):
    """Counts of each distinct word in a batch per group of texts, sorted by group."""

    spellings: pa.Array
    group: np.ndarray
    word: np.ndarray
    count: np.ndarray


def count_words(texts: pa.Array, group_ids: np.ndarray) -> WordCounts:
    """Split `texts` on non-letter ASCII characters and count the words per group in `group_ids`."""
    words = split_words(texts, ASCII_NON_LETTERS)
    encoded = pc.dictionary_encode(extract_spans(words.data, words.starts, words.ends))
    keys = (
        np.repeat(group_ids.astype(np.int64) << 32, np.diff(words.bounds))
        | encoded.indices.to_numpy()
    )
    keys, counts = np.unique(keys, return_counts=True)
    return WordCounts(encoded.dictionary, keys >> 32, keys & 0xFFFFFFFF, counts)


class WordCodePoints(NamedTuple):
    """Words as lower-case code points, with each word's offset in `starts` and its letter count in `letters`.

    Each word starts with a 0 separator. Characters that are neither letters nor marks are also encoded as 0.
    """

    points: np.ndarray
    starts: np.ndarray
    letters: np.ndarray

    def ngrams(self, bits: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket at every position, or 2^`bits` where there is no n-gram.

        An n-gram may start or end with a 0 separator, but never spans one.
        """
        num_points = len(self.points)
        padded = np.concatenate([self.points, np.zeros(MAX_NGRAM_LENGTH, np.uint32)])
        hashes = np.ones(num_points, np.uint32)
        in_word = padded != 0
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ (hashes >> np.uint32(15))) * HASH_FACTOR
                + padded[offset:][:num_points]
            ) * HASH_FACTOR
            if offset < 2:
                is_valid = in_word[:num_points] | in_word[offset:][:num_points]
            else:
                is_valid = np.logical_and.reduce(
                    [in_word[i:][:num_points] for i in range(1, offset)]
                )
            yield np.where(is_valid, hashes >> np.uint32(32 - bits), 1 << bits).astype(
                np.intp
            )


@cache
def _character_kinds() -> np.ndarray:
    """Return a lookup table by code point: 2 for letters, 1 for marks and 0 otherwise."""
    kinds = {"L": 2, "M": 1}
    return np.array(
        [
            kinds.get(unicodedata.category(chr(point))[0], 0)
            for point in range(sys.maxunicode + 1)
        ],
        np.int8,
    )


def to_code_points(words: pa.Array, char_kinds: np.ndarray) -> WordCodePoints:
    """Decode `words`, byte strings without spaces, to code points. Invalid UTF-8 bytes are treated as non-letters."""
    joined = pc.binary_join(
        to_lists(words, [0, len(words)]), pa.scalar(b" ", words.type)
    )[0].as_py()
    text = " " * bool(len(words)) + joined.decode(errors="replace").lower()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    starts = np.flatnonzero(code_points == ord(" "))
    kinds = char_kinds.take(code_points)
    return WordCodePoints(
        code_points * (kinds > 0),
        starts,
        np.add.reduceat(kinds == 2, starts, dtype=np.int64),
    )


class LanguageModel(NamedTuple):
    """N-gram bucket log-probabilities and priors (share of training documents) per language, sorted by name.

    The last bucket is an all-zero sentinel for positions without an n-gram.
    """

    languages: list[str]
    log_probabilities: np.ndarray
    priors: np.ndarray
    character_kinds: np.ndarray

    def observe(self, texts: pa.Array) -> tuple[Observations, np.ndarray]:
        """Return observations for the distinct words of the `texts` that contain a letter, and a mask of those texts."""
        counts = count_words(texts, np.arange(len(texts)))
        encoded = to_code_points(counts.spellings, self.character_kinds)
        bits = len(self.log_probabilities).bit_length() - 1
        position_scores = sum(
            self.log_probabilities.take(buckets, axis=0)
            for buckets in encoded.ngrams(bits)
        )
        scores = np.add.reduceat(
            np.ascontiguousarray(position_scores.T),
            encoded.starts,
            axis=1,
            dtype=np.float64,
        )
        # Every letter appears in n-grams of each length, so normalise to avoid counting its evidence repeatedly.
        lengths = np.maximum(encoded.letters / LETTERS_PER_WORD, 1)
        likelihoods = (
            np.exp((scores - scores.max(axis=0)) / (MAX_NGRAM_LENGTH * lengths))
            + FOREIGN_WORD_PROBABILITY
        )

        has_letters = encoded.letters[counts.word] > 0
        words = counts.word[has_letters]
        sizes = np.bincount(counts.group[has_letters], minlength=len(texts))
        weights = counts.count[has_letters] * lengths[words]
        return (
            Observations(likelihoods.take(words, axis=1), weights, sizes[sizes > 0]),
            sizes > 0,
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of `text` per `lang`, without sampling. Tasks emit only aggregated counts.

    Rows whose lang is null or 'und' are skipped, and a language is included only if one of its texts has a letter.
    Null texts are treated as empty, duplicate rows are all counted, and other columns are ignored. Empty input gives
    a model with no languages. Raises ValueError for more than 32,768 languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    max_languages = 1 << (MODEL_BITS - MIN_BUCKET_BITS)
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"the column lang has more than {max_languages} values")
    names = list(doc_counts)
    broadcast_kinds = broadcast_model(docs.sparkSession, _character_kinds())
    bits = min(MAX_BUCKET_BITS, MODEL_BITS - (len(names) - 1).bit_length())
    shape = ((1 << bits) + 1, len(names))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64).ravel()
        for batch in iter_slices(batches, SLICE_BYTES):
            word_counts = count_words(
                batch["text"],
                pc.index_in(batch["lang"], pa.array(names, pa.string())).to_numpy(),
            )
            encoded = to_code_points(
                word_counts.spellings.take(word_counts.word), broadcast_kinds.value
            )
            word_idx = parent_indexes(
                np.diff(encoded.starts, append=len(encoded.points))
            )
            lang_idx = word_counts.group[word_idx]
            frequencies = (word_counts.count * (encoded.letters > 0))[word_idx]
            for buckets in encoded.ngrams(bits):
                np.add.at(counts, buckets * len(names) + lang_idx, frequencies)
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(counts).astype(np.int32),
                "count": counts[counts > 0],
            }
        )

    cells = (
        labelled.mapInArrow(count_ngrams, "cell int, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.bincount(
        *(column.to_numpy() for column in cells.columns), np.prod(shape)
    ).reshape(shape)[:-1]
    lang_ids = np.flatnonzero(counts.any(axis=0))
    probs = counts[:, lang_ids] / counts[:, lang_ids].sum(axis=0)
    smoothed = (1 - BACKGROUND_SHARE) * probs + BACKGROUND_SHARE * probs.sum(
        axis=1, keepdims=True
    ) / max(len(lang_ids), 1)
    # N-grams unseen in every language stay at 0, so they do not affect the scores.
    log_probs = np.zeros((shape[0], len(lang_ids)), np.float32)
    np.log(smoothed, out=log_probs[:-1], where=smoothed > 0)
    priors = np.array(list(doc_counts.values()), np.float64)[lang_ids]
    return LanguageModel(
        [names[i] for i in lang_ids],
        log_probs,
        priors / priors.sum(),
        _character_kinds(),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 12.0
) -> DataFrame:
    """Return doc_id, `lang_pred`, `score` and `languages` (with word shares) for each (doc_id, text) row.

    Each language is penalised by `penalty` plus its negative log prior, so detecting a second language takes about a
    sentence of evidence. `languages` is sorted by descending share, with ties broken by name, and `lang_pred` is its
    first entry. `score` is that language's share times its posterior probability against all languages that are not
    listed.

    Null texts and texts without letters get 'und', 0 and an empty list, as do all texts if the model has no languages.
    Long texts are not truncated, so memory use grows with text length. Null and duplicate ids pass through, other
    columns are ignored, and empty input gives empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_batch(batch: pa.RecordBatch) -> tuple:
        local_model = model_broadcast.value
        num_rows = batch.num_rows
        shares = np.zeros((num_rows, len(local_model.languages)))
        scores = np.zeros(num_rows)
        main_idx = np.full(num_rows, len(local_model.languages))
        if local_model.languages:
            observed, has_letters = local_model.observe(batch["text"])
            mixtures = select_mixtures(observed, penalty - np.log(local_model.priors))
            shares[has_letters], main_idx[has_letters] = mixtures.T, mixtures.argmax(
                axis=0
            )
            scores[has_letters] = mixtures.max(axis=0) * _main_language_posterior(
                observed, mixtures, local_model.priors
            )
        names = pa.array([*local_model.languages, UNDETERMINED])
        order = np.argsort(-shares, axis=1, kind="stable")
        ranked = np.take_along_axis(shares, order, axis=1)
        entries = pa.StructArray.from_arrays(
            [names.take(order[ranked > 0]), ranked[ranked > 0]], ["lang", "share"]
        )
        return (
            batch["doc_id"],
            names.take(main_idx),
            scores,
            to_lists(entries, counts_to_bounds((ranked > 0).sum(axis=1))),
        )

    return map_slices(
        select_id_and_text(docs),
        predict_batch,
        RESULT_SCHEMA,
        SLICE_BYTES // (len(model.languages) // 8 + 1),
    )


def _main_language_posterior(
    observed: Observations, mixtures: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Return the posterior of each text's main language against the languages outside its mixture."""
    log_joint = (
        observed.per_text(np.log(observed.likelihoods) * observed.weights)
        + np.log(priors)[:, None]
    )
    main_log_joint = np.take_along_axis(
        log_joint, mixtures.argmax(axis=0)[None], axis=0
    )
    return np.exp(
        -np.logaddexp.reduce(
            np.where(mixtures > 0, -np.inf, log_joint - main_log_joint),
            axis=0,
            initial=0.0,
        )
    )
