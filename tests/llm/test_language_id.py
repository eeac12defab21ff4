"""Test language mixtures against an exhaustive grid search and check held-out accuracy. Languages are synthetic."""

import random
import zlib
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labelloom.llm import language_id, queries
from labelloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    to_code_points,
)
from labelloom.llm.mixtures import Observations, fit_proportions, select_mixtures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)

SYLLABLES = {
    "north": "ka lo mi ren tu sha".split(),
    "south": "vel dor né qui ßa zon".split(),
    "east": "жи ро ва ны ку".split(),
    "island": list("山川田人日月木水"),
}


def generate_text(language, n_words, seed=0):
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)]
    return "".join(words) if language == "island" else " ".join(words)


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(language, 80, seed))
        for language in SYLLABLES
        for seed in range(1, 9)
    ]
    untrainable_rows = [
        (None, generate_text("north", 9)),
        ("und", generate_text("north", 9)),
        ("mute", "12 ?! ́"),
        ("mute", None),
    ]
    return fit_language_model(make_labelled_df(spark, rows + untrainable_rows))


def grid_search(likelihoods, weights, subset):
    grid = np.array(
        [
            percentages
            for percentages in product(range(101), repeat=2)
            if sum(percentages) <= 100
        ]
    )
    grid = np.column_stack([grid, 100 - grid.sum(axis=1)]) / 100
    grid = grid[np.isclose(grid[:, subset].sum(axis=1), 1)]
    log_likelihoods = np.log(grid @ likelihoods) @ weights
    return log_likelihoods.max(), grid[log_likelihoods.argmax()]


def test_fitted_proportions_and_selected_mixtures_match_grid_search():
    rng = np.random.default_rng(3)
    costs = np.array([4.0, 5.0, 6.0])
    sizes = rng.integers(1, 40, 60)
    true_languages = np.concatenate(
        [rng.choice(3, size, p=rng.dirichlet([0.5] * 3)) for size in sizes]
    )
    likelihoods = np.eye(3)[:, true_languages] + rng.uniform(
        0.001, 0.1, (3, len(true_languages))
    )
    observations = Observations(
        likelihoods, rng.integers(1, 4, len(true_languages)).astype(float), sizes
    )
    fitted = fit_proportions(observations, np.ones((3, 60)))
    selected = select_mixtures(observations, costs)

    subsets = [
        list(subset) for size in (1, 2, 3) for subset in combinations(range(3), size)
    ]
    for text_idx in range(60):
        text_observations = observations.of_texts(np.arange(60) == text_idx)
        grid_results = [
            grid_search(
                text_observations.likelihoods, text_observations.weights, subset
            )
            for subset in subsets
        ]
        assert fitted[:, text_idx] == pytest.approx(grid_results[-1][1], abs=0.02)
        best_idx = np.argmax(
            [
                log_likelihood - costs[subset].sum()
                for (log_likelihood, _), subset in zip(grid_results, subsets)
            ]
        )
        assert selected[:, text_idx] == pytest.approx(
            grid_results[best_idx][1], abs=0.02
        )
        assert np.array_equal(
            select_mixtures(text_observations, costs)[:, 0], selected[:, text_idx]
        )
    assert set(np.count_nonzero(selected, axis=0)) == {1, 2, 3}


def test_hash_buckets_map_to_ngrams_of_lowercase_space_padded_words(model):
    code_points = to_code_points(
        pa.array([word.encode() for word in ["Abab", "É", "b«a", "कि", "«"]]),
        model.character_kinds,
    )
    text = " abab é b a कि  " + " " * 3
    bucket_by_ngram = {}
    for length, buckets in enumerate(code_points.ngrams(18), 1):
        for start, bucket in enumerate(buckets):
            ngram = text[start : start + length]
            is_valid = ngram.strip() and " " not in ngram[1:-1]
            assert (
                bucket_by_ngram.setdefault(ngram if is_valid else None, bucket)
                == bucket
            )
    assert (
        len(set(bucket_by_ngram.values())) == len(bucket_by_ngram)
        and bucket_by_ngram[None] == 1 << 18
    )
    assert code_points.letters.tolist() == [4, 1, 2, 1, 0]


def test_identifies_languages_and_proportions_in_multilingual_documents(spark, model):
    texts = [
        generate_text("north", 50).upper(),
        generate_text("island", 50),
        f"{generate_text('south', 70)}\n{generate_text('east', 30)}",
        f"{generate_text('east', 20)} {generate_text('north', 30)} {generate_text('south', 50)}",
        f"{generate_text('north', 200)} {generate_text('east', 1)}",
        f"{generate_text('north', 10)} {generate_text('island', 120)}",
        f"{generate_text('north', 40_000)} {generate_text('south', 160_000)}",
    ]
    expected = [
        {"north": 1},
        {"island": 1},
        {"south": 0.7, "east": 0.3},
        {"south": 0.5, "north": 0.3, "east": 0.2},
        {"north": 1},
        {"island": 0.75, "north": 0.25},
        {"south": 0.8, "north": 0.2},
    ]
    assert model.languages == sorted(SYLLABLES)
    predictions = collect_by_id(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    for doc_id, proportions in enumerate(expected):
        row = predictions[doc_id]
        assert [name for name, _ in row.languages] == list(
            proportions
        ) and row.lang_pred == row.languages[0].lang
        assert dict(row.languages) == pytest.approx(proportions, abs=0.01)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.01)


def test_handles_edge_case_texts_ids_and_ties(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "42 ½ ́ 😀", "ა"]),
        (None, "kalo"),
        (None, "kalo"),
        (3, "one"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for (_, text), row in zip(rows, predictions):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert row[1:] == ("und", 0, [])
    # All languages tie: this letter is absent from the training data and their document counts are equal.
    assert predictions[len(EDGE_CASE_TEXTS) + 1][1:3] == ("east", pytest.approx(0.25))


def test_handles_empty_inputs(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert identify_languages(
        documents(spark, [(1, "words")]), empty_model
    ).collect() == [(1, "und", 0, [])]


def test_model_respects_size_limit_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(language_id, "MODEL_BITS", 10)
    train_df = make_labelled_df(
        spark,
        [
            (language, generate_text(language, 30, seed))
            for language in SYLLABLES
            for seed in range(3)
        ],
    )
    single_partition, multi_partition = (
        fit_language_model(train_df.repartition(n)).log_probabilities for n in (1, 5)
    )
    assert single_partition.shape == (257, 4) and np.array_equal(
        single_partition, multi_partition
    )
    with pytest.raises(ValueError, match="more than 4 values"):
        fit_language_model(make_labelled_df(spark, [(name, "x") for name in "abcde"]))


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_languages = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    predictions = collect_by_id(queries.language_id(spark, sample_dir))
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in true_languages
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[doc_id]
                for doc_id, row in predictions.items()
                if row.held_out
            ]
        )
        >= 0.99
    )
