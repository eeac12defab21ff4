"""Test the toxicity classifier. All insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from labelloom.llm import gru
from labelloom.llm.pretraining import (
    Bags,
    PretrainingSettings,
    loss_and_gradient,
    pretrain,
)
from labelloom.llm.ragged import counts_to_bounds
from labelloom.llm.toxicity import (
    STRIDE,
    WINDOW,
    TrainingSettings,
    encode,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)

INSULTS = "grobnik grobnak grobbish snarfwit snarfling blurgh".split()


def generate_text(doc_id):
    rng = random.Random(doc_id)
    words = prose(doc_id, rng.randint(20, 300)).split()
    for _ in range(3 * (doc_id % 7 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [
            *((doc_id, generate_text(doc_id)) for doc_id in range(600)),
            *enumerate(EDGE_CASE_TEXTS, 600),
        ],
    )
    label_rows = [
        (doc_id, int(doc_id % 7 == 0 and doc_id < 600)) for doc_id in range(610)
    ]
    return fit_toxicity(
        docs,
        labels(spark, [*label_rows, *label_rows[:9], (None, 1), (3, None)]),
        TrainingSettings(steps=80),
    )


def test_classifies_held_out_documents(spark, model):
    scored_df = score_toxicity(
        documents(
            spark, [(doc_id, generate_text(doc_id)) for doc_id in range(1000, 1400)]
        ),
        model,
    )
    assert (
        sum((row.score >= 0.3) == (row.doc_id % 7 == 0) for row in scored_df.collect())
        >= 392
    )


def test_learned_embeddings_are_the_only_word_features(model):
    clean_words = prose(7000, 60).split()
    texts = pa.array(
        [" ".join(clean_words), " ".join([*INSULTS[:3], *clean_words[3:]])]
    )
    scores = model.score(texts)[0]
    ablated_scores = model._replace(embeddings=0 * model.embeddings).score(texts)[0]
    assert scores[0] < 0.3 <= scores[1] and ablated_scores[0] == pytest.approx(
        ablated_scores[1]
    )
    assert not model.embeddings[0].any() and model.embeddings[:, 1:].any(axis=0).all()


def test_detects_unseen_spellings_from_character_features(model):
    clean_text = prose(7001, 80)
    scores, _ = model.score(
        pa.array([clean_text, f"{clean_text} grobniks snarfwitty megablurgh"])
    )
    assert scores[0] < 0.3 <= scores[1]


def test_detects_toxic_passage_in_long_text_regardless_of_position_or_case(
    spark, model
):
    words = prose(5000, 30_000).split()
    offsets = [0, WINDOW - 1, 17_001, 30_000]
    rows = [
        (
            offset,
            " ".join([*words[:offset], "GROBNIK!! Snarfwit, blurgh", *words[offset:]]),
        )
        for offset in offsets
    ]
    for offset, row in collect_by_id(
        score_toxicity(documents(spark, rows), model)
    ).items():
        assert row.score >= 0.3 and offset - WINDOW < row.worst_word <= offset + 2


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        *((1, text, "elsewhere") for text in EDGE_CASE_TEXTS),
    ]
    scores = [
        row.score for row in score_toxicity(documents(spark, rows), model).collect()
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score < 0.3 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], abs=1e-6
    )


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert score_toxicity(
        documents(spark, [(1, generate_text(7))]), model
    ).first().score == pytest.approx(0.1)


def test_raises_when_all_texts_in_a_class_exceed_max_sample_bytes(spark):
    docs = documents(spark, [(1, "short"), (2, generate_text(7))])
    labels_df = labels(spark, [(1, 0), (2, 1)])
    with pytest.raises(ValueError, match="max_sample_bytes"):
        fit_toxicity(docs, labels_df, TrainingSettings(max_sample_bytes=10))


def test_scores_match_sliding_window_gru_reference(spark, model):
    def iter_hidden_states(inputs, direction):
        state = np.zeros(model.weights["recurrent"].shape[2])
        for x in inputs:
            input_proj = np.split(
                model.weights["input"][direction] @ x
                + model.weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(model.weights["recurrent"][direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            yield (
                state := (1 - update) * state
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )

    def compute_logit(window):
        outputs = np.hstack(
            [
                list(iter_hidden_states(window, 0)),
                list(iter_hidden_states(window[::-1], 1))[::-1],
            ]
        )
        pooled = np.average(
            outputs, axis=0, weights=np.exp(outputs @ model.weights["attention"])
        )
        return pooled @ model.weights["output"] + model.weights["output_bias"][0]

    for row in score_toxicity(
        documents(spark, [(n, generate_text(n)) for n in range(2000, 2015)]), model
    ).collect():
        encoded = encode(pa.array([generate_text(row.doc_id)]))
        inputs = model.vectors(encoded, encoded.words)
        max_logit = max(
            compute_logit(inputs[i : i + WINDOW])
            for i in range(0, max(len(inputs) - WINDOW + STRIDE, 1), STRIDE)
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-max_logit - model.prior)), abs=1e-4
        )


def test_gru_gradients_match_finite_differences_and_padding_is_ignored():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, value.shape)
        for name, value in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 4))
    mask = np.arange(6)[:, None] < [6, 4, 1, 5]
    d_logits = rng.normal(size=4)
    trace = gru.forward(weights, inputs, mask)
    assert gru.forward(
        weights, inputs[:4, :, 1:2], mask[:4, 1:2]
    ).logits == pytest.approx(trace.logits[1])
    gradients, d_inputs = gru.backward(weights, inputs, trace, d_logits)
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_gradient = (
                (gru.forward(weights, inputs, mask).logits - trace.logits)
                @ d_logits
                / 1e-7
            )
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def build_bags_of_words(texts, word_features):
    ragged_arrays = [
        (np.concatenate(id_lists), counts_to_bounds([len(ids) for ids in id_lists]))
        for id_lists in (texts, word_features)
    ]
    return Bags(*ragged_arrays[0], *ragged_arrays[1])


def test_pretraining_loss_and_gradient_match_reference():
    texts = [[0, 1], [2], [0, 2, 3]]
    word_features = [[0, 4], [1, 4, 4], [2], [3, 5]]
    targets = np.array([1, 0, 1])

    def compute_reference_loss(params):
        text_odds = [
            sum(np.exp(params[word_features[word]].sum() + params[-1]) for word in text)
            for text in texts
        ]
        return -sum(
            np.log((odds if target else 1) / (1 + odds))
            for odds, target in zip(text_odds, targets)
        )

    params = np.random.default_rng(0).normal(size=7)
    loss, d_weights, d_bias = loss_and_gradient(
        build_bags_of_words(texts, word_features), targets, params[:-1], params[-1]
    )
    numerical_gradient = [
        (
            compute_reference_loss(params + 1e-7 * direction)
            - compute_reference_loss(params)
        )
        / 1e-7
        for direction in np.eye(7)
    ]
    assert loss == pytest.approx(compute_reference_loss(params)) and [
        *d_weights,
        d_bias,
    ] == pytest.approx(numerical_gradient, abs=1e-5)
    assert np.isfinite(
        np.hstack(
            loss_and_gradient(
                build_bags_of_words(texts, word_features),
                targets,
                1e4 * params[:-1],
                0.0,
            )
        )
    ).all()


def test_pretraining_assigns_weight_to_shared_toxic_word_not_rare_words():
    targets = np.arange(60) % 3 == 0
    texts = [
        [0, 1, 2 + i] if is_toxic else [1, 2 + i] for i, is_toxic in enumerate(targets)
    ]
    bags = build_bags_of_words(texts, [[word] for word in range(62)])
    settings = PretrainingSettings(steps=200, dropout=0, lasso=0.045, ridge=0.01)
    weights = pretrain(bags, targets, 62, settings, np.random.default_rng(0))
    assert weights[0] > 4 and abs(weights[2:]).max() < 0.1


def test_dropout_keeps_at_least_one_word_per_text():
    texts = [[0, 1, 2], [3], [4, 5]]
    after_dropout = build_bags_of_words(texts, [[word] for word in range(6)]).thinned(
        1.0, np.random.default_rng(0)
    )
    assert after_dropout.text_bounds.tolist() == [0, 1, 2, 3] and all(
        word in text for word, text in zip(after_dropout.words, texts)
    )
