"""The "insults" in these tests are synthetic words with the stem "zorg"."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lurelens.llm.recurrent import RecurrentNetwork, init_parameters
from lurelens.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    _sample_labelled_docs,
    drop_toxic,
    fit_toxicity,
)
from lurelens.llm.word_inputs import EncodedTexts
from lurelens.sources.tables import create_local_df
from tests.llm.support import documents, sort_rows, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_comment(rng: Random, toxic: bool) -> str:
    words = generate_text(rng, rng.randint(5, 120)).split()
    for _ in range(2 * toxic):
        words.insert(rng.randrange(len(words)), f"zorg{generate_text(rng, 1)}")
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = init_parameters(3, 4, rng, np.float64)
    embeddings = rng.normal(size=(6, 3))
    windows = rng.integers(6, size=(5, 3))
    logit_grad = rng.normal(size=3)
    param_grads, embedding_grad = RecurrentNetwork(parameters, embeddings).gradients(
        windows, logit_grad
    )
    for values, gradient in [
        (embeddings, embedding_grad),
        *((parameters[name], param_grads[name]) for name in parameters),
    ]:
        step = 1e-6 * rng.normal(size=values.shape)
        losses = []
        for delta in (step, -2 * step, step):
            values += delta
            losses.append(
                RecurrentNetwork(parameters, embeddings).logits(windows) @ logit_grad
            )
        assert (gradient * step).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2, rel=1e-5
        )


def generate_negation_examples(count: int, seed: int) -> tuple[pa.Array, np.ndarray]:
    """Generate labelled texts from a shared vocabulary, toxic unless "not" directly precedes the insult."""
    rng = Random(seed)
    vocabulary = generate_text(Random(0), 300).split()
    texts = []
    for i in range(count):
        before, between, after = (
            " ".join(rng.choices(vocabulary, k=rng.randint(3, 30))) for _ in range(3)
        )
        texts.append(
            f"{before} you are {f'zorg {between} not' if i % 2 else f'not zorg {between}'} {after}"
        )
    return pa.array(texts), np.arange(count) % 2


@pytest.mark.parametrize("steps, least, most", [(0, 0.4, 0.6), (300, 0.95, 1)])
def test_network_learns_word_order_and_scores_at_chance_when_untrained(
    steps, least, most
):
    texts, labels = generate_negation_examples(600, seed=1)
    scores = (
        ToxicityModel.train(
            *generate_negation_examples(4000, seed=2), TrainingConfig(steps=steps)
        )
        .scores(texts)
        .to_numpy()
    )
    assert (
        least
        <= (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
        <= most
    )


def test_scores_match_naive_reference_over_all_windows():
    model = ToxicityModel.train(
        *generate_negation_examples(400, seed=3), TrainingConfig(steps=40)
    )
    weights = model.parameters

    def softmax(values: list[float]) -> np.ndarray:
        return np.exp(values) / np.exp(values).sum()

    def embed_word(word: str) -> np.ndarray:
        channels = (
            EncodedTexts.of(pa.array([word])).known_to(model.vocabularies).channels
        )
        return np.concatenate(
            [
                table[channel.values].sum(axis=0)
                for channel, table in zip(channels, model.embeddings)
            ]
        )

    def run_gru(words: list[str], direction: int) -> list[np.ndarray]:
        states = [np.zeros(TrainingConfig.hidden)]
        for word in words:
            input_proj = (
                embed_word(word) @ weights["input"][direction]
                + weights["bias"][direction, :, 0]
            )
            hidden_proj = states[-1] @ weights["recurrent"][direction]
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            states.append(
                (1 - update) * states[-1]
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    def compute_logit(words: list[str]) -> float:
        words += [""] * (32 - len(words))
        states = np.hstack([run_gru(words, 0), run_gru(words[::-1], 1)[::-1]])
        readout = np.vstack(weights["readout"])
        return (
            softmax(states @ readout[:, 0]) @ states @ readout[:, 1]
            + weights["offset"][0]
        )

    texts = [
        "",
        "zorg",
        " ".join(generate_negation_examples(3, seed=4)[0].to_pylist()),
        "not " * 32 + "zorg",
        "you " * 55 + "zorg",
    ]
    for text, score in zip(texts, model.scores(pa.array(texts)).to_pylist()):
        words = text.split()
        logits = [
            compute_logit(words[start : start + 32])
            for start in range(0, max(len(words) - 8, 1), 24)
        ]
        assert score == pytest.approx(
            1 / (1 + np.exp(-softmax(logits) @ logits)), rel=1e-4
        )


def test_drop_toxic_detects_unseen_word_forms_at_any_position_and_keeps_edge_case_rows(
    spark,
):
    rng = Random(0)
    train_rows = [
        (doc_id, generate_comment(rng, doc_id % 4 == 0)) for doc_id in range(400)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
        (0, 0),
        (900, 0),
        (907, None),
        (None, 1),
    ]
    docs = documents(spark, train_rows + make_edge_case_rows())
    model = fit_toxicity(
        docs, create_local_df(spark, labels, LABEL_SCHEMA), TrainingConfig(steps=60)
    )

    long_text = generate_text(rng, 20_000)
    toxic_rows = [(doc_id, generate_comment(rng, True)) for doc_id in range(30)]
    toxic_rows += [
        (30, f"{long_text} ZORGLING, zorgish!"),
        (31, f"zorgly zorgs {long_text}"),
    ]
    clean_rows = [
        (doc_id, generate_comment(rng, False)) for doc_id in range(40, 90)
    ] + make_edge_case_rows()
    filtered = drop_toxic(documents(spark, toxic_rows + clean_rows), model)
    assert sort_rows(filtered.collect()) == sort_rows(
        documents(spark, clean_rows).collect()
    )


def test_sampling_respects_limits_without_truncating_texts(spark):
    docs = documents(spark, [(doc_id, "x" * 100) for doc_id in range(300)])
    labels = create_local_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(300)], LABEL_SCHEMA
    )
    sample = _sample_labelled_docs(docs, labels, TrainingConfig(max_documents=30))
    assert sorted(sample["toxic"].to_pylist()) == [0] * 20 + [1] * 10
    assert (
        _sample_labelled_docs(docs, labels, TrainingConfig(max_bytes=750))[
            "text"
        ].to_pylist()
        == ["x" * 100] * 7
    )


@pytest.mark.parametrize("labels, kept", [([], 2), ([(1, 0)], 2), ([(1, 1)], 0)])
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, kept):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity(docs, create_local_df(spark, labels, LABEL_SCHEMA))
    assert drop_toxic(docs, model).count() == kept
    assert drop_toxic(docs.limit(0), model).collect() == []


def test_training_on_texts_without_words(spark):
    docs = documents(spark, [(1, ""), (2, None), (3, "!")])
    model = fit_toxicity(
        docs,
        create_local_df(spark, [(1, 1), (2, 0), (3, 0)], LABEL_SCHEMA),
        TrainingConfig(steps=3),
    )
    assert all(0 <= score <= 1 for (score,) in docs.select(model.score()).collect())
