"""Test the toxicity model's gradients and its detection of synthetic insults at any position in a text."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm import recurrent
from reelkin.llm.corpus import labelled_sample
from reelkin.llm.text_arrays import span_hashes
from reelkin.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.made_up import (
    INSULTS,
    make_corpus,
    apply_random_edits,
    generate_words,
    with_edge_case_ids,
)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.standard_normal((5, 4, 3))
    logit_grads = rng.standard_normal(4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    weight_grads, input_grads = recurrent.ForwardPass(
        weights, inputs, mask, learning=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        perturbation = 1e-6 * rng.standard_normal(values.shape)
        losses = []
        for step in (perturbation, -2 * perturbation, perturbation):
            values += step
            losses.append(
                recurrent.ForwardPass(weights, inputs, mask).logits @ logit_grads
            )
        assert (gradient * perturbation).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2, rel=1e-5
        )


def make_labelled_texts(seed, num_texts):
    rng = random.Random(seed)
    labels = np.arange(num_texts) % 5 == 0
    texts = [
        apply_random_edits(
            rng, generate_words(rng, rng.randint(20, 200)), 4 * toxic, INSULTS
        )
        for toxic in labels
    ]
    return list(map(" ".join, texts)), labels.astype(int)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(0, 300)
    label_rows = [*enumerate(labels.tolist()), (0, 1), (1, None), (None, 1), (999, 1)]
    docs_df = with_edge_case_ids(make_corpus(spark, texts))
    return train_toxicity_model(
        docs_df, spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    )


def test_accuracy_on_held_out_texts(model):
    texts, labels = make_labelled_texts(1, 300)
    assert np.mean((model.scores(pa.array(texts)).to_numpy() >= 0.7) == labels) > 0.98


def test_out_of_vocabulary_words_are_scored_by_character_ngrams(model):
    rng = random.Random(2)
    text = " ".join(
        apply_random_edits(
            rng, generate_words(rng, 60), 5, ["SNARFLING!", "grubnosed,", "snarfheads"]
        )
    )
    assert model.scores(pa.array([text]))[0].as_py() >= 0.7


@pytest.mark.parametrize("place", [0, 126, 30_000, 59_996])
def test_detects_toxic_passage_at_any_position_in_long_text(model, place):
    words = generate_words(random.Random(3), 60_000)
    words_with_insults = words[:place] + INSULTS + words[place + len(INSULTS) :]
    clean_score, toxic_score = model.scores(
        pa.array([" ".join(words), " ".join(words_with_insults)])
    ).to_pylist()
    assert clean_score < 0.7 <= toxic_score


def test_scores_and_filters_edge_case_rows_preserving_schema(spark, model):
    docs_df = with_edge_case_ids(
        make_corpus(spark, ["", " ?! ", "kalo miter", " ".join(INSULTS)])
    )
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == 16
    assert {row.score for row in rows if row.text in (None, "", " ?! ")} == {0.0}
    assert [row.text for row in rows if row.predicted] == [" ".join(INSULTS)] * 3
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert filtered_df.count() == 13


def train_model(spark, texts, labels, config=TrainingConfig()):
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "doc_id bigint, toxic int"
    )
    return train_toxicity_model(make_corpus(spark, texts), labels_df, config)


@pytest.mark.parametrize("texts, labels", [([], []), (["kalo", None], [0, 1])])
def test_training_without_toxic_examples_warns_and_flags_nothing(spark, texts, labels):
    with pytest.warns(UserWarning, match="all texts will pass"):
        untrained_model = train_model(spark, texts, labels)
    assert untrained_model.scores(pa.array(INSULTS)).to_numpy().max() < 0.01


def test_warns_on_uninformative_labels(spark):
    with pytest.warns(UserWarning, match="flags none"):
        train_model(
            spark, ["kalo miter"] * 2, [0, 1], TrainingConfig(searches=1, min_steps=20)
        )


def make_long_texts(seed, num_texts, num_words):
    """Generate texts and labels, inserting one toxic passage into the last quarter of every fifth text."""
    rng = random.Random(seed)
    labels = [int(i % 5 == 0) for i in range(num_texts)]
    texts = []
    for toxic in labels:
        words = generate_words(rng, num_words)
        pos = rng.randrange(num_words * 3 // 4, num_words)
        texts.append(
            " ".join(
                words[:pos]
                + apply_random_edits(rng, generate_words(rng, 20), 6 * toxic, INSULTS)
                + words[pos:]
            )
        )
    return texts, labels


def test_trains_on_long_texts_without_collecting_them_to_driver(spark, monkeypatch):
    collected, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    texts, labels = make_long_texts(0, 100, 15_000)
    model = train_model(spark, texts, labels)
    assert 0 < max(table.nbytes for table in collected) < sum(map(len, texts)) / 10
    for test_texts, test_labels in (
        make_long_texts(1, 30, 5000),
        make_labelled_texts(2, 100),
    ):
        assert (
            np.mean(
                (model.scores(pa.array(test_texts)).to_numpy() >= 0.7) == test_labels
            )
            > 0.95
        )


def test_sample_limit_ignores_unmatched_labels(spark):
    docs_df = make_corpus(spark, ["kalo"] * 2000)
    labels_df = spark.range(1_000_000).selectExpr(
        "id AS doc_id", "int(id % 2) AS toxic"
    )
    assert labelled_sample(docs_df, labels_df, "toxic", 4000).count() == 2000
    assert labelled_sample(docs_df, labels_df, "toxic", 500).count() == 500


def reference_embedding(model, word):
    def lookup(table, token, slot=0):
        hashed = span_hashes(
            np.frombuffer(token, np.uint8), np.array([0]), np.array([len(token)])
        ) + np.uint64(slot)
        return model.weights[table][model.known[table].index(hashed[0]).as_py()]

    ngrams = [word[:4], word[:5], word[:6], word[:7], word[-4:], word[-6:]]
    return np.append(
        lookup("words", word),
        np.max(
            [lookup("characters", ngram, i) for i, ngram in enumerate(ngrams)], axis=0
        ),
    )


def reference_hidden_states(weights, direction, inputs):
    state = np.zeros(weights["from_state"].shape[-1])
    for embedding in inputs:
        input_proj = np.split(
            weights["from_input"][direction] @ embedding
            + weights["gate_bias"][direction, :, 0],
            3,
        )
        hidden_proj = np.split(weights["from_state"][direction] @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        yield state


def reference_logit(weights, window):
    padded = window + [np.zeros_like(window[0])] * (128 - len(window))
    fwd_states = list(reference_hidden_states(weights, 0, padded))
    bwd_states = list(reference_hidden_states(weights, 1, padded[::-1]))
    states = np.hstack([fwd_states, bwd_states[::-1]])[: len(window)]
    attention = np.exp(np.tanh(states @ weights["attention"].T) @ weights["context"])
    return (
        attention @ states @ weights["output"] / attention.sum()
        + weights["output_bias"][0]
    )


@pytest.mark.parametrize(
    "length, insults", [(1, 0), (128, 1), (129, 0), (224, 2), (700, 3)]
)
def test_score_matches_max_reference_window_score(model, length, insults):
    rng = random.Random(length)
    text = ", ".join(
        apply_random_edits(rng, generate_words(rng, length), insults, INSULTS)
    ).title()
    inputs = [
        reference_embedding(model, word)
        for word in re.findall(rb"[^, ]+", text.encode().lower())
    ]
    starts = [*range(0, length - 128, 96), max(length - 128, 0)]
    max_logit = max(
        reference_logit(model.weights, inputs[start : start + 128]) for start in starts
    )
    assert model.scores(pa.array([text]))[0].as_py() == pytest.approx(
        1 / (1 + np.exp(-max_logit)), rel=1e-3
    )
