"""Tests for the GRU gradients and for the toxicity classifier on unseen texts."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tillhouse.llm import gru, toxicity
from tillhouse.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grobnak", "grobnaks", "grobnaking", "zwurp", "zwurpish"]


def text(rng, length, toxic_words=()):
    words = generate_prose(rng, length)
    for toxic_word in toxic_words:
        words.insert(rng.randrange(len(words) + 1), toxic_word)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [int(i % 5 == 0) for i in range(400)]
    texts = [
        text(rng, rng.choice([15, 80, 250]), rng.choices(TOXIC_WORDS, k=3 * label))
        for label in labels
    ]
    df = with_conflicting_columns(documents(spark, [*texts, None, "", (None, "no id")]))
    edge_case_labels = [(0, 0), (1, None), (None, 1), (400, 1), (999, 1)]
    return fit_toxicity_model(
        df, make_labels_df(spark, [*enumerate(labels), *edge_case_labels])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.standard_normal(array.shape)
        for name, array in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.standard_normal((5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    weight_grads, input_grads = gru.compute_gradients(
        weights, inputs, mask, lambda logits: 2 * logits
    )
    for array, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(array.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                array[index] += delta
                losses.append(
                    np.square(gru.compute_logits(weights, inputs, mask)).sum()
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-5
            )


def test_classifies_unseen_texts_and_spelling_variants(model):
    rng = random.Random(1)
    clean = [text(rng, length) for length in (10, 100, 2_000) * 20]
    toxic = [
        text(rng, 100, toxic_words)
        for toxic_words in (
            TOXIC_WORDS[:3],
            ["GROBNAKED!", "Zwurpishly,", "grobnakful"],
        )
        * 20
    ]
    assert (
        model.scores(pa.array(clean)).max()
        < TOXICITY_THRESHOLD
        <= model.scores(pa.array(toxic)).min()
    )


@pytest.mark.parametrize("place", [0, 95, 127, 20_000, 40_001])
def test_detects_toxic_span_at_any_position_in_long_text(model, place):
    words = generate_prose(random.Random(2), 40_001)
    words[place:place] = TOXIC_WORDS[:3]
    assert model.scores(pa.array([" ".join(words)]))[0] >= TOXICITY_THRESHOLD


def test_document_score_equals_max_window_score(model):
    rng = random.Random(4)
    window_size = toxicity.WINDOW_WORDS
    texts = [
        text(rng, length, TOXIC_WORDS[:toxic_count])
        for length in (5, 128, 129, 700)
        for toxic_count in (0, 1, 3)
    ]
    for document, score in zip(texts, model.scores(pa.array(texts)), strict=True):
        words = document.split()
        starts = {
            *range(0, len(words) - window_size, toxicity.WINDOW_STRIDE),
            max(len(words) - window_size, 0),
        }
        window_scores = [
            model.scores(pa.array([" ".join(words[start : start + window_size])]))[0]
            for start in starts
        ]
        assert score == pytest.approx(max(window_scores), rel=1e-3)


def test_zeroing_embeddings_disables_toxicity_detection(model):
    toxic_texts = pa.array([text(random.Random(5), 50, TOXIC_WORDS)])
    assert (
        replace(model, embeddings=0 * model.embeddings).scores(toxic_texts)
        < TOXICITY_THRESHOLD
        < model.scores(toxic_texts)
    )


def test_handles_edge_case_rows(spark, model):
    toxic_text = text(random.Random(3), 12, TOXIC_WORDS)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "?! é"),
        (5, "a" * 300_000),
        (None, toxic_text),
        (6, toxic_text),
        (6, toxic_text),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    scores = [row.score for row in score_toxicity(df, model).collect()]
    assert scores[:3] == [0, 0, 0] and scores[5:] == pytest.approx([scores[5]] * 3)
    assert drop_toxic(df, model).collect() == df.collect()[:5]


@pytest.mark.parametrize("texts", [[], ["only clean texts are labelled"]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, texts):
    df = documents(spark, texts)
    scored_df = score_toxicity(
        df, fit_toxicity_model(df, make_labels_df(spark, [(0, 0)]))
    )
    assert [row.score for row in scored_df.collect()] == [0] * len(texts)
