"""Tests for the weakly supervised quality classifier: labeller accuracy estimates and scores on unseen texts."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tillhouse.llm.labellers import ABSTAIN, BAD, GOOD
from tillhouse.llm.quality import (
    LabelModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tillhouse.llm.training import fetch_sampled_texts, sampling_columns

# Transformations that turn synthetic prose into low-quality text.
CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}?!" for word in words),
    lambda words: " ".join(f"<{word}=~>" for word in words),
    lambda words: " > ".join(word.strip(".") for word in words),
    lambda words: " ".join(word for word in words[:6] for _ in range(20)),
]


def generate_corpus(seed, size):
    rng = random.Random(seed)
    clean = [
        " ".join(generate_prose(rng, rng.choice([8, 60, 300]))) for _ in range(size)
    ]
    return clean, [
        CORRUPTIONS[i % 4](generate_prose(rng, 150)) for i in range(size // 5)
    ]


@pytest.fixture(scope="module")
def model(spark):
    clean, corrupted = generate_corpus(0, 300)
    return fit_quality_model(
        with_conflicting_columns(documents(spark, [*clean, *corrupted, None, ""]))
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.6, 0.8, 0.7])
    accuracy_on_bad = np.array([0.7, 0.9, 0.95, 0.4, 0.8])
    is_good = rng.random((100_000, 1)) < 0.75
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    vote_matrix = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_good == is_correct, GOOD, BAD),
    )
    label_model = LabelModel.estimate(
        *np.unique(vote_matrix, axis=0, return_counts=True)
    )
    assert label_model.good_share == pytest.approx(0.75, abs=0.02)
    assert [
        *label_model.accuracy_on_good,
        *label_model.accuracy_on_bad,
    ] == pytest.approx([*accuracy_on_good, *accuracy_on_bad], abs=0.02)


def test_estimate_from_pattern_counts_matches_per_document_expectation_maximisation():
    rng = random.Random(0)
    true_labels = rng.choices([GOOD, GOOD, BAD], k=200)
    vote_matrix = [
        [
            rng.choice([true_label] * correct_weight + [GOOD, BAD, ABSTAIN])
            for correct_weight in (2, 4, 6, 9)
        ]
        for true_label in true_labels
    ]
    priors = {GOOD: 0.5, BAD: 0.5}
    accuracy = {GOOD: [0.7] * 4, BAD: [0.7] * 4}
    for _ in range(200):
        posteriors = []
        for votes in vote_matrix:
            joint_probs = dict(priors)
            for (labeller, vote), label in product(enumerate(votes), joint_probs):
                joint_probs[label] *= {
                    ABSTAIN: 1,
                    label: accuracy[label][labeller],
                }.get(vote, 1 - accuracy[label][labeller])
            posteriors.append(
                {
                    label: joint_probs[label] / sum(joint_probs.values())
                    for label in joint_probs
                }
            )
        for label, labeller in product(priors, range(4)):
            weights = Counter()
            for votes, posterior in zip(vote_matrix, posteriors, strict=True):
                weights[votes[labeller]] += posterior[label]
            priors[label] = (weights.total() + 1) / (len(vote_matrix) + 2)
            accuracy[label][labeller] = (weights[label] + 1.4) / (
                weights[GOOD] + weights[BAD] + 2
            )
    label_model = LabelModel.estimate(
        *np.unique(vote_matrix, axis=0, return_counts=True)
    )
    expected = [priors[GOOD], *accuracy[GOOD], *accuracy[BAD]]
    assert [
        label_model.good_share,
        *label_model.accuracy_on_good,
        *label_model.accuracy_on_bad,
    ] == pytest.approx(expected, abs=1e-4)


def test_separates_unseen_clean_and_corrupted_texts(model):
    clean, corrupted = generate_corpus(1, 200)
    assert (
        model.scores(pa.array(clean)).min()
        > 0.5
        > model.scores(pa.array(corrupted)).max()
    )


def test_keeps_all_rows_of_clean_corpus(spark):
    df = documents(spark, generate_corpus(2, 100)[0])
    assert drop_low_quality(df, fit_quality_model(df)).count() == 100


def test_handles_edge_case_rows(spark, model):
    text = " ".join(generate_prose(random.Random(3), 80))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, text),
        (4, text),
        (4, text),
        (5, "$$$ " * 700_000),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    scores = [row.score for row in score_quality(df, model).collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] == scores[4] == scores[5] > 0.5 > scores[6]
    )
    assert drop_low_quality(df, model).collect() == df.collect()[3:6]


def test_handles_empty_input(spark):
    df = documents(spark, [])
    assert score_quality(df, fit_quality_model(df)).collect() == []


def test_samples_distinct_untruncated_texts_within_byte_limit(spark):
    df = documents(spark, ["x" * 500, *(f"text {i}" for i in range(10)), "text 0"])
    sampled_texts = fetch_sampled_texts(
        df, df.select(*sampling_columns()).distinct(), max_bytes=45
    )["text"].to_pylist()
    assert len(set(sampled_texts)) == len(sampled_texts) == 7 and {
        len(text) for text in sampled_texts
    } == {6}
