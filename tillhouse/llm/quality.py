"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates each one's
accuracy from how often they agree (Dawid and Skene, 1979). The resulting posterior labels train a linear
model on hashed words and word shapes, which scores all documents, including those on which the labelling
functions disagree or abstain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillhouse.llm.arrays import combined, find_runs
from tillhouse.llm.labellers import (
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    WordFeatures,
    build_label_matrix,
)
from tillhouse.llm.texts import (
    blocks,
    apply_block_udf,
    sanitize_text,
    with_struct_fields,
)
from tillhouse.llm.training import Adam, fetch_sampled_texts, sampling_columns, sigmoid

MIN_SCORE = 0.5
# Size limits for the linear model's training sample. The label model is fitted on all documents.
MAX_TRAINING_TEXTS = 4_000
MAX_TRAINING_BYTES = 16 * 2**20

# The label model collects one count per vote pattern, and n labelling functions produce up to 3**n patterns.
_MAX_LABELLING_FUNCTIONS = 12
# Pseudo-counts that give each labelling function a prior accuracy of 70%.
_PRIOR_RIGHT, _PRIOR_VOTES = 1.4, 2
_BUCKETS = 2**18
_EPOCHS = 60
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 2e-5


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labelling function's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        good_vote_weight = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weight = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weight
            + (votes == BAD) @ bad_vote_weight
        )

    @classmethod
    def estimate(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model by expectation-maximisation on the distinct vote patterns and their document counts."""
        prior_accuracy = np.full(patterns.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
        model = cls(0.5, prior_accuracy, prior_accuracy)
        has_vote = (patterns == GOOD) | (patterns == BAD)
        for _ in range(500):
            posterior = model.posterior(patterns)
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = cls(
                (good_counts.sum() + 1) / (counts.sum() + 2),
                (good_counts @ (patterns == GOOD) + _PRIOR_RIGHT)
                / (good_counts @ has_vote + _PRIOR_VOTES),
                (bad_counts @ (patterns == BAD) + _PRIOR_RIGHT)
                / (bad_counts @ has_vote + _PRIOR_VOTES),
            )
            if np.allclose(posterior, model.posterior(patterns), rtol=0, atol=1e-7):
                break
        return model


def _encode_vote_patterns(
    texts: pa.Array, labellers: Sequence[LabellingFunction]
) -> dict:
    return {
        "pattern": build_label_matrix(WordFeatures(texts), labellers)
        @ 3 ** np.arange(len(labellers))
    }


def fit_label_model(
    documents: DataFrame, labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> LabelModel:
    """Estimate the accuracy of each labelling function from the votes on all documents."""
    if len(labellers) > _MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"at most {_MAX_LABELLING_FUNCTIONS} labellers are supported")
    votes = apply_block_udf(
        partial(_encode_vote_patterns, labellers=labellers),
        "pattern long",
        sanitize_text("text"),
    )
    pattern_counts = (
        documents.select(votes["pattern"].alias("pattern"))
        .groupBy("pattern")
        .count()
        .toArrow()
    )
    pattern_counts = pattern_counts.sort_by("pattern")
    patterns = (
        pattern_counts["pattern"].to_numpy()[:, None]
        // 3 ** np.arange(len(labellers))
        % 3
    )
    return LabelModel.estimate(patterns, pattern_counts["count"].to_numpy())


def _extract_features(words: WordFeatures) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix as rows, buckets and values. Values are square roots of per-word frequencies."""
    word_shape = (
        (words.kinds.astype(np.int64) << 16)
        | (words.last.astype(np.int64) << 8)
        | words.last_but_one
    )
    length_bin = np.minimum(words.length, 12) // 3
    feature_groups = (
        words.words.hashes(),
        word_shape,
        combined(words.kinds, words.earlier(words.kinds)),
        combined(length_bin, words.earlier(length_bin)),
        2 * words.stutters + words.in_repeated_pair,
    )
    buckets = (
        (combined(group, index) % _BUCKETS).astype(np.int64)
        for index, group in enumerate(feature_groups)
    )
    flat_indices = np.sort(
        np.concatenate([words.text * _BUCKETS + bucket for bucket in buckets])
    )
    run_starts, counts = find_runs(flat_indices)
    rows, columns = np.divmod(flat_indices[run_starts], _BUCKETS)
    return (
        rows.astype(np.int32),
        columns.astype(np.int32),
        np.sqrt(counts / words.counts[rows], dtype=np.float32),
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier with one weight per hash bucket, and the label model that produced its training labels."""

    weights: np.ndarray
    bias: np.ndarray
    label_model: LabelModel

    def _predict(
        self, texts: int, rows: np.ndarray, buckets: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            np.bincount(rows, self.weights[buckets] * values, texts) + self.bias
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = WordFeatures(texts)
        return self._predict(len(texts), *_extract_features(words)) * (words.counts > 0)

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        label_model: LabelModel,
        labellers: Sequence[LabellingFunction],
    ) -> QualityModel:
        """Fit a logistic regression to the texts' posterior labels."""
        model = cls(np.zeros(_BUCKETS, np.float32), np.zeros(1), label_model)
        word_features = (WordFeatures(texts[block]) for block in blocks(texts))
        batches = [
            (
                label_model.posterior(build_label_matrix(words, labellers)),
                *_extract_features(words),
            )
            for words in word_features
        ]
        optimiser = Adam({"weights": model.weights, "bias": model.bias})
        for epoch in range(_EPOCHS):
            gradients = {"weights": _WEIGHT_DECAY * model.weights, "bias": np.zeros(1)}
            for labels, rows, buckets, values in batches:
                errors = (
                    model._predict(len(labels), rows, buckets, values) - labels
                ) / len(texts)
                gradients["weights"] += np.bincount(
                    buckets, errors[rows] * values, _BUCKETS
                )
                gradients["bias"] += errors.sum()
            optimiser.step(gradients, _LEARNING_RATE * (1 - epoch / _EPOCHS))
        return model


def fit_quality_model(
    documents: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Fit the label model on all documents, and the classifier on a sample of distinct, untruncated texts.

    The sample is limited by both ``max_texts`` and ``max_bytes``.
    """
    label_model = fit_label_model(documents, labellers)
    sample_keys = (
        documents.select(*sampling_columns())
        .filter("bytes > 0")
        .distinct()
        .orderBy("draw")
        .limit(max_texts)
    )
    texts = fetch_sampled_texts(documents, sample_keys, max_bytes)[
        "text"
    ].combine_chunks()
    return QualityModel.train(texts, label_model, labellers)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full text is prose.

    Only ``text`` is read, so identical texts and duplicate rows get the same score. A null or blank text scores 0.
    Empty input returns no rows.
    """
    return with_struct_fields(documents, _score_column(model))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_quality` score is at least ``min_score``."""
    return documents.filter(_score_column(model)["score"] >= min_score)


def _score_column(model: QualityModel) -> Column:
    return apply_block_udf(
        lambda texts: {"score": model.scores(texts)},
        "score double",
        sanitize_text("text"),
    )
