"""Toxicity scoring with a bidirectional GRU with attention, applied to sliding windows over each text.

A text's score is the maximum over its windows, so one abusive passage is not diluted by a long text. Training
uses the same max pooling, and therefore needs only document-level labels.

Each word is represented both by its own embedding and by those of its character n-grams, which generalise to
unseen spellings. Both are randomly initialised and trained jointly with the network. With only a few hundred
labels they would overfit to the rare words of each toxic text. Every step therefore also applies L1 shrinkage
(soft thresholding), so that only features with a consistent gradient stay non-zero.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.random import Generator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    get_binary_buffers,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    rolling_reduce,
)
from tillhouse.llm.gru import Weights, compute_gradients, init_weights, compute_logits
from tillhouse.llm.texts import (
    TokenizedBlock,
    blocks,
    hash_strings,
    apply_block_udf,
    sanitize_text,
    sliding_windows,
    with_struct_fields,
)
from tillhouse.llm.training import Adam, fetch_sampled_texts, sampling_columns, sigmoid

TOXICITY_THRESHOLD = 0.3
WINDOW_WORDS, WINDOW_STRIDE = 128, 96
# Size limits for the labelled training sample.
MAX_TOXIC_TEXTS = 1_500
MAX_CLEAN_TEXTS = 3_500
MAX_TRAINING_BYTES = 20 * 2**20

_NGRAM_BYTES = 7
_UNITS, _DIMENSIONS, _BUCKETS = 8, 3, 2**19
# Scales down the n-gram embeddings, since several are summed per word.
_NGRAM_SCALE = 0.3
_STEPS = 150
_TOXIC_PER_STEP = 24
_CLEAN_PER_STEP = 40
_LEARNING_RATE = 0.04
_EMBEDDING_RATE = 0.03
_INITIAL_SPREAD = 0.01
# Features that occur in fewer toxic texts would only overfit, so they get no embedding.
_MIN_TEXTS = 3
# L1 shrinkage applied to the embeddings at each step, as a fraction of their learning rate.
_SHRINKAGE = 0.25
# Dropout rates for the word and n-gram embeddings, applied per distinct word.
_DROPOUT = (0.7, 0.3)
_WINDOW_BATCH_SIZE = 768
_PUNCTUATION = string.punctuation + "…–—‘’“”«»¿¡"


class _BlockFeatures:
    """Hashed word and character n-gram features for a block of texts, with the overlapping windows that cover it."""

    def __init__(self, texts: pa.Array) -> None:
        tokenized = TokenizedBlock.of(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(tokenized.vocabulary), _PUNCTUATION
        ).dictionary_encode()
        self.codes = normalized.indices.to_numpy()[tokenized.codes]
        self.counts = tokenized.counts
        self.word_buckets = (hash_strings(normalized.dictionary) % _BUCKETS).astype(
            np.int32
        )

        # Pad each word so that the n-grams at its boundaries capture short prefixes and suffixes.
        padding = " " * (_NGRAM_BYTES - 3)
        data, offsets = get_binary_buffers(
            pc.binary_join_element_wise(padding, normalized.dictionary, padding, "")
        )
        self.gram_counts = np.diff(offsets) - _NGRAM_BYTES + 1
        self.gram_starts = sizes_to_offsets(self.gram_counts)[:-1]
        ngram_hashes = rolling_reduce(data, _NGRAM_BYTES)[
            concat_ranges(offsets[:-1], self.gram_counts)
        ]
        self.gram_buckets = (_BUCKETS + ngram_hashes % _BUCKETS).astype(np.int32)

        last_start = np.maximum(self.counts - WINDOW_WORDS, 0)
        self.windows_per_text = np.where(
            self.counts > 0, -(-last_start // WINDOW_STRIDE) + 1, 0
        )
        self.window_texts = segment_ids(self.windows_per_text)
        relative_starts = np.minimum(
            concat_ranges(0, self.windows_per_text) * WINDOW_STRIDE,
            last_start[self.window_texts],
        )
        self._window_starts = (
            sizes_to_offsets(self.counts)[self.window_texts] + relative_starts
        )

    def windows(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return word codes with shape (step, window). Texts shorter than a window are padded with -1."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        codes = self.codes.take(self._window_starts[indices] + steps, mode="clip")
        return np.where(steps < self.counts[self.window_texts[indices]], codes, -1)

    def frequencies(self) -> np.ndarray:
        """Return each bucket's document frequency. An n-gram's is summed over the distinct words containing it."""
        pairs = np.sort(segment_ids(self.counts) * len(self.word_buckets) + self.codes)
        doc_freqs = np.bincount(
            pairs[find_runs(pairs)[0]] % len(self.word_buckets),
            minlength=len(self.word_buckets),
        )
        return np.bincount(
            self.buckets(),
            np.append(doc_freqs, np.repeat(doc_freqs, self.gram_counts)),
            2 * _BUCKETS,
        )

    def buckets(self) -> np.ndarray:
        """Return the hash buckets of the distinct words, followed by those of their n-grams."""
        return np.append(self.word_buckets, self.gram_buckets)


def _drop_near_duplicates(texts: pa.Array) -> np.ndarray:
    """Return the indices of the texts that contain words, keeping one per group of near-duplicates.

    Near-duplicates would otherwise inflate the document frequency of every word they contain.
    """
    signatures = np.zeros(len(texts), np.uint64)
    for block in blocks(texts):
        words = TokenizedBlock.of(texts[block])
        hashes = words.hashes()
        np.add.at(signatures[block], segment_ids(words.counts), hashes >> 32 | 1)
        rows, _, starts = sliding_windows(words.counts, 4)
        np.maximum.at(signatures[block], rows, rolling_reduce(hashes, 4)[starts])
    unique_signatures, first_indices = np.unique(signatures, return_index=True)
    return np.sort(first_indices[unique_signatures > 0])


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights and an embedding table of shape (dimension, bucket), with word buckets before n-gram buckets."""

    weights: Weights
    embeddings: np.ndarray

    def _word_vectors(self, features: _BlockFeatures) -> np.ndarray:
        """Return the input vector for each distinct word, plus a final row of zeros for padding."""
        word_embeds = self.embeddings.take(features.word_buckets, axis=1)
        ngram_embeds = np.add.reduceat(
            self.embeddings.take(features.gram_buckets, axis=1),
            features.gram_starts,
            axis=1,
        )
        return np.pad(
            np.hstack([word_embeds.T, _NGRAM_SCALE * ngram_embeds.T]), ((0, 1), (0, 0))
        ).copy(order="C")

    def _worst_windows(
        self, features: _BlockFeatures, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and logit of the highest-scoring window of each text that contains words."""
        logits = np.empty(len(features.window_texts))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            codes = features.windows(batch := slice(start, start + _WINDOW_BATCH_SIZE))
            logits[batch] = compute_logits(
                self.weights, vectors.take(codes, axis=0), codes >= 0
            )
        last_indices = np.cumsum(features.windows_per_text)[features.counts > 0] - 1
        top_windows = np.lexsort((logits, features.window_texts))[last_indices]
        return top_windows, logits[top_windows]

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = _BlockFeatures(texts)
        scores = np.zeros(len(texts))
        scores[features.counts > 0] = sigmoid(
            self._worst_windows(features, self._word_vectors(features))[1]
        )
        return scores

    def _gradients(
        self, features: _BlockFeatures, labels: np.ndarray, rng: Generator
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate cross-entropy through each text's top window, returning weight and bucket gradients."""
        keep_mask = np.repeat(
            rng.random((len(features.word_buckets) + 1, 1)) >= _DROPOUT,
            _DIMENSIONS,
            axis=1,
        )
        vectors = self._word_vectors(features) * keep_mask
        codes = features.windows(self._worst_windows(features, vectors)[0])
        weight_grads, input_grads = compute_gradients(
            self.weights,
            vectors[codes],
            codes >= 0,
            lambda logits: (sigmoid(logits) - labels) / len(labels),
        )
        vector_grads = np.zeros_like(vectors)
        np.add.at(vector_grads, codes, input_grads)
        word_grads, ngram_grads = np.vsplit((vector_grads * keep_mask)[:-1].T, 2)
        return weight_grads, np.hstack(
            [
                word_grads,
                np.repeat(_NGRAM_SCALE * ngram_grads, features.gram_counts, axis=1),
            ]
        )

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, toxic_odds: float, seed: int = 0
    ) -> ToxicityModel:
        """Train on a sample from a corpus whose ratio of toxic to clean texts is ``toxic_odds``.

        If either class has no text that contains words, the model scores every text 0.
        """
        rng = np.random.default_rng(seed)
        model = cls(
            init_weights(2 * _DIMENSIONS, _UNITS, rng),
            np.zeros((_DIMENSIONS, 2 * _BUCKETS), "f"),
        )
        classes = [texts.filter(labels == label) for label in (False, True)]
        classes = [
            class_texts.take(_drop_near_duplicates(class_texts))
            for class_texts in classes
        ]
        if not min(map(len, classes)):
            model.weights["output_bias"][:] = -np.inf
            return model

        is_trainable = (
            sum(
                _BlockFeatures(classes[1][block]).frequencies()
                for block in blocks(classes[1])
            )
            >= _MIN_TEXTS
        )
        # Trainable buckets are indexed from 1, so all other gradients accumulate in slot 0 and are discarded.
        trainable = np.flatnonzero(is_trainable)
        bucket_slots = np.cumsum(is_trainable) * is_trainable
        table = _INITIAL_SPREAD * rng.standard_normal((_DIMENSIONS, len(trainable)))
        network_opt = Adam(model.weights)
        table_opt = Adam({"table": table})
        sizes = (_CLEAN_PER_STEP, _TOXIC_PER_STEP)
        for step in range(_STEPS):
            model.embeddings[:, trainable], lr_scale = table, min(
                1, 2 * (1 - step / _STEPS)
            )
            batch = [
                pool.take(rng.integers(len(pool), size=n))
                for pool, n in zip(classes, sizes, strict=True)
            ]
            features = _BlockFeatures(pa.concat_arrays(batch))
            weight_grads, bucket_grads = model._gradients(
                features, np.repeat([False, True], sizes), rng
            )
            batch_slots = bucket_slots[features.buckets()]
            table_grads = np.stack(
                [
                    np.bincount(batch_slots, grad, len(trainable) + 1)[1:]
                    for grad in bucket_grads
                ]
            )
            network_opt.step(weight_grads, lr_scale * _LEARNING_RATE)
            table_opt.step(
                {"table": table_grads}, table_lr := lr_scale * _EMBEDDING_RATE
            )
            table -= np.clip(table, -table_lr * _SHRINKAGE, table_lr * _SHRINKAGE)
        model.embeddings[:, trainable] = table
        model.weights["output_bias"] += np.log(
            toxic_odds * _CLEAN_PER_STEP / _TOXIC_PER_STEP
        )
        return model


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic_texts: int = MAX_TOXIC_TEXTS,
    max_clean_texts: int = MAX_CLEAN_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train on a sample of distinct, untruncated, labelled texts that satisfies all three size limits.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and a
    text with conflicting labels is treated as toxic.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    candidates = documents.select("doc_id", *sampling_columns()).join(
        doc_labels, "doc_id"
    )
    candidates = candidates.groupBy("draw", "bytes").agg(F.max("toxic").alias("toxic"))
    toxic = candidates.filter("toxic").orderBy("draw").limit(max_toxic_texts)
    clean = candidates.filter("NOT toxic").orderBy("draw").limit(max_clean_texts)
    sample = fetch_sampled_texts(documents, toxic.union(clean), max_bytes)
    (odds,) = doc_labels.agg(
        (count_if("toxic") + 1) / (count_if(~col("toxic")) + 1)
    ).first()
    return ToxicityModel.train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), odds
    )


def _toxicity_score(model: ToxicityModel) -> Column:
    return apply_block_udf(
        lambda texts: {"score": model.scores(texts)},
        "score double",
        sanitize_text("text"),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column: the maximum toxicity, from 0 to 1, over each text's windows.

    Only ``text`` is read, so identical texts and duplicate rows get the same score. Null or blank texts score 0.
    Empty input returns no rows.
    """
    return with_struct_fields(documents, _toxicity_score(model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return, unchanged, the rows that :func:`score_toxicity` scores below ``threshold``."""
    return documents.filter(_toxicity_score(model)["score"] < threshold)
