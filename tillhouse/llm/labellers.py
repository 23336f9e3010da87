"""Labelling functions for weak supervision: cheap, overlapping heuristics that vote on whether a text is prose, or abstain."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    get_binary_buffers,
    combined,
    sizes_to_offsets,
    segment_ids,
)
from tillhouse.llm.texts import TokenizedBlock

ABSTAIN, GOOD, BAD = 0, 1, 2
# Bit flags for character classes.
LOWER = 1
UPPER = 2
DIGIT = 4
STOP = 8
PAUSE = 16
SYMBOL = 32
# Sentence-ending and mid-sentence punctuation found in ordinary prose.
_STOPS = ".?!…。？！।؟"
_PAUSES = ",;:'\"()-–—‘’“”«»¿¡，、"


def _classify_character(character: str) -> int:
    if character in _STOPS or character in _PAUSES:
        return STOP if character in _STOPS else PAUSE
    category = unicodedata.category(character)
    return (
        UPPER
        if category == "Lu"
        else {"L": LOWER, "M": LOWER, "N": DIGIT}.get(category[0], SYMBOL)
    )


class WordFeatures:
    """Per-word features for a block of texts, used by the labelling functions and the scorer."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedBlock.of(texts)
        self.counts = words.counts
        self.text = segment_ids(words.counts)
        code_points = np.frombuffer(
            get_binary_buffers(words.vocabulary)[0]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            "<u4",
        )
        class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
        for code_point in np.flatnonzero(np.bincount(code_points)):
            class_lookup[code_point] = _classify_character(chr(code_point))
        char_classes = class_lookup[code_points]
        lengths = pc.utf8_length(words.vocabulary).to_numpy()
        starts = sizes_to_offsets(lengths)[:-1]
        letter_counts = np.add.reduceat(
            (char_classes <= UPPER).astype(np.int32), starts
        )

        self.length = lengths[words.codes]
        self.letters = letter_counts[words.codes]
        self.kinds = np.bitwise_or.reduceat(char_classes, starts)[words.codes]
        self.last = char_classes[starts + lengths - 1][words.codes]
        self.last_but_one = np.where(
            lengths > 1, char_classes[starts + lengths - 2], 0
        )[words.codes]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, word_values, len(self.counts))

    def share(self, word_values: np.ndarray) -> np.ndarray:
        return self.total(word_values) / np.maximum(self.counts, 1)

    def earlier(self, word_values: np.ndarray, distance: int = 1) -> np.ndarray:
        """Lag the values by ``distance`` words within each text, filling with -1."""
        lagged = np.full(len(word_values), -1, np.int64)
        same_text = self.text[distance:] == self.text[:-distance]
        lagged[distance:][same_text] = word_values[:-distance][same_text]
        return lagged

    def _occurrences(self, keys: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(
            combined(keys, self.text), return_inverse=True, return_counts=True
        )
        return counts[inverse]

    @cached_property
    def word_occurrences(self) -> np.ndarray:
        """Term frequency of each word within its text."""
        return self._occurrences(self.words.codes)

    @cached_property
    def in_repeated_pair(self) -> np.ndarray:
        return (
            self._occurrences(
                combined(self.words.codes, self.earlier(self.words.codes))
            )
            > 1
        )

    @cached_property
    def stutters(self) -> np.ndarray:
        """Mask of words that repeat either of the two preceding words."""
        codes = self.words.codes
        return (codes == self.earlier(codes)) | (codes == self.earlier(codes, 2))

    @cached_property
    def noisy(self) -> np.ndarray:
        return (self.kinds & SYMBOL > 0) | (self.last & self.last_but_one == STOP)

    @cached_property
    def plain(self) -> np.ndarray:
        return (self.kinds & (LOWER | DIGIT) == LOWER) & ~self.noisy


class LabellingFunction(NamedTuple):
    """A heuristic that votes GOOD or BAD when a text metric falls in the corresponding inclusive range.

    It abstains outside both ranges and on texts shorter than ``min_words``.
    """

    name: str
    measure: Callable[[WordFeatures], np.ndarray]
    good: tuple[float, float]
    bad: tuple[float, float]
    min_words: int = 1


def _letter_ratio(words: WordFeatures) -> np.ndarray:
    return words.total(words.letters) / np.maximum(words.total(words.length), 1)


def _sentence_end_ratio(words: WordFeatures) -> np.ndarray:
    return words.share((words.last == STOP) & ~words.noisy & ~words.stutters)


def _short_word_ratio(words: WordFeatures) -> np.ndarray:
    """Return the fraction of short words, a proxy for stop words that needs no per-language list."""
    return words.share(words.plain & (words.letters <= 3) & ~words.stutters)


def _simpson_index(words: WordFeatures) -> np.ndarray:
    """Return the probability that two words sampled from a text without replacement are identical."""
    return words.share(words.word_occurrences - 1) / np.maximum(words.counts - 1, 1)


def _root_type_token_ratio(words: WordFeatures) -> np.ndarray:
    """Return distinct words / sqrt(total words), which is less length-sensitive than the plain type-token ratio."""
    return words.total(1 / words.word_occurrences) / np.sqrt(
        np.maximum(words.counts, 1)
    )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "plain_words",
        lambda words: words.share(words.plain),
        good=(0.8, 1),
        bad=(0, 0.6),
        min_words=20,
    ),
    LabellingFunction(
        "noisy_words",
        lambda words: words.share(words.noisy),
        good=(0, 0.05),
        bad=(0.3, 1),
    ),
    LabellingFunction(
        "letters", _letter_ratio, good=(0.92, 1), bad=(0, 0.75), min_words=20
    ),
    LabellingFunction(
        "lower_case",
        lambda words: words.share(words.kinds & LOWER),
        (0.85, 1),
        (0, 0.6),
        min_words=20,
    ),
    LabellingFunction(
        "stutters",
        lambda words: words.share(words.stutters),
        good=(0, 0.1),
        bad=(0.35, 1),
        min_words=10,
    ),
    LabellingFunction(
        "repeated_pairs",
        lambda words: words.share(words.in_repeated_pair),
        (0, 0.3),
        (0.8, 1),
        min_words=20,
    ),
    LabellingFunction(
        "concentration", _simpson_index, good=(0, 0.04), bad=(0.07, 1), min_words=20
    ),
    LabellingFunction(
        "richness",
        _root_type_token_ratio,
        good=(4, math.inf),
        bad=(0, 2.2),
        min_words=20,
    ),
    LabellingFunction(
        "sentence_ends",
        _sentence_end_ratio,
        good=(0.03, 0.3),
        bad=(0, 0.01),
        min_words=40,
    ),
    LabellingFunction(
        "short_words", _short_word_ratio, good=(0.15, 0.7), bad=(0, 0.05), min_words=40
    ),
)


def build_label_matrix(
    words: WordFeatures, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return a matrix of votes with one row per text and one column per labelling function."""
    label_matrix = np.full((len(words.counts), len(labellers)), ABSTAIN, np.int8)
    for column, labeller in zip(label_matrix.T, labellers, strict=True):
        metric_values = labeller.measure(words)
        has_min_words = words.counts >= labeller.min_words
        for vote, (low, high) in ((GOOD, labeller.good), (BAD, labeller.bad)):
            column[has_min_words & (low <= metric_values) & (metric_values <= high)] = (
                vote
            )
    return label_matrix
