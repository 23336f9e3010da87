"""Shared training utilities for the classifiers: size-limited sampling and an optimiser."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from tillhouse.llm.texts import sanitize_text


def sampling_columns() -> list[Column]:
    """Return ``draw``, a pseudo-random sort key that is equal for duplicate texts, and the text's size in ``bytes``."""
    return [
        xxhash64(sanitize_text("text")).alias("draw"),
        octet_length(sanitize_text("text")).alias("bytes"),
    ]


def fetch_sampled_texts(
    documents: DataFrame, candidates: DataFrame, max_bytes: int
) -> pa.Table:
    """Fetch each candidate's ``text`` in ``draw`` order, skipping any that would take the total over ``max_bytes``.

    ``candidates`` is collected to the driver, so its row count must be bounded.
    """
    sorted_candidates = candidates.toArrow().sort_by("draw")
    fits_budget = np.zeros(len(sorted_candidates), bool)
    for index, size in enumerate(sorted_candidates["bytes"].to_pylist()):
        if size <= max_bytes:
            fits_budget[index], max_bytes = True, max_bytes - size
    selected = broadcast(
        documents.sparkSession.createDataFrame(
            sorted_candidates.filter(fits_budget), candidates.schema
        )
    )
    texts = documents.select(
        *sampling_columns(), sanitize_text("text").alias("text")
    ).join(selected, ["draw", "bytes"])
    return texts.distinct().toArrow().sort_by("draw")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the arrays in ``weights`` in place."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(array), np.zeros_like(array))
            for name, array in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
