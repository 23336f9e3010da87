"""Shared utilities for byte-level tokenizers: file loading, word caching and token ID serialization."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_binary_buffers,
    sizes_to_offsets,
)
from tillhouse.sources.files import read_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_CACHED_WORDS = 1_000_000

_WORDS_PER_CALL = 100


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file. A path without a URI scheme is resolved on the driver's local filesystem."""
    return read_bytes(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    )


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Load and validate a byte-level BPE tokenizer's JSON definition, by default from ``$TOKENIZER_DIR``.

    The contents are shipped to executors with the job.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    definition = json.loads(read_vocabulary(spark, path))
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token.get(name)
            for token in definition["added_tokens"]
            for name in ("lstrip", "rstrip", "single_word")
        ),
        *(
            re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return json.dumps(definition | {"truncation": None, "padding": None})


def pack_token_ids(ids: pa.Array) -> pa.Array:
    """Pack each list of token IDs into a binary value of little-endian uint32s, the format that trainers memory-map."""
    data = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
    return to_binary_array(data, 4 * sizes_to_offsets(ids.value_lengths().to_numpy()))


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: text starts, whitespace after non-whitespace, and a period or comma after a-z."""
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    # In UTF-8, all non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    after_whitespace = (
        np.roll(is_whitespace, 1)
        | np.roll(data == 0xC2, 2)
        | np.roll((data >= 0xE1) & (data <= 0xE3), 3)
    )
    after_letter = np.roll((data >= ord("a")) & (data <= ord("z")), 1)
    is_word_start = (is_whitespace & ~after_whitespace) | (
        after_letter & ((data == ord(".")) | (data == ord(",")))
    )
    is_word_start[offsets[offsets < len(data)]] = True
    return np.flatnonzero(is_word_start)


class WordEncoder:
    """Encode words in concatenated chunks, which is much faster in ``tokenizers``, and split the token IDs by word."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        token_sizes = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        token_sizes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.array(
            [token_sizes.get(token_id, 0) for token_id in range(max(token_sizes) + 1)],
            np.int32,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def __call__(self, words: pa.Array) -> pa.Array:
        data, offsets = get_binary_buffers(words)
        forced_splits = offsets[~np.isin(offsets, find_word_starts(data, offsets[:1]))]
        chunks = (
            to_binary_array(data, np.union1d(forced_splits, offsets[::_WORDS_PER_CALL]))
            .cast(pa.string())
            .to_pylist()
        )
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return to_list_array(
            ids,
            np.diff(np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)),
        )


class CachedEncoder:
    """Encode texts word by word, calling ``encode_words`` only for cache misses."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]) -> None:
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        if (
            len(self._words) > MAX_CACHED_WORDS
            or self._ids.nbytes > 64 * MAX_CACHED_WORDS
        ):
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(uncached_words.cast(pa.string()))]
        )
        return cache_indices

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_binary_buffers(texts)
        word_starts = find_word_starts(data, offsets)
        words = to_binary_array(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        cache_indices = self._places(words.dictionary)
        ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        token_offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        return to_list_array(
            ids.flatten(), np.diff(token_offsets[np.searchsorted(word_starts, offsets)])
        )
