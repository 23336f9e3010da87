"""Byte-level BPE: encoding with a priority queue of merges, and decoding by concatenation."""

from __future__ import annotations

import json
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex, pre_tokenizers

from tillhouse.llm.arrays import to_binary_array, get_binary_buffers
from tillhouse.llm.texts import apply_block_udf, sanitize_text, with_struct_fields
from tillhouse.llm.tokens import CachedEncoder, pack_token_ids, read_tokenizer

# Pre-tokenization pattern that byte-level tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_SYMBOL = -1


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Vocabulary files store visible Latin-1 bytes as themselves, and all other bytes in order from U+0100.
    """
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }


class ByteBpe:
    """Byte-level BPE tokenizer built from the vocabulary and ranked merges in a tokenizer's JSON."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        alphabet = _byte_alphabet()
        vocab = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        self._byte_ids = [vocab[char] for char in sorted(alphabet, key=alphabet.get)]

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(regex.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        self._special = regex.compile(f"({special_pattern or '(?!)'})")
        self._split = regex.compile(SPLIT_PATTERN)
        self._exact_split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")

        id_to_bytes = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        # The extra last entry is the fallback for out-of-vocabulary ids.
        self.strings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merges to one piece in O(n log n), lowest rank first and leftmost on ties.

        The symbols form a doubly linked list. The heap uses lazy deletion: entries for pairs that a
        merge invalidates stay in it and are skipped when popped.
        """
        get_rank, merges = self._ranks.get, self._merges
        symbols = [self._byte_ids[byte] for byte in piece]
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        # One sentinel covers both ends, since index -1 wraps around to the last element.
        symbols.append(_NO_SYMBOL)
        prev_links = list(range(-1, len(piece)))
        next_links = list(range(1, len(piece) + 1))
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            if symbols[pos] != left or symbols[right_pos := next_links[pos]] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def _pieces(self, text: str) -> list[str]:
        if text.lstrip().isprintable():
            return self._split.findall(text)
        # Regex engines disagree on recently assigned Unicode characters, so fall back to the reference implementation.
        return [piece for piece, _ in self._exact_split.pre_tokenize_str(text)]

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids, mapping special token strings to their own ids."""
        ids = []
        for part in self._special.split(text):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
            else:
                for piece in self._pieces(part):
                    ids += self.merge(piece.encode())
        return ids

    def encode_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self.encode, texts.to_numpy(zero_copy_only=False)), pa.list_(pa.int32())
        )


def _encode(texts: pa.Array, encoder: CachedEncoder) -> dict:
    ids = encoder(texts)
    return {
        "ids": pack_token_ids(ids),
        "n_tokens": ids.value_lengths().cast(pa.int64()),
    }


def _decode(packed: pa.Array, strings: pa.Array) -> dict:
    data, offsets = get_binary_buffers(packed)
    if np.any(offsets % 4):
        raise ValueError("ids must be whole 32-bit integers")
    token_bytes, token_offsets = get_binary_buffers(
        strings.take(np.minimum(data.view("<u4"), len(strings) - 1))
    )
    texts = to_binary_array(token_bytes, token_offsets[offsets // 4]).to_pylist()
    return {
        "decoded": pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
    }


def encode(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize the full ``text``, adding ``ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    No special tokens are added and there is no truncation or padding, so a null or empty text has no ids.
    Existing columns with the same names are replaced. Rows are encoded independently and are not
    deduplicated; empty input returns no rows.
    """
    encoder = CachedEncoder(
        ByteBpe(read_tokenizer(documents.sparkSession, tokenizer_path)).encode_all
    )
    encoded = apply_block_udf(
        partial(_encode, encoder=encoder),
        "ids binary, n_tokens long",
        sanitize_text("text"),
    )
    return with_struct_fields(documents, encoded)


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a new or replaced ``decoded`` column.

    Null ids decode to an empty string. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    strings = ByteBpe(read_tokenizer(encoded.sparkSession, tokenizer_path)).strings
    ids = coalesce("ids", lit(b""))
    return with_struct_fields(
        encoded,
        apply_block_udf(partial(_decode, strings=strings), "decoded string", ids),
    )
