"""Test BPE for parity with the tokenizers library and for lossless encode/decode round trips."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, with_conflicting_columns
from tillhouse.llm import bpe, tokens

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\r",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\u1680",
    "\u200b",
    "\0",
    "'",
    "'s",
]
EDGE_CASE_FRAGMENTS += [
    "'ll",
    "a",
    "aaa",
    "The",
    "é",
    "e\u0301",
    "語",
    "あ",
    "🙂",
    "7",
    "²",
    "!",
    ",",
    "...",
    "<|endoftext|>",
    "<|",
]
# A digit and a letter that are only defined in the latest Unicode versions.
EDGE_CASE_FRAGMENTS += ["\U00011de0", "\U000323b0"]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.ByteBpe(tokens.read_tokenizer(spark))


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    vocabulary, library_tokenizer, texts
):
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        tokens.CachedEncoder(vocabulary.encode_all)(pa.array(texts)).to_pylist()
        == expected
    )


def test_encoding_is_correct_after_cache_overflow(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 3)
    encoder = tokens.CachedEncoder(vocabulary.encode_all)
    for text in ["one two", "one two three four", "four three five"]:
        assert encoder(pa.array([text])).to_pylist() == [vocabulary.encode(text)]


def test_edge_case_rows_round_trip(spark, library_tokenizer):
    rows = [(1, None), (2, ""), (None, " no id "), (3, "twice"), (3, "twice")]
    rows += [(4, "ab" * 50_000), (5, "é b\n" * 500_000)]
    result = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, rows)))
    ).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    for row in result:
        ids = library_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            row.text or "",
        )
        assert row["_fields"] == "extra"


def test_decoding_invalid_id_sequences_matches_library(spark, library_tokenizer):
    id_sequences = [
        [127],
        [50256, 99_999, 64],
        library_tokenizer.encode("🙂").ids[:-1] + [64],
    ]
    ids_df = spark.createDataFrame(
        [(np.array(ids, "<u4").tobytes(),) for ids in id_sequences] + [(None,)],
        "ids binary",
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert [row.decoded for row in bpe.decode(ids_df).collect()] == [*expected, ""]


def test_handles_empty_input(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_tokenizer(
            spark, str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
        )
