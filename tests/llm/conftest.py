"""Fixtures shared by the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.tokens import TOKENIZER_FILE


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE))
