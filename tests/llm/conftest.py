from __future__ import annotations

import os

import pytest

from tapehouse.llm.corpus import resolve_tokenizer_path
from tapehouse.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir) -> str:
    return resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_dir) -> str:
    return resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
