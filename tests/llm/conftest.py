"""Shared fixtures and Hypothesis settings for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from ratemill.llm.vocabularies import TOKENIZER_DIR_ENV_VAR
from tests.llm.corpora import Document, make_corpus_with_duplicates

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def corpus() -> list[Document]:
    return make_corpus_with_duplicates()


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file: Path) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))
