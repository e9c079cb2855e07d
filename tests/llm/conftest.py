"""Fixtures for the training-data operators."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lexitally.llm import queries
from lexitally.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="session")
def sample_texts(sample_tables):
    """Return the sample dataset's texts, keyed by document ID."""
    table = pq.read_table(f"{sample_tables}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def word_file():
    return tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_file():
    return tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_ids(word_file):
    """Return a reference word-level encoder (text to token IDs) backed by ``tokenizers``."""
    return _load_encoder(word_file)


@pytest.fixture(scope="session")
def byte_ids(byte_file):
    """Return a reference byte-level encoder (text to token IDs) backed by ``tokenizers``."""
    return _load_encoder(byte_file)


def _load_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
