"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a DataFrame with ``doc_id`` and ``text`` columns."""
    return lambda *rows: frame("doc_id long, text string", *rows)


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    """Return the directory containing the tokenizer files."""
    return Path(os.environ["TOKENIZER_DIR"])
