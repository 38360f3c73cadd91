"""Fixtures for the corpus operators. TOKENIZER_DIR must point to the directory containing the vocabularies."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
