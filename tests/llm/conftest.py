"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """The folder of vocabulary files."""
    return os.environ["TOKENIZER_DIR"]
