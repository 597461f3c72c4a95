"""Corpus fixtures shared by all operator tests."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Edge cases: nulls in every column, blank and very long texts, duplicate ids and rows, column name conflicts."""
    return corpus.write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), corpus.ODD_ROWS, corpus.ODD_ITEMS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpus.write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])
