"""Shared corpus directory fixtures."""

from __future__ import annotations

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Return a corpus of duplicated edge-case texts and normal texts, with nulls in every table."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(random_text(seed) for seed in range(20)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=list(enumerate(texts)),
        labels=[
            (0, 1, 1),
            (1, None, None),
            (25, 1, 0),
            (25, 1, 0),
            (26, 1, 1),
            (None, 0, 1),
        ],
        benchmark=[(None, random_text(3, 20)), (1, None), (2, "")],
        pages=[(page_id, None, text) for page_id, text in enumerate(texts)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("nothing"))
