"""Test the corpus queries on edge-case and empty tables."""

from __future__ import annotations

import math

import pytest
from tests.llm.corpora import read_rows
from touchline.llm import queries

OTHER_QUERIES = [
    queries.toxicity_scores,
    queries.page_texts,
    queries.deduplicated_lines,
    queries.personal_data,
    queries.benchmark_contamination,
    queries.token_round_trips,
]


@pytest.mark.parametrize("query", OTHER_QUERIES)
def test_returns_one_row_per_edge_case_document(spark, odd_corpus, query):
    rows = query(spark, odd_corpus).collect()
    assert sorted(row[0] for row in rows) == list(
        range(len(read_rows(odd_corpus, "documents")))
    )
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("query", [*OTHER_QUERIES])
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
