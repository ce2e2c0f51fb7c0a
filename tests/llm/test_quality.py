"""Test the quality log-likelihood ratio against a reference computation and held-out labels."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id, documents, random_text, read_rows, words
from touchline.llm.corpus import read_table, trusted_documents
from touchline.llm.quality import fit_log_ratios, score_quality


def ngrams(text):
    tokens = re.findall(r"[A-Za-z0-9]+|[^A-Za-z0-9\s]+", text)
    return [*tokens, *itertools.pairwise(tokens)]


def test_log_ratio_matches_smoothed_multinomial_reference(spark):
    texts = ["the cat sat, the cat slept.", "the dog sat.", "buy!! now!! buy!!", "cat"]
    raw_counts, trusted_counts = (
        Counter(n for text in corpus for n in ngrams(text))
        for corpus in (texts, texts[:2])
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    ratios = fit_log_ratios(documents(spark, texts), documents(spark, texts[:2]))
    for row in score_quality(documents(spark, texts), ratios).collect():
        log_ratios = [
            math.log((trusted_counts[n] + 1) / (raw_counts[n] * trusted_fraction + 1))
            for n in ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(sum(log_ratios) / len(log_ratios))


def test_classifies_held_out_documents_correctly(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trusted_docs = trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    predictions = collect_by_id(score_quality(docs, fit_log_ratios(docs, trusted_docs)))
    held_out = [row for row in read_rows(sample_dir, "labels") if row["doc_id"] % 2]
    pairs = [(row["quality"], predictions[row["doc_id"]]) for row in held_out]
    confusion_matrix = Counter(
        (label, prediction.kept)
        for label, prediction in pairs
        if not prediction.base_failed
    )
    assert (
        confusion_matrix[1, False] == confusion_matrix[0, True] == 0
        and confusion_matrix[0, False] >= 5
    )


def test_prediction_is_independent_of_document_length(spark):
    high_quality = [random_text(seed, 200) for seed in range(60)]
    low_quality = [
        " | ".join(words(seed, count))
        for seed, count in enumerate((12, 300, 8_000), 100)
    ]
    texts = [
        *high_quality,
        random_text("short", 12),
        random_text("long", 8_000),
        *low_quality,
    ]
    ratios = fit_log_ratios(documents(spark, texts), documents(spark, high_quality))
    predictions = collect_by_id(score_quality(documents(spark, texts), ratios))
    assert [predictions[n].kept for n in range(len(texts))] == [True] * 62 + [False] * 3


def test_empty_trusted_set_falls_back_to_rules_with_inclusive_threshold(spark):
    docs = documents(spark, [(1, random_text(1)), (1, random_text(1)), (None, None)])
    ratios = fit_log_ratios(docs, docs.limit(0))
    assert not np.any(ratios)
    scored_df = score_quality(
        docs.withColumns({"kept": F.lit("old"), "n_words": F.lit(-1)}), ratios, 0.0
    )
    assert Counter((row.n_words, row.kept) for row in scored_df.collect()) == {
        (80, True): 2,
        (0, False): 1,
    }


def test_trusted_documents_excludes_conflicting_and_null_labels(spark):
    labels = spark.createDataFrame(
        [(0, 1), (0, 1), (1, 1), (1, 0), (2, None)], "doc_id long, quality int"
    )
    assert trusted_documents(documents(spark, ["a", "b", "c"]), labels).collect() == [
        (0, "a")
    ]
