"""Test PII patterns against reference regexes, and CRF marginals against brute-force enumeration.

All names, addresses, numbers and credentials here are synthetic test data.
"""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_rows,
)
from touchline.llm import crf
from touchline.llm.pii import (
    PRIOR_WEIGHTS,
    SPANS_TYPE,
    find_personal_data,
    fit_pii_model,
    find_pii_spans,
)
from touchline.llm.pii_patterns import find_pattern_spans
from touchline.llm.queries import personal_data

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn_digits = [
        2 * d - 9 * (d > 4) if n % 2 else d for n, d in enumerate(reversed(digits))
    ]
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text):
    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


PII_FRAGMENTS = [
    *"@.+-_ (é٣a10",
    "255",
    "256",
    "007",
    "b.cd",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+44 20 79",
]


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_non_matching_input_takes_linear_time():
    assert find_pattern_spans(f"{'a' * 500_000} {'1' * 500_000}.1.1.1 @") == []


@pytest.mark.parametrize("loops, error", [([], 1e-12), ([(0, 4), (1, 3)], 0.02)])
def test_marginals_are_exact_on_chain_and_approximate_with_skip_edges(loops, error):
    rng = np.random.default_rng(1)
    edges = np.array([*itertools.pairwise(range(5)), *loops])
    graph = crf.Graph(
        rng.integers(0, 2, (5, 4)).astype(float), edges.T, np.arange(len(edges)) % 2
    )
    pairwise = rng.normal(0, 0.4, (2, 3, 3))
    weights = crf.Weights(rng.normal(size=(4, 3)), pairwise + pairwise.swapaxes(1, 2))
    exact = np.zeros((5, 3))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        score = (graph.features @ weights.unary)[range(5), labels].sum()
        score += weights.pairwise[(graph.kinds, *labels[graph.ends])].sum()
        exact[range(5), labels] += np.exp(score)
    assert np.abs(crf.marginals(graph, weights) - exact / exact[0].sum()).max() < error


def detect_pii(texts, weights):
    spans = find_pii_spans(pa.array(texts), weights)
    return [
        [f"{kind} {text[start:end]}" for kind, start, end in text_spans]
        for text, text_spans in zip(texts, spans)
    ]


@pytest.fixture(scope="module")
def weights(spark, small_sample_dir):
    return fit_pii_model(spark.read.parquet(f"{small_sample_dir}/documents.parquet"))


LONG_FILLER = f". {random_text(1, 2_000)} "


@pytest.mark.parametrize(
    "text, introduced, repeated",
    [
        (
            f"é🙂 Moreno{LONG_FILLER}Dr. Ana Moreno{LONG_FILLER}MORENO",
            ["name Ana Moreno"],
            ["name MORENO", "name Moreno"],
        ),
        (
            f"ask Okafor{LONG_FILLER}ada.okafor@example.com",
            ["email ada.okafor@example.com"],
            ["name Okafor"],
        ),
        (
            f'password = "hunter22"{LONG_FILLER}so hunter22 it is',
            ["secret hunter22"],
            ["secret hunter22"],
        ),
        (
            f"+1 (555) 555-0199{LONG_FILLER}or 555-0199",
            ["phone +1 (555) 555-0199"],
            ["number 555-0199"],
        ),
    ],
    ids=["name", "mailbox", "secret", "number"],
)
def test_only_skip_edges_propagate_labels_to_distant_mentions(
    weights, text, introduced, repeated
):
    chain_only = weights._replace(
        pairwise=weights.pairwise * np.array([1, 0, 0])[:, None, None]
    )
    assert detect_pii([text], chain_only) == [introduced]
    assert sorted(detect_pii([text], weights)[0]) == sorted(introduced + repeated)


def test_labels_do_not_propagate_across_documents_or_to_common_words(weights):
    texts = [
        "Mr. Brown ate brown bread. Brown bread is good. Dr.",
        "Brown met New York in 2024. " * 500,
    ]
    assert detect_pii(texts, weights) == [["name Brown"], []]


def test_training_on_annotations_detects_pii_without_cues(spark):
    def make_annotated_example(seed):
        prefix = random_text(seed, 20)
        key = hashlib.sha256(bytes(seed)).hexdigest()[:24]
        return f"{prefix} {key} In 2024", [
            ("secret", len(prefix) + 1, len(prefix) + 25)
        ]

    docs = spark.createDataFrame(
        map(make_annotated_example, range(80)), f"text string, truth {SPANS_TYPE}"
    )
    text, expected_spans = make_annotated_example(999)
    assert find_pii_spans(pa.array([text]), PRIOR_WEIGHTS) == [[]]
    assert find_pii_spans(pa.array([text]), fit_pii_model(docs, "truth")) == [
        expected_spans
    ]


def test_handles_edge_cases_duplicates_and_column_collisions(spark):
    docs = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "10.0.0.1", "10.0.0.1"]]
    )
    docs = docs.withColumn("spans", F.lit(1))
    rows = find_personal_data(docs, fit_pii_model(docs)).collect()
    assert (
        sorted(row.spans for row in rows)
        == [[]] * len(EDGE_CASE_TEXTS) + [[("ip", 0, 8)]] * 2
    )


def test_sample_flags_only_documents_with_pattern_matches_or_secrets(spark, sample_dir):
    rows = collect_by_id(personal_data(spark, sample_dir))
    for doc in read_rows(sample_dir, "documents"):
        row, base_spans = rows[doc["doc_id"]], reference_spans(doc["text"])
        serialised = ",".join(":".join(map(str, span)) for span in base_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialised.encode()).hexdigest()
        assert row.spans.startswith(serialised)
        has_secret = 'token = "' in doc["text"].lower()
        assert ("secret" in row.spans) == has_secret and bool(row.spans) == bool(
            base_spans or has_secret
        )


@pytest.mark.parametrize(
    "cue, kind, value",
    [
        # The numbers and the name are synthetic.
        ("IBAN", "number", "DE00 1234 0044 0532 0130 00"),
        ("tel", "number", "01 23 45 67 89"),
        ("account", "number", " ".join(map(str, range(10, 50)))),
        ("Dr.", "name", "Ana Maria Luisa Carmen Moreno Vidal"),
    ],
)
def test_span_after_cue_covers_exactly_the_multi_token_value(cue, kind, value):
    texts = pa.array([f"{cue} {value}, 77 and 88", f"{cue} {value}", "99 98"])
    span = kind, len(cue) + 1, len(cue) + 1 + len(value)
    assert find_pii_spans(texts, PRIOR_WEIGHTS) == [[span], [span], []]
