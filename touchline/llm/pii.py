"""Detect PII with regex patterns and a skip-chain conditional random field (CRF).

Names, ID numbers and credentials have no fixed format. They often appear once with a context cue,
as in "Dr. Moreno" or "token = ...", and then again without one. Skip edges between similar tokens
(Sutton and McCallum, 2004) propagate that evidence to every other mention in the same document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import crf
from touchline.llm.frames import bounded_sample, sanitize_text, with_computed_columns
from touchline.llm.mentions import FEATURES, MentionGraph, build_mention_graph
from touchline.llm.pii_patterns import find_pattern_spans

LABELS = ("none", "name", "number", "secret")
# Limits on the training sample: the number of texts, and the length of each.
MAX_TRAINING_TEXTS = 500
MAX_TRAINING_BYTES = 20_000
SPANS_TYPE = "array<struct<kind string, start long, end long>>"

# Prior log odds of each feature for the labels name, number and secret.
_PRIOR_UNARY_WEIGHTS = {
    "bias": (-6, -6, -6),
    "capitalised": (3, -4, 0),
    "upper_case": (2, -4, 0),
    "opens_sentence": (-1, 0, 0),
    "common_word": (-8, 0, -4),
    "after_name_cue": (9, 0, 0),
    "continues_name": (6, 0, 0),
    "in_mailbox": (8, 0, 0),
    "has_digits": (-4, 2, 2),
    "after_number_cue": (0, 7, 0),
    "in_known_number": (0, 8, 0),
    "looks_random": (0, 0, 2),
    "after_secret_cue": (0, 0, 9),
}
# Prior weight for both endpoints of an edge having the same label, by edge type and label.
_PRIOR_PAIRWISE_WEIGHTS = [(0, 1.5, 1.5, 1.5), (0.5, 0.5, 0.5, 0.5), (0, 6.5, 6.5, 6.5)]
PRIOR_WEIGHTS = crf.Weights(
    np.array([(0, *_PRIOR_UNARY_WEIGHTS[name]) for name in FEATURES], float),
    np.array(
        [np.diag(label_weights) for label_weights in _PRIOR_PAIRWISE_WEIGHTS], float
    ),
)

# High-precision features that serve as weak labels when there are no annotations.
_LABELLING_RULES = {
    "after_name_cue": "name",
    "continues_name": "name",
    "in_mailbox": "name",
    "after_number_cue": "number",
    "in_known_number": "number",
    "after_secret_cue": "secret",
}


def _allowed_labels_from_rules(mentions: MentionGraph) -> np.ndarray:
    """Build the mask of allowed labels per token from the labelling rules.

    A token that matches a rule gets that rule's label, and its unlabelled neighbours may take any
    label. All other tokens are labelled "none".
    """
    graph = mentions.graph
    labels = np.zeros(len(mentions.owners), int)
    for feature, label in _LABELLING_RULES.items():
        labels[graph.features[:, FEATURES.index(feature)] > 0] = LABELS.index(label)
    allowed = np.eye(len(LABELS), dtype=bool)[labels]
    for nodes, neighbours in (graph.ends, graph.ends[::-1]):
        allowed[nodes[(labels[nodes] == 0) & (labels[neighbours] > 0)]] = True
    return allowed


def _labels_from_spans(
    mentions: MentionGraph, spans: list[list], kind_to_label
) -> np.ndarray:
    """Return the label of a span that overlaps each node, or 0 if there is none."""
    labels = np.zeros(len(mentions.owners), int)
    starts, ends = (
        mentions.owners << 32 | offsets for offsets in (mentions.starts, mentions.ends)
    )
    for text_id, text_spans in enumerate(spans):
        for kind, start, end in text_spans or ():
            first = np.searchsorted(ends, text_id << 32 | start, "right")
            labels[first : np.searchsorted(starts, text_id << 32 | end)] = (
                kind_to_label(kind)
            )
    return labels


def fit_pii_model(
    docs: DataFrame,
    annotations: str | None = None,
    prior: crf.Weights = PRIOR_WEIGHTS,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> crf.Weights:
    """Fit the CRF on a hash-based sample of at most `max_texts` texts of up to `max_bytes` each.

    `annotations` names a column of ground-truth spans whose kinds are in LABELS. Without it, the
    labelling rules provide weak labels, and the CRF learns how rare PII is elsewhere in the corpus.
    Returns `prior` if the input is empty.
    """
    spans = F.col(annotations) if annotations else F.lit(None)
    texts = docs.select(
        sanitize_text().alias("text"), spans.cast(SPANS_TYPE).alias("spans")
    )
    rows = bounded_sample(
        texts, max_texts, "text", F.octet_length("text") <= max_bytes
    ).collect()
    if not rows:
        return prior
    sample, spans = zip(*rows)
    mentions = build_mention_graph(
        pa.array(sample), [find_pattern_spans(text) for text in sample]
    )
    if annotations:
        allowed = np.eye(len(LABELS), dtype=bool)[
            _labels_from_spans(mentions, spans, LABELS.index)
        ]
    else:
        allowed = _allowed_labels_from_rules(mentions)
    return crf.fit(mentions.graph, allowed, prior)


def find_pii_spans(
    texts: pa.Array, weights: crf.Weights
) -> list[list[tuple[str, int, int]]]:
    """Return the PII spans of each text in a batch: regex matches first, then CRF predictions."""
    spans = [find_pattern_spans(text) for text in texts.to_pylist()]
    mentions = build_mention_graph(texts, spans)
    labels = crf.marginals(mentions.graph, weights).argmax(axis=1)
    labels[_labels_from_spans(mentions, spans, bool) > 0] = 0
    first_nodes = np.flatnonzero(
        ~mentions.joins_previous | (labels != np.roll(labels, 1))
    )
    last_nodes = np.append(first_nodes, len(labels))[1:] - 1
    runs = np.column_stack(
        (
            mentions.owners[first_nodes],
            mentions.starts[first_nodes],
            mentions.ends[last_nodes],
        )
    )
    for label, kind in enumerate(LABELS[1:], 1):
        for text_id, start, end in runs[labels[first_nodes] == label].tolist():
            spans[text_id].append((kind, start, end))
    return spans


def find_personal_data(docs: DataFrame, weights: crf.Weights) -> DataFrame:
    """Add or replace a `spans` column with the `kind`, `start` and `end` of all PII in `text`.

    Offsets are in code points and end-exclusive, and spans are sorted by kind and start. The kinds
    email, ip, card and phone come from regex patterns and are always reported. The CRF adds name,
    number and secret outside those matches; ties between its labels resolve to "none".

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows get the
    same result, and empty input produces empty output. No shuffle is required.
    """
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: (find_pii_spans(texts, weights),),
        f"spans {SPANS_TYPE}",
    )
