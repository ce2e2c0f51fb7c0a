"""Build the skip-chain CRF graph of candidate PII tokens for a batch of texts.

Plain lower-case words can only take the non-PII label, so they are excluded from the graph. This
gives the same beliefs as clamping them to that label, and they still contribute through their
neighbours' features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import find_in_sorted, is_run_start
from touchline.llm.crf import Graph
from touchline.llm.texts import Spans, TextBlock, byte_lookup_table

FEATURES = (
    "bias",
    "capitalised",
    "upper_case",
    "opens_sentence",
    "common_word",
    "after_name_cue",
    "continues_name",
    "in_mailbox",
    "has_digits",
    "after_number_cue",
    "in_known_number",
    "looks_random",
    "after_secret_cue",
)
# Edges link a token to an adjacent token, to the next token with the same stem, and to the nearest
# token with the same stem that has a cue feature.
EDGE_KINDS = ("adjacent", "repeated", "introduced")

# Cue words that precede a person's name, an identifying number or a credential.
_NAME_CUES = (
    "mr mrs ms miss mx dr prof sir dear herr frau mme mlle monsieur madame señor señora"
)
_NAME_FIELDS = "name surname author patient customer nom nombre"
_NUMBER_CUES = "phone telephone tel mobile fax ssn passport iban account"
_SECRET_FIELDS = "password passwd passphrase pwd secret token apikey key pin"
_LINKING_WORDS = "is ist est es"
_NUMBER_WORDS = "number no nr"

_ENDS_SENTENCE = byte_lookup_table(".!?\n")
_ASSIGNS = byte_lookup_table("=:")
_JOINS = byte_lookup_table(" -_'/")
_RANDOM_TOKEN_BYTES = 20


class MentionGraph(NamedTuple):
    """A CRF graph with each node's text index, code point offsets and joins-previous flag."""

    graph: Graph
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    joins_previous: np.ndarray


class _Tokens:
    """Alphanumeric tokens, dictionary-encoded so that predicates run once per distinct token."""

    def __init__(self, block: TextBlock):
        self.block = block
        self.spans = block.runs(block.is_alphanumeric())
        encoded = block.strings(self.spans).dictionary_encode()
        self._distinct = encoded.dictionary
        self._numbers = encoded.indices.to_numpy()
        self._lowered = pc.utf8_lower(self._distinct)
        # Tokens in a text share a `similar` key if they match ignoring case and any trailing "s".
        stems = pc.utf8_rtrim(self._lowered, "s").dictionary_encode()
        self.similar = self.spans.owners * len(stems) + self._each(stems.indices)
        self.opens_text = is_run_start(self.spans.owners)
        self.gaps = Spans(
            np.roll(self.spans.ends, 1), self.spans.starts, self.spans.owners
        )

    def _each(self, values: pa.Array) -> np.ndarray:
        return values.to_numpy(False).take(self._numbers)

    def are(self, predicate) -> np.ndarray:
        return self._each(predicate(self._distinct))

    def among(self, words: str) -> np.ndarray:
        return self._each(
            pc.is_in(self._lowered, pa.array(words.split(), self._lowered.type))
        )

    def follow(self, mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & ~self.opens_text

    def gap_has(self, byte_table: np.ndarray) -> np.ndarray:
        """Return a mask of tokens whose preceding gap contains a byte from `byte_table`."""
        next_token_indices = np.searchsorted(
            self.spans.starts, np.flatnonzero(byte_table.take(self.block.data))
        )
        return np.bincount(next_token_indices, minlength=len(self.similar) + 1)[:-1] > 0


def _pattern_token_masks(
    tokens: _Tokens, texts: list[str], pattern_spans: list[list]
) -> dict:
    """Return masks of the tokens in an email local part, a card number or a phone number."""
    masks = {
        kind: np.zeros(len(tokens.similar), bool) for kind in ("email", "card", "phone")
    }
    token_indices = np.flatnonzero(
        np.array([bool(spans) for spans in pattern_spans])[tokens.spans.owners]
    )
    text_ids = tokens.spans.owners[token_indices]
    position_keys = (
        text_ids << 32 | tokens.block.code_points(tokens.spans.take(token_indices))[0]
    )
    for text_id, spans in enumerate(pattern_spans):
        for kind, start, end in (span for span in spans if span[0] in masks):
            end = texts[text_id].index("@", start) if kind == "email" else end
            lo, hi = np.searchsorted(
                position_keys, (text_id << 32 | start, text_id << 32 | end)
            )
            masks[kind][token_indices[lo:hi]] = True
    return masks


def _extract_features(
    tokens: _Tokens, pattern_masks: dict, is_joined: np.ndarray
) -> dict[str, np.ndarray]:
    def find_continuations(is_start: np.ndarray, is_eligible: np.ndarray) -> np.ndarray:
        """Return a mask of the consecutive joined, eligible tokens following each start token."""
        indices = np.arange(len(is_start))
        continues_run = is_joined & is_eligible & ~tokens.opens_text
        run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
        latest_start = np.maximum.accumulate(np.where(is_start, indices, -1))
        return continues_run & tokens.follow(latest_start >= run_starts)

    lengths = tokens.spans.ends - tokens.spans.starts
    has_digits = ~tokens.are(pc.utf8_is_alpha)
    is_name_cue = tokens.among(_NAME_CUES)
    capitalised = tokens.are(pc.utf8_is_title) & ~has_digits & ~is_name_cue
    after_assignment = tokens.gap_has(_ASSIGNS)
    is_linking_word = tokens.among(_LINKING_WORDS)

    def find_field_values(is_field: np.ndarray) -> np.ndarray:
        return tokens.follow(is_field) & after_assignment | tokens.follow(
            tokens.follow(is_field) & is_linking_word
        )

    after_name_cue = capitalised & (
        tokens.follow(is_name_cue) | find_field_values(tokens.among(_NAME_FIELDS))
    )
    is_number_cue = tokens.among(_NUMBER_CUES)
    is_number_cue |= tokens.follow(is_number_cue) & tokens.among(_NUMBER_WORDS)
    after_number_cue = has_digits & (
        tokens.follow(is_number_cue) | find_field_values(is_number_cue)
    )
    after_equals = tokens.gap_has(byte_lookup_table("="))
    return {
        "bias": np.ones(len(lengths), bool),
        "capitalised": capitalised,
        "upper_case": tokens.are(pc.utf8_is_upper) & ~has_digits & ~capitalised,
        "opens_sentence": tokens.opens_text | tokens.gap_has(_ENDS_SENTENCE),
        "after_name_cue": after_name_cue,
        "continues_name": find_continuations(after_name_cue, capitalised),
        "in_mailbox": pattern_masks["email"] & ~has_digits & (lengths > 2),
        "has_digits": has_digits & (lengths > 2),
        "after_number_cue": after_number_cue
        | find_continuations(after_number_cue, has_digits),
        "in_known_number": (pattern_masks["card"] | pattern_masks["phone"])
        & (lengths > 2),
        "looks_random": has_digits
        & ~tokens.are(pc.utf8_is_digit)
        & (lengths >= _RANDOM_TOKEN_BYTES),
        "after_secret_cue": find_field_values(tokens.among(_SECRET_FIELDS))
        & (has_digits | after_equals),
    }


def _build_skip_edges(
    stem_keys: np.ndarray, has_cue: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the `repeated` and `introduced` edges, adding at most two per token occurrence."""
    order = np.argsort(stem_keys, kind="stable")
    repeat_indices = np.flatnonzero(~is_run_start(stem_keys[order]))
    indices = np.arange(len(order))
    is_source = has_cue[order]
    prev_source = np.maximum.accumulate(np.where(is_source, indices, 0))
    next_source = np.minimum.accumulate(
        np.where(is_source, indices, len(order) - 1)[::-1]
    )[::-1]

    def is_matching_source(source: np.ndarray) -> np.ndarray:
        return is_source[source] & (stem_keys[order[source]] == stem_keys[order])

    nearest_source = np.where(is_matching_source(prev_source), prev_source, next_source)
    is_linked = is_matching_source(nearest_source) & ~is_source
    return (
        order[[repeat_indices - 1, repeat_indices]],
        order[[nearest_source[is_linked], indices[is_linked]]],
    )


def build_mention_graph(
    texts: pa.Array, pattern_spans: list[list[tuple[str, int, int]]]
) -> MentionGraph:
    """Build the graph for a batch of texts, given the spans matched by fixed patterns in each."""
    tokens = _Tokens(TextBlock(texts))
    is_joined = (tokens.gaps.ends - tokens.gaps.starts == 1) & tokens.gap_has(_JOINS)
    pattern_masks = _pattern_token_masks(tokens, texts.to_pylist(), pattern_spans)
    features = _extract_features(tokens, pattern_masks, is_joined)
    cue_features = [
        name for name in FEATURES if name.startswith(("after_", "continues_", "in_"))
    ]
    has_cue = np.logical_or.reduce([features[name] for name in cue_features])
    is_node = (
        has_cue
        | features["capitalised"]
        | features["upper_case"]
        | features["has_digits"]
    )
    nodes = np.flatnonzero(is_node)

    node_features = {name: values[nodes] for name, values in features.items()}
    plain_word_keys = np.sort(tokens.similar[~is_node])
    node_features["common_word"] = (
        find_in_sorted(plain_word_keys, tokens.similar[nodes])[0] & ~has_cue[nodes]
    )
    joins_previous = (is_joined & tokens.follow(is_node))[nodes]
    joined_indices = np.flatnonzero(joins_previous)
    edges = [
        np.stack((joined_indices - 1, joined_indices)),
        *_build_skip_edges(tokens.similar[nodes], has_cue[nodes]),
    ]
    graph = Graph(
        np.column_stack([node_features[name] for name in FEATURES]).astype(np.float64),
        np.concatenate(edges, axis=1),
        np.repeat(np.arange(len(edges)), [endpoints.shape[1] for endpoints in edges]),
    )
    spans = tokens.spans.take(nodes)
    return MentionGraph(
        graph, spans.owners, *tokens.block.code_points(spans), joins_previous
    )
