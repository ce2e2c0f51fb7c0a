"""Score text quality by the n-gram likelihood ratio between trusted text and the raw corpus.

This is the importance weight of Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023), normalized by text length and thresholded instead of used for sampling.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    find_in_sorted,
    is_run_start,
    window_hashes,
    salt_with_owner,
)
from touchline.llm.counting import count_cells
from touchline.llm.frames import sanitize_text, with_computed_columns
from touchline.llm.texts import Spans, TextBlock, byte_lookup_table

NUM_BUCKETS = 1 << 16
# Reject texts whose n-grams are, on average, under half as likely in trusted text as in the corpus.
MIN_LOG_RATIO = math.log(0.5)
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_IS_SYMBOL = byte_lookup_table("#*$%&|<>")
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


def hashed_ngrams(block: TextBlock, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram.

    Runs of punctuation count as tokens.
    """
    byte_classes = block.is_visible().view(np.uint8) + block.is_alphanumeric()
    boundaries = np.flatnonzero(is_run_start(byte_classes))
    visible_runs = np.flatnonzero(byte_classes[boundaries])
    tokens = block.spans(boundaries[visible_runs], boundaries[visible_runs + 1])
    unigrams = block.hashes(tokens)
    starts, bigrams = window_hashes(unigrams, tokens.owners, range(2))
    bucket_ids = np.concatenate((unigrams, bigrams)) % np.uint64(num_buckets)
    return bucket_ids.view(np.int64), np.concatenate(
        (tokens.owners, tokens.owners[starts])
    )


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, num_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Estimate ln(p_trusted / p_raw) for each hash bucket from all texts in both DataFrames.

    Both multinomials are smoothed with the same share of a uniform distribution, equivalent to one
    trusted n-gram per bucket. Sparse buckets therefore score near 0, as do all buckets if either
    input is empty.
    """

    def get_bucket_ids(texts):
        return hashed_ngrams(TextBlock(texts), num_buckets)[0]

    raw_counts, trusted_counts = (
        count_cells(docs, get_bucket_ids, num_buckets) for docs in (raw, trusted)
    )
    expected = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return (
        np.log1p(trusted_counts) - np.log1p(expected)
        if raw_counts.any()
        else np.zeros(num_buckets)
    )


def _count_duplicate_lines(block: TextBlock, words: Spans) -> np.ndarray:
    lines = block.lines()
    lines = lines.take(lines.count_inside(words) > 0)
    _, first_indices = np.unique(
        salt_with_owner(block.hashes(lines), lines.owners), return_index=True
    )
    return block.per_text(lines.owners) - block.per_text(lines.owners[first_indices])


def _count_repeated_words(block: TextBlock, words: Spans) -> np.ndarray:
    starts, hashes = window_hashes(
        block.hashes(words), words.owners, range(REPEAT_WINDOW)
    )
    hashes = salt_with_owner(hashes, words.owners[starts])
    sorted_hashes = np.sort(hashes)
    is_repeated, _ = find_in_sorted(
        np.unique(sorted_hashes[~is_run_start(sorted_hashes)]), hashes
    )
    in_repeated_window = np.zeros(len(words.starts), bool)
    in_repeated_window[starts[is_repeated][:, None] + np.arange(REPEAT_WINDOW)] = True
    return block.per_text(words.owners[in_repeated_window])


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and a `kept` flag for each `text`, without a shuffle.

    - `n_words`, `word_chars`: number of words (split on ASCII whitespace) and of their code points
    - `n_symbols`: number of characters among `#*$%&|<>`
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words in any five-word window that occurs more than once
    - `log_ratio`: the mean of `log_ratios` over the text's n-grams, or 0 if it has none
    - `base_failed`: the text has fewer than 10 words, or more than 20% of them are repeated
    - `kept`: not `base_failed`, and `log_ratio` is greater than or equal to `min_log_ratio`

    Null or empty texts get 0 for every metric and fail. Long texts are not truncated. Duplicate
    rows get the same result, existing columns with these names are replaced, and empty input
    produces empty output.
    """

    def compute_metrics(texts: pa.Array):
        block = TextBlock(texts)
        is_visible = block.is_visible()
        words = block.runs(is_visible)
        bucket_ids, text_ids = hashed_ngrams(block, len(log_ratios))
        return (
            block.per_text(words.owners),
            block.count_bytes(is_visible & (block.data & 0xC0 != 0x80)),
            block.count_bytes(_IS_SYMBOL.take(block.data)),
            _count_duplicate_lines(block, words),
            _count_repeated_words(block, words),
            block.per_text(text_ids, log_ratios[bucket_ids])
            / np.maximum(block.per_text(text_ids), 1),
        )

    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    return with_computed_columns(
        docs, sanitize_text(), compute_metrics, _SCHEMA
    ).withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= min_log_ratio)}
    )
