"""Queries that run each operator on a full corpus directory with production settings.

The directory contains the Parquet tables `documents` (doc_id, text, ...), `labels` (doc_id,
quality, toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.bpe import Vocabulary, decode_tokens, encode_texts
from touchline.llm.corpus import in_fold, read_table, trusted_documents
from touchline.llm.decontamination import flag_contaminated
from touchline.llm.frames import with_computed_columns
from touchline.llm.line_dedup import remove_duplicate_chunks
from touchline.llm.main_text import extract_main_text
from touchline.llm.near_duplicates import choose_index, near_duplicate_groups
from touchline.llm.pii import find_personal_data, fit_pii_model
from touchline.llm.pii_patterns import KINDS
from touchline.llm.quality import fit_log_ratios, score_quality
from touchline.llm.toxicity import fit_toxicity_model, score_toxicity

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the BPE ranks from `tokenizer_dir`, falling back to the TOKENIZER_DIR env variable."""
    return Vocabulary.from_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = _read_texts(spark, data_dir)
    is_held_out = in_fold(1, folds=3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "cue_weight"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity and flag the one to keep in each cluster."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), 85, choose_index(85, max_miss_chance=1e-6)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that appear in an earlier document."""
    return remove_duplicate_chunks(_read_texts(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the regex matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    docs = _read_texts(spark, data_dir)
    return find_personal_data(docs, fit_pii_model(docs)).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(serialize_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the matched items and word counts."""
    flagged = flag_contaminated(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    matched_words = F.aggregate(
        "overlaps.matched_words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("overlaps").cast("long").alias("n_items"),
        matched_words.alias("matched_words"),
        F.to_json("overlaps").alias("overlaps"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and `kept` flags, using documents labelled good as the trusted set."""
    docs = _read_texts(spark, data_dir)
    trusted = trusted_documents(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, fit_log_ratios(docs, trusted)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def _hash_token_ids(lists: pa.Array) -> tuple[list[str]]:
    return (
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its ids and decoded text."""
    vocabulary = load_multilingual_vocabulary()
    encoded = encode_texts(_read_texts(spark, data_dir), vocabulary)
    hashed = with_computed_columns(
        encoded, F.col("token_ids"), _hash_token_ids, "ids_sha256 string"
    )
    return decode_tokens(hashed, vocabulary).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
