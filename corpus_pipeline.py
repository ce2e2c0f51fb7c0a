"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Stages read
only the `documents` columns, treat duplicate rows identically and return no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.bpe import decode_tokens, encode_texts
from touchline.llm.corpus import DOCUMENT_COLUMNS, read_table, trusted_documents
from touchline.llm.decontamination import flag_contaminated
from touchline.llm.frames import sanitize_text
from touchline.llm.line_dedup import remove_duplicate_chunks
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.llm.quality import fit_log_ratios, score_quality
from touchline.llm.queries import load_multilingual_vocabulary
from touchline.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive or unlike the trusted set."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    trusted_df = trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    scored_df = score_quality(docs, fit_log_ratios(docs, trusted_df))
    return scored_df.filter("kept").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines and drop any document left with only whitespace.

    `n_chars` is recomputed for modified texts. Null or empty input texts pass through unchanged.
    """
    deduped_df = remove_duplicate_chunks(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.col("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(
        is_unchanged | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% similarity) and all null or empty texts."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = flag_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark_df)
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as `token_ids` (empty for null text) and flag if they round-trip."""
    vocabulary = load_multilingual_vocabulary()
    decoded_df = decode_tokens(
        encode_texts(docs.select(*DOCUMENT_COLUMNS), vocabulary), vocabulary
    )
    round_trip = (F.col("decoded") == sanitize_text().cast("binary")).alias(
        "round_trip"
    )
    return decoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trip
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs
