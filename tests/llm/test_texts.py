"""Test the helpers shared by all operators: text blocks, computed columns and corpus counts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, split_words
from touchline.llm import counting, frames
from touchline.llm.arrays import to_byte_buffer
from touchline.llm.counting import count_cells
from touchline.llm.texts import TextBlock


@settings(deadline=None)
@given(st.lists(st.text("ab \n\t\x00é🙂", max_size=40), min_size=1, max_size=5))
def test_word_offsets_strings_and_hashes_match_reference(texts):
    block = TextBlock(pa.array(["left out", *texts])[1:])
    spans = block.words()
    expected = [word for text in texts for word in split_words(text)]
    offsets = zip(spans.owners, *block.code_points(spans))
    assert [
        texts[text_index][start:end] for text_index, start, end in offsets
    ] == expected
    assert block.strings(spans).to_pylist() == expected
    hashes = block.hashes(spans).tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_long_word_hashes_are_order_sensitive():
    block = TextBlock(pa.array([f"{'a' * 16}{'b' * 8} {'a' * 8}{'b' * 8}{'a' * 8}"]))
    assert len(set(block.hashes(block.words()))) == 2


def test_block_size_is_bounded_without_splitting_texts():
    texts = pa.array(["a" * 5_000, *[""] * 40, "b" * 300])
    blocks = list(frames.split_into_blocks([texts], 1_024))
    assert (
        pa.concat_arrays(blocks) == texts
        and len(blocks[0]) == 1
        and max(map(len, blocks)) <= 4
    )


@pytest.mark.parametrize("max_task_count", [1_000, 2**32 - 1])
def test_counts_are_aggregated_across_all_tasks(spark, monkeypatch, max_task_count):
    monkeypatch.setattr(counting, "_MAX_TASK_COUNT", max_task_count)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed) for seed in range(30)),
        *["z" * 700_000] * 2,
    ]
    counts = count_cells(
        documents(spark, texts),
        lambda block: to_byte_buffer(block)[0] * np.int64(9),
        2_300,
    )
    expected = Counter(9 * byte for text in texts for byte in (text or "").encode())
    assert counts.tolist() == [expected[cell] for cell in range(2_300)]


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    result_df = frames.with_computed_columns(
        invalid_df,
        frames.sanitize_text(),
        lambda texts: (texts.to_pylist(),),
        "a string",
    )
    assert result_df.select("a").first().a == "a\ufffdb"


@pytest.mark.parametrize("max_keys, broadcasts", [(1, False), (100, True)])
def test_findings_are_broadcast_only_within_key_limit(
    spark, monkeypatch, configure, max_keys, broadcasts
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", max_keys)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(spark, [(1, "a"), (1, "b"), (None, "a"), (None, None)])
    findings = docs.filter("text = 'a'").select(
        frames.document_key().alias("document"), F.lit(7).alias("n")
    )
    joined_df = frames.with_findings(docs, findings, "found")
    assert {(row.doc_id, row.text) for row in joined_df.collect() if row.found} == {
        (1, "a"),
        (None, "a"),
    }
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcasts


def test_bounded_sample_selects_lowest_hashes_and_filters_before_shuffle(spark, capsys):
    df = spark.range(0, 9_000, 1, 7).selectExpr("id % 6000 AS id")
    is_even = F.col("id") % 2 == 0
    sample = frames.bounded_sample(df, 50, "id", is_even)
    assert sample.collect() == df.filter(is_even).distinct().orderBy(
        F.xxhash64("id")
    ).take(50)
    sample.explain()
    assert re.search(r"Filter .*xxhash64", capsys.readouterr().out)


def test_bounded_sample_reaches_limit_when_most_rows_are_duplicates_or_ineligible(
    spark,
):
    df = spark.range(0, 20_000, 1, 3)
    expected = spark.range(100).orderBy(F.xxhash64("id")).take(50)
    assert frames.bounded_sample(df, 50, "id", F.col("id") < 100).collect() == expected
    assert (
        frames.bounded_sample(df.selectExpr("id % 100 AS id"), 50, "id").collect()
        == expected
    )
