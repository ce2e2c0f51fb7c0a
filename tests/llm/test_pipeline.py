"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    words,
    write_corpus,
)
from touchline.llm import frames
from touchline.llm.corpus import DOCUMENT_COLUMNS, read_table
from touchline.workspace import materialize


def test_each_stage_removes_expected_documents(spark, tmp_path, monkeypatch, configure):
    paragraph = random_text("paragraph", 60)
    benchmark_item = random_text("item", 30)
    texts = {
        **{n: random_text(n, 200) for n in range(40)},
        100: " | ".join(words("junk", 400)),
        101: None,
        102: f"{random_text(102, 55)}\n{paragraph}",
        103: f"{random_text(103, 55)}\n{paragraph}",
        104: paragraph,
        105: f"{random_text(5, 200)} extra",
        106: f"{random_text(106)} {benchmark_item}",
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "en", None, len(text or "")) for n, text in texts.items()],
        labels=[(n, 1, 0) for n in range(30)],
        benchmark=[(0, benchmark_item)],
    )
    docs = read_table(spark, corpus_dir, "documents")
    removed_ids = []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        input_rows = collect_by_id(docs)
        docs = materialize(apply_stage(spark, docs, corpus_dir))
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        removed_ids.append(set(input_rows) - set(collect_by_id(docs)))
    assert removed_ids == [{100, 101}, {104}, {105}, {106}]
    assert collect_by_id(docs)[103] == (
        103,
        random_text(103, 55),
        "en",
        None,
        len(random_text(103, 55)),
    )

    # Disable broadcast joins so the end-to-end run uses the same query plans as a large corpus.
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    encoded = collect_by_id(corpus_pipeline.run(spark, corpus_dir))
    assert encoded == collect_by_id(corpus_pipeline.tokenise(spark, docs, corpus_dir))
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in encoded.values()
    )


def test_each_stage_handles_edge_cases_duplicates_and_column_collisions(
    spark, odd_corpus
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text("twice"),
        random_text("twice"),
        random_text("long", 50_000),
    ]
    schema = read_table(spark, odd_corpus, "documents").schema
    docs = spark.createDataFrame(
        [(None, text, None, None, None) for text in texts], schema
    )
    colliding_columns = dict.fromkeys(
        ("kept", "removed_lines", "contaminated", "token_ids"), F.lit("old")
    )
    docs = materialize(docs.withColumns(colliding_columns).coalesce(2))
    counts = [
        len(apply_stage(spark, docs, odd_corpus).collect())
        for _, apply_stage in corpus_pipeline.STAGES
    ]
    assert counts == [4, len(texts), len(texts) - 2, len(texts), len(texts)]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
