"""Test that chunk boundaries are shift-resistant and deduplication matches a sequential scan."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, random_text
from touchline.llm import line_dedup
from touchline.llm.line_dedup import line_chunks, remove_duplicate_chunks

PASSAGE_LINES = [random_text(("passage", n), 8) for n in range(40)]


def lines(seed, count):
    return [random_text((seed, n), 8) for n in range(count)]


def test_removes_entire_duplicate_passage_of_seven_or_more_lines_at_any_offset(spark):
    texts, expected = [], []
    for seed, size in enumerate([7] * 30 + [8, 11, 40]):
        passage = lines(("shared", seed), size)
        for offset in range(8):
            before = lines((seed, offset), offset)
            after = lines((seed, -offset - 1), offset % 5)
            texts.append("\n".join(before + passage + after))
            expected.append(
                ("\n".join(before + after), size) if offset else (texts[-1], 0)
            )
    rows = collect_by_id(remove_duplicate_chunks(documents(spark, texts)))
    assert [rows[n][1:] for n in range(len(texts))] == expected


def test_removes_entire_duplicate_passage_over_fifty_words_regardless_of_line_count(
    spark,
):
    layouts = [(40, 40), (50, 1), (1, 50), (30, 30, 30), (13,) * 4, (11,) * 5, (9,) * 6]
    layouts += [(51, 1, 1, 1, 1, 1), (1, 1, 1, 1, 1, 51)]
    texts, expected = [], []
    for seed, word_counts in enumerate(layouts * 5):
        passage = [
            " ".join([f"word{seed}.{n}"] * size) for n, size in enumerate(word_counts)
        ]
        for offset in range(5):
            before = lines((seed, offset), offset + 1)
            after = lines((seed, -offset - 1), 3)
            texts.append("\n".join(before + passage + after))
            expected.append(
                ("\n".join(before + after), len(word_counts))
                if offset
                else (texts[-1], 0)
            )
    rows = collect_by_id(remove_duplicate_chunks(documents(spark, texts)))
    assert (
        sum(rows[n][1:] != expected_row for n, expected_row in enumerate(expected)) == 0
    )


def test_removes_entire_duplicate_passage_when_its_long_line_first_occurs_alone(spark):
    long_line = random_text("paragraph", 51)
    passages = [[long_line], *[["a heading", long_line, "a last line"]] * 20]
    texts = [
        "\n".join(lines(n, 4) + passage + lines(-n - 1, 4))
        for n, passage in enumerate(passages)
    ]
    rows = collect_by_id(remove_duplicate_chunks(documents(spark, texts)))
    assert [rows[n].removed_lines for n in range(len(texts))] == [0, 1] + [3] * 19


def test_keeps_first_occurrence_of_each_distinct_passage_on_hash_collision(spark):
    line_a = random_text("one", 40)
    line_b = random_text("other", 40)
    passages = [[line_a, line_b], [line_b, line_a], [line_a, "", line_b]] * 2
    texts = [
        "\n".join(lines(n, 2) + passage + lines(-n - 1, 2))
        for n, passage in enumerate(passages)
    ]
    rows = collect_by_id(remove_duplicate_chunks(documents(spark, texts)))
    assert [rows[n].removed_lines for n in range(len(texts))] == [0, 0, 0, 2, 2, 3]


def reference_removed_lines(texts, chunks):
    lines_by_doc = [dict(enumerate((text or "").split("\n"))) for text in texts]
    first_seen, removed = {}, set()
    for (doc_id, _), first, last, before, after, _ in sorted(chunks):
        doc_lines = lines_by_doc[doc_id]
        content = tuple(doc_lines[n] for n in range(first, last + 1))
        source_id, source_start = first_seen.setdefault(content, (doc_id, first))
        if (source_id, source_start) != (doc_id, first):
            for scan_range in (
                range(first, last + after + 1),
                range(first, first - before - 1, -1),
            ):
                for n in scan_range:
                    if doc_lines[n] != lines_by_doc[source_id].get(
                        n - first + source_start
                    ):
                        break
                    removed.add((doc_id, n))
    return removed


def test_deduplication_matches_reference_when_all_hashes_collide(spark, monkeypatch):
    rng = random.Random(5)
    line_pool = [*PASSAGE_LINES[:4], "é🙂", "", " ", random_text("paragraph", 60)]
    random_texts = (
        "\n".join(rng.choices(line_pool, k=rng.randrange(12))) for _ in range(150)
    )
    texts = [*EDGE_CASE_TEXTS, *random_texts]
    docs = documents(spark, texts)
    removed = reference_removed_lines(texts, line_chunks(docs).collect())

    monkeypatch.setattr(
        line_dedup,
        "line_chunks",
        lambda *args: line_chunks(*args).withColumn("hash", F.lit(0)),
    )
    rows = collect_by_id(remove_duplicate_chunks(docs))
    for doc_id, text in enumerate(texts):
        expected_lines = [
            line
            for n, line in enumerate((text or "").split("\n"))
            if (doc_id, n) not in removed
        ]
        assert rows[doc_id].text == (text and "\n".join(expected_lines))
    remaining_lines = {
        line for row in rows.values() for line in (row.text or "").split("\n")
    }
    assert removed and set(line_pool) <= remaining_lines


def test_removes_single_duplicate_line_only_if_paragraph_length(spark):
    short_line = "All rights reserved."
    long_line = random_text("paragraph", 51)
    texts = [
        "\n".join(
            [
                random_text(n, 9),
                short_line,
                random_text(-n, 7),
                long_line,
                random_text(n + 9, 5),
            ]
        )
        for n in (1, 2)
    ]
    rows = collect_by_id(remove_duplicate_chunks(documents(spark, texts)))
    assert [rows[n].text for n in (0, 1)] == [
        texts[0],
        texts[1].replace(f"{long_line}\n", ""),
    ]


def test_handles_duplicate_rows_duplicate_ids_and_column_name_collisions(spark):
    text = "\n".join(PASSAGE_LINES)
    long_text = "\n".join(lines("long", 5_000))
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, "own\nlines"),
        (None, long_text),
        (3, long_text),
        (None, None),
    ]
    docs = documents(spark, rows).withColumns(
        {"removed_lines": F.lit("old"), "hash": F.lit(5)}
    )
    result_df = remove_duplicate_chunks(docs)
    assert result_df.columns == docs.columns
    assert Counter(map(tuple, result_df.collect())) == {
        (1, text, 0, 5): 2,
        (2, "", 40, 5): 1,
        (2, "own\nlines", 0, 5): 1,
        (None, long_text, 0, 5): 1,
        (3, "", 5_000, 5): 1,
        (None, None, 0, 5): 1,
    }
