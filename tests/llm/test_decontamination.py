"""Test that spaced seeds find the same overlaps as a brute-force comparison at every offset."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    words,
)
from touchline.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    flag_contaminated,
)


def make_benchmark(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


def brute_force_overlap(text, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (s or "").lower()) for s in (text, item)
    )
    min_matches = min(13, len(item_words))
    pairs = set()
    for offset in range(
        -len(item_words), len(doc_words) if len(item_words) >= 7 else -len(item_words)
    ):
        matches = [
            n
            for n, word in enumerate(item_words)
            if 0 <= n + offset < len(doc_words) and doc_words[n + offset] == word
        ]
        for start in range(len(matches) - min_matches + 1):
            if matches[start + min_matches - 1] - matches[start] < 17:
                pairs.update(
                    (n + offset, n) for n in matches[start : start + min_matches]
                )
    return pairs and (
        len(item_words),
        len({n for _, n in pairs}),
        min(pairs)[0],
        max(pairs)[0],
    )


def test_overlaps_match_brute_force(spark):
    rng = random.Random(2)
    items = [
        random_text(("item", size), size) for size in (3, 7, 12, 13, 15, 40, 200)
    ] + ["la " * 30]
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(120):
        quoted = rng.choice(items).split()[rng.choice((0, 0, 0, 2, 25)) :]
        substitution_rate = rng.choice((0, 0.1, 0.2, 0.35))
        quoted = [
            "other" if rng.random() < substitution_rate else word for word in quoted
        ]
        filler = words(seed, rng.choice((0, 50, 130)))
        texts.append(" ".join([*filler[:90], *quoted, *filler[90:]]))
    expected = {
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (overlap := brute_force_overlap(text, item))
    }
    actual = find_benchmark_overlaps(
        documents(spark, texts), make_benchmark(spark, items)
    ).collect()
    assert {(row.document.doc_id, *row[1:]) for row in actual} == expected
    assert 30 < len(expected) == len(actual) < 110


def test_flags_obfuscated_quotes_but_not_short_or_reversed_matches(spark):
    item = words("item", 40)
    texts = [
        " ".join("swapped" if n % 4 == 3 else word for n, word in enumerate(item)),
        "“" + ",\n".join(item).upper() + "”",
        f"{random_text(1, 50_000)} {' '.join(item[20:33])}",
        " ".join(item[:12]),
        " ".join(reversed(item)),
    ]
    rows = collect_by_id(
        flag_contaminated(
            documents(spark, texts), make_benchmark(spark, [" ".join(item)])
        )
    )
    assert [rows[n].contaminated for n in range(5)] == [True, True, True, False, False]
    assert rows[2].overlaps == [(0, 40, 13, 50_000, 50_012)] and rows[3].overlaps == []


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    item = random_text("item", 20)
    docs = documents(spark, [(None, item), (None, item), (None, "clean"), (1, None)])
    docs = docs.withColumns({"contaminated": F.lit("old"), "item_id": F.lit(9)})
    flagged_df = flag_contaminated(
        docs, make_benchmark(spark, [(None, item), (None, item), (2, None)])
    )
    actual = Counter(
        (row.contaminated, row.item_id, *row.overlaps) for row in flagged_df.collect()
    )
    assert actual == {(True, 9, (None, 20, 20, 0, 19)): 2, (False, 9): 2}
    assert (
        not flag_contaminated(docs, make_benchmark(spark, []))
        .filter("contaminated")
        .count()
    )


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedFamily(masks=("111111",))
