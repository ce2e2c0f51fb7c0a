"""Test the lattice decoder against exhaustive search, and toxicity scores on held-out documents.

The insults and their obfuscated variants are synthetic test data.
"""

from __future__ import annotations

import itertools
import random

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
    fold_index,
    words,
    write_corpus,
)
from touchline.llm import deobfuscation
from touchline.llm.deobfuscation import deobfuscate_block
from touchline.llm.queries import toxicity_scores
from touchline.llm.toxicity import fit_toxicity_model, score_toxicity

INSULTS = ("idiot", "moron", "stupid", "loser")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "M0R0N": "moron",
    "$tup!d": "stupid",
    "s t u p i d": "stupid",
    "l.o.s.e.r": "loser",
    "i-d-1-o-t": "idiot",
    "loooooserrr": "loser",
    "m000r0n": "moron",
    "stu*pid": "stupid",
}


def example(doc_id):
    rng = random.Random(doc_id)
    tokens = words(doc_id, 60)
    for insult in rng.choices(INSULTS, k=2 * (doc_id % 4 == 0)):
        tokens.insert(rng.randrange(60), insult)
    return " ".join(tokens)


TEXTS = [example(doc_id) for doc_id in range(400)]
LABELS = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    return fit_toxicity_model(documents(spark, TEXTS), labels, max_training_rows=300)


def test_deobfuscates_insults_and_preserves_plain_text(model):
    texts = [f"bace {obfuscated}, difo" for obfuscated in OBFUSCATED_INSULTS]
    plain = ["", "in 2024 at 3.50 for $100", "idiot!", random_text(1), "漢字 🙂🙂"]
    decoded = deobfuscate_block(pa.array(texts + plain), model.characters).to_pylist()
    assert (
        decoded
        == [f"bace {word}, difo" for word in OBFUSCATED_INSULTS.values()] + plain
    )


@settings(max_examples=60, deadline=None)
@given(st.text("ido1t0$ .", max_size=9))
def test_decoder_finds_minimum_cost_path(model, text):
    code_points, _ = deobfuscation._to_code_points(pa.array([text]))
    symbols = deobfuscation._SYMBOL_TABLE[code_points]
    lattice = deobfuscation._build_lattice(code_points, symbols)
    rows = np.arange(len(lattice.places))
    candidates_by_cost = {}
    for arcs in itertools.product(*(np.flatnonzero(row >= 0) for row in lattice.costs)):
        candidate = code_points.copy()
        candidate[lattice.places] = lattice.readings[rows, list(arcs)]
        candidate = candidate[candidate >= 0]
        ngrams = deobfuscation._pack_ngrams(deobfuscation._SYMBOL_TABLE[candidate], 4)
        cost = lattice.costs[rows, list(arcs)].sum() + model.characters[ngrams].sum()
        candidates_by_cost.setdefault(cost, set()).add(
            "".join(map(chr, candidate)).strip("\n")
        )
    assert (
        deobfuscate_block(pa.array(["idi0t", text]), model.characters)[1].as_py()
        in candidates_by_cost[min(candidates_by_cost)]
    )


def test_windowed_decoding_matches_single_pass_on_fully_obfuscated_text(
    model, monkeypatch
):
    leet = random_text("leet", 700).translate(str.maketrans("aeiost", "431057"))
    texts = pa.array(
        [leet, " ".join(random_text("spaced", 400)), f"l{'o' * 4_000}ser", "a1" * 2_000]
    )
    windowed = deobfuscate_block(texts, model.characters)
    monkeypatch.setattr(deobfuscation, "_WINDOW", 10**9)
    assert windowed == deobfuscate_block(texts, model.characters)
    assert windowed[2].as_py() == "loser"


def test_flags_obfuscated_insults_and_insults_in_long_texts_but_not_edge_cases(
    spark, model
):
    toxic = [
        f"{random_text(n, 30)} {obfuscated} {random_text(-n, 30)}"
        for n, obfuscated in enumerate(OBFUSCATED_INSULTS)
    ]
    toxic.append(f"{random_text('long', 60_000)} idiot")
    clean = [*EDGE_CASE_TEXTS, random_text("long", 60_000), "a " * 3_000]
    docs = documents(spark, [(None, text) for text in (toxic + clean) * 2])
    rows = score_toxicity(docs.withColumn("score", F.lit("old")), model).collect()
    assert len(rows) == 2 * len(toxic + clean) == 2 * len(set(rows))
    assert all(
        0 < row.score < 1 and row.predicted == (row.text in toxic) for row in rows
    )


def test_words_also_seen_in_clean_texts_are_toxic_only_in_combination(spark):
    ambiguous_words = [
        f"grumb{suffix}" for suffix in "a e i o u al el il ol ul ax ex ix ox ux".split()
    ]

    def make_text(seed, count):
        return " ".join(
            [random_text(seed, 60), *random.Random(seed).sample(ambiguous_words, count)]
        )

    counts = [4 if toxic else doc_id % 10 == 1 for doc_id, _, toxic in LABELS]
    docs = documents(spark, list(itertools.starmap(make_text, enumerate(counts))))
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    held_out_docs = documents(
        spark, [make_text(1_000 + count, count) for count in (0, 1, 3, 5)]
    )
    rows = collect_by_id(
        score_toxicity(held_out_docs, fit_toxicity_model(docs, labels))
    )
    assert [rows[n].predicted for n in range(4)] == [0, 0, 1, 1]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    flipped_labels = [(n, 1, toxic ^ (fold_index(n, 3) == 1)) for n, _, toxic in LABELS]
    corpus_dirs = [
        write_corpus(
            tmp_path_factory.mktemp("labels"), documents=enumerate(TEXTS), labels=labels
        )
        for labels in (LABELS, flipped_labels)
    ]
    original_scores, flipped_scores = (
        collect_by_id(toxicity_scores(spark, corpus_dir)) for corpus_dir in corpus_dirs
    )
    assert original_scores == flipped_scores
    assert all(
        row.held_out == (fold_index(n, 3) == 1) for n, row in original_scores.items()
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    rows = collect_by_id(toxicity_scores(spark, sample_dir))
    pairs = [
        (label["toxic"], rows[label["doc_id"]])
        for label in read_rows(sample_dir, "labels")
    ]
    correct = [toxic == row.predicted for toxic, row in pairs if row.held_out]
    assert sum(correct) >= 0.97 * len(correct)


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, ["idiot", None])
    model = fit_toxicity_model(
        docs, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0.5, 0.5]
