"""Helpers for building small test corpora. All words, pages and people are synthetic."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from touchline.definitions import build_definition_sql

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu er an st".split()
VOCABULARY = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1))
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "two words",
    "no\u00a0break and\u2003wide spaces\x85here \x1c",
    "nul\x00inside nul nul\x00 ÄÖÜ äöü İ ß 漢字 🙂🙂 e\u0301",
    "a b c d e a b c d e f\r\na b\n\na b\n \n \n<#*$%&|>",
    "x" * 5_000,
]

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


def words(seed: object, count: int) -> list[str]:
    """Sample words from a Zipf distribution to mimic natural text."""
    return random.Random(str(seed)).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=count
    )


def random_text(seed: object, count: int = 80) -> str:
    return " ".join(words(seed, count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark, rows, partitions: int = 3):
    """Build a DataFrame from (`doc_id`, `text`) pairs, or from texts with their index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, "int64"), "text": pa.array(texts, "string")}
    )
    return spark.createDataFrame(table).coalesce(partitions)


def collect_by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}


def write_corpus(corpus_dir: Path, **tables) -> str:
    """Write every corpus table as Parquet, empty unless rows are given, and return the path."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_rows(corpus_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def fold_index(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def run_sql_definition(name: str, corpus_dir: str) -> list[tuple]:
    """Run a SQL definition in DuckDB against the corpus documents and return its rows."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    held_out = [fold_index(doc_id, 10) == 0 for doc_id in table["doc_id"].to_pylist()]
    folds = pa.table(
        {"doc_id": table["doc_id"], "held_out": pa.array(held_out, "bool")}
    )
    with duckdb.connect() as connection:
        connection.register("documents", table).register("folds", folds)
        return connection.sql(build_definition_sql(name)).fetchall()
