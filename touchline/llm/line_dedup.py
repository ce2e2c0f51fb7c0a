"""Deduplicate repeated line sequences across a corpus, keeping the first occurrence of each.

A rolling hash is computed over each text's line hashes, and in every window of three lines the one
with the minimum hash is a boundary (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A chunk
spans two consecutive boundaries, so a passage yields the same chunks regardless of its position,
and any seven lines contain at least one. The shortest spans of over 50 words that start or end at
each line are also chunks, and cover every passage of that length. Hashes only identify candidates;
a chunk is removed only after an exact byte comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    expand_groups,
    sizes_to_offsets,
    is_run_start,
    window_hashes,
)
from touchline.llm.frames import (
    document_key,
    map_partitions,
    stage_and_count,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
    with_findings,
)
from touchline.llm.texts import TextBlock
from touchline.operators.lookups import lookup
from touchline.workspace import materialize

# A span of one or more lines with more words than this is a paragraph and forms its own chunk.
PARAGRAPH_WORDS = 50

# A passage extends at most _WINDOW_LINES beyond its outermost chunks.
_ROLLING_LINES, _WINDOW_LINES = 2, 3
_SPAN_COLUMNS = ("document", "first_line", "last_line")


def _find_chunk_boundaries(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return each window's minimum-hash line, plus the first and last line of each text."""
    line_indices, rolling_hashes = window_hashes(
        hashes, text_ids, range(_ROLLING_LINES)
    )
    window_starts, _ = window_hashes(
        rolling_hashes, text_ids[line_indices], range(_WINDOW_LINES)
    )
    min_indices = window_starts + rolling_hashes[
        window_starts[:, None] + np.arange(_WINDOW_LINES)
    ].argmin(axis=1)
    is_first_line = is_run_start(text_ids)
    is_boundary = is_first_line | np.roll(is_first_line, -1)
    is_boundary[line_indices[min_indices]] = True
    return np.flatnonzero(is_boundary)


def _find_paragraph_spans(
    word_counts: np.ndarray, text_ids: np.ndarray, paragraph_words: int
) -> np.ndarray:
    """Return the first and last lines of the shortest paragraphs starting or ending at each line.

    Searching forward only would miss the short lines at the end of a passage.
    """
    line_indices = np.arange(len(text_ids))
    word_offsets = sizes_to_offsets(word_counts)
    last_lines = (
        np.searchsorted(word_offsets, word_offsets[:-1] + paragraph_words, "right") - 1
    )
    first_lines = np.searchsorted(word_offsets, word_offsets[1:] - paragraph_words) - 1
    forward_spans = np.stack((line_indices, last_lines))[
        :, last_lines < len(line_indices)
    ]
    backward_spans = np.stack((first_lines, line_indices))[
        :, (first_lines >= 0) & (last_lines[first_lines] != line_indices)
    ]
    spans = np.hstack((forward_spans, backward_spans))
    return spans[:, text_ids[spans[0]] == text_ids[spans[1]]]


def _split_into_chunks(rows: pa.StructArray, paragraph_words: int) -> tuple:
    block = TextBlock(rows.field("text"))
    lines = block.lines()
    _, line_numbers = expand_groups(block.per_text(lines.owners))
    word_counts = lines.count_inside(block.words())
    has_words = word_counts > 0
    lines = lines.take(has_words)
    line_numbers = line_numbers[has_words]
    word_counts = word_counts[has_words]

    hashes = block.hashes(lines)
    boundaries = _find_chunk_boundaries(hashes, lines.owners)
    end_indices = np.flatnonzero(~is_run_start(lines.owners[boundaries]))
    paragraphs = _find_paragraph_spans(word_counts, lines.owners, paragraph_words)
    first_lines, last_lines = np.hstack(
        ((boundaries[end_indices - 1], boundaries[end_indices]), paragraphs)
    )
    text_ids = lines.owners[first_lines]
    text_offsets = sizes_to_offsets(block.per_text(lines.owners))
    prefix_sums = np.cumsum(hashes)
    return (
        rows.field("document").take(text_ids),
        line_numbers[first_lines],
        line_numbers[last_lines],
        line_numbers[first_lines]
        - line_numbers[np.maximum(first_lines - _WINDOW_LINES, text_offsets[text_ids])],
        line_numbers[
            np.minimum(last_lines + _WINDOW_LINES, text_offsets[text_ids + 1] - 1)
        ]
        - line_numbers[last_lines],
        (prefix_sums[last_lines] - prefix_sums[first_lines] + hashes[first_lines]).view(
            np.int64
        ),
    )


def line_chunks(docs: DataFrame, paragraph_words: int = PARAGRAPH_WORDS) -> DataFrame:
    """Return each chunk and paragraph with its line range, `before`/`after` margins and `hash`.

    Line numbers are zero-based. Lines with no words are ignored for chunking and hashing, but
    belong to the enclosing chunk or margin.
    """
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    return map_partitions(
        texts,
        lambda batches: (_split_into_chunks(rows, paragraph_words) for rows in batches),
        f"document {dict(texts.dtypes)['document']}, "
        "first_line int, last_line int, before int, after int, hash long",
    )


def _extract_span_contents(rows: pa.StructArray) -> tuple:
    documents, texts, spans = rows.flatten()
    contents = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        lines = text.split("\n")
        parts = (
            lines[span["first_line"] : span["last_line"] + 1] for span in text_spans
        )
        contents += ["\n".join(part) if part else None for part in parts]
    text_ids, _ = expand_groups(spans.value_lengths().to_numpy())
    return documents.take(text_ids), *spans.flatten().flatten(), contents


def _with_content(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the `content` of each line span, or null if the span is past the end of its text."""
    docs_with_spans = with_findings(
        docs.select("doc_id", "text"), spans, "spans"
    ).dropna(subset="spans")
    return map_partitions(
        docs_with_spans.select(document_key(), sanitize_text(), "spans"),
        lambda batches: map(_extract_span_contents, batches),
        ", ".join(map(" ".join, [*spans.dtypes, ("content", "string")])),
    )


def _with_pair_contents(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `content_ours` and `content_theirs` for the spans `ours` and `theirs`."""
    contents = _with_content(docs, pairs.select(F.inline(F.array("ours", "theirs"))))
    contents = materialize(
        contents.select(F.struct(*_SPAN_COLUMNS).alias("span"), "content").distinct()
    )
    for side in ("ours", "theirs"):
        pairs = lookup(pairs, contents.toDF(side, f"content_{side}"), [side], "inner")
    return pairs


def _make_span(document: Column, first_line: Column, size: Column) -> Column:
    fields = document, first_line, first_line + size - 1
    return F.struct(*[field.alias(name) for field, name in zip(fields, _SPAN_COLUMNS)])


def _with_run_bounds(spans: DataFrame, *keys: str) -> DataFrame:
    """Add `run_start` and `run_end`, the merged bounds of adjacent or overlapping spans per key."""
    first_line = F.col("first_line")
    last_line = F.col("last_line")
    window = Window.partitionBy(*keys).orderBy(first_line, last_line)
    prev_max_end = F.max(last_line).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = F.when(
        prev_max_end.isNull() | (first_line > prev_max_end + 1), first_line
    )
    return (
        spans.withColumn("run_start", new_run_start)
        .withColumn("run_start", F.max("run_start").over(window))
        .withColumn(
            "run_end", F.max(last_line).over(Window.partitionBy(*keys, "run_start"))
        )
    )


def _find_duplicate_candidates(chunks: DataFrame) -> DataFrame:
    """Pair each chunk that repeats a hash (`place`) with that hash's first chunk (`original`).

    `ours` and `theirs` are the merged spans of contiguous, aligned pairs in the duplicate's text
    and the original's text, respectively.
    """
    location = F.struct(*chunks.drop("hash").columns)
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1")
    candidates = materialize(lookup(chunks, duplicate_hashes, ["hash"], "semi"))
    originals = candidates.groupBy("hash").agg(F.min(location).alias("original"))
    pairs = lookup(candidates, originals, ["hash"], "inner").filter(
        location != F.col("original")
    )
    alignment = {
        "source": F.col("original.document"),
        "start_shift": F.col("original.first_line") - F.col("first_line"),
        "end_shift": F.col("original.last_line") - F.col("last_line"),
    }
    start, end = F.col("run_start"), F.col("run_end")
    source_start = start + F.col("start_shift")
    source_end = end + F.col("end_shift")
    return _with_run_bounds(
        pairs.withColumns(alignment), "document", *alignment
    ).select(
        location.alias("place"),
        "original",
        _make_span(F.col("document"), start, end - start + 1).alias("ours"),
        _make_span(F.col("source"), source_start, source_end - source_start + 1).alias(
            "theirs"
        ),
    )


def _find_exact_duplicates(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Pair each byte-identical duplicate chunk (`place`) with its first occurrence (`original`)."""
    location = F.struct(*chunks.columns).alias("place")
    contents = materialize(_with_content(docs, chunks).select(location, "content"))
    originals = contents.groupBy("content").agg(F.min("place").alias("original"))
    duplicates = lookup(contents, originals, ["content"], "inner").filter(
        "place != original"
    )
    return duplicates.select("place", "original").distinct()


def find_duplicate_chunks(
    docs: DataFrame, paragraph_words: int = PARAGRAPH_WORDS
) -> DataFrame:
    """Return byte-identical duplicate chunks, each with its first occurrence as `original`.

    Occurrences are ordered by `doc_id`, then by line. Content is shuffled only for chunks with a
    duplicate hash, and adaptive query execution can split joins skewed by a very common chunk.
    Overlapping chunks are compared as one merged run, and individually only if that run differs.
    """
    pairs = materialize(
        _find_duplicate_candidates(materialize(line_chunks(docs, paragraph_words)))
    )
    sides = ["ours", "theirs"]
    runs = _with_pair_contents(docs, pairs.select(*sides).distinct())
    mismatches, mismatch_count = stage_and_count(
        runs.filter("content_ours != content_theirs").select(*sides)
    )
    if not mismatch_count:
        return pairs.select("place.*", "original")
    confirmed = lookup(pairs, mismatches, sides, "anti").select("place", "original")
    unconfirmed = lookup(pairs, mismatches, sides, "semi").select(
        F.inline(F.array("place", "original"))
    )
    return materialize(
        confirmed.union(_find_exact_duplicates(docs, unconfirmed)).select(
            "place.*", "original"
        )
    )


def _find_uncovered_margins(duplicates: DataFrame) -> DataFrame:
    """Return margins extending past a run of duplicate chunks, paired with the originals' margins."""
    is_leading = F.col("leads")
    original = F.col("original")
    sides = _with_run_bounds(duplicates, "document").withColumn(
        "leads", F.explode(F.lit([True, False]))
    )
    size = F.when(is_leading, F.least("before", original.first_line)).otherwise(
        F.col("after")
    )

    def make_margin_span(chunk: Column) -> Column:
        start = F.when(is_leading, chunk.first_line - size).otherwise(
            chunk.last_line + 1
        )
        return _make_span(chunk.document, start, size)

    margins = sides.withColumns(
        {
            "ours": make_margin_span(F.struct(*_SPAN_COLUMNS)),
            "theirs": make_margin_span(original),
        }
    )
    uncovered = margins.filter(
        "ours.first_line < run_start OR ours.last_line > run_end"
    )
    return materialize(uncovered.select("leads", "ours", "theirs"))


def _find_duplicate_margins(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the lines adjacent to duplicate chunks, up to the first mismatch with the original."""
    margins = _with_pair_contents(docs, _find_uncovered_margins(duplicates))
    is_leading, margin, size = map(F.col, ("leads", "ours", "size"))
    line_arrays = (F.split(f"content_{side}", "\n") for side in ("ours", "theirs"))
    nearest_first = (
        F.when(is_leading, F.reverse(lines)).otherwise(lines) for lines in line_arrays
    )
    line_matches = F.zip_with(
        *nearest_first, lambda left, right: left.eqNullSafe(right)
    )
    match_length = (
        F.array_position(F.array_append(line_matches, False), False).cast("int") - 1
    )
    start = F.when(is_leading, margin.last_line + 1 - size).otherwise(margin.first_line)
    matched = margins.withColumn("size", match_length).filter(size > 0)
    return matched.select(
        _make_span(margin.document, start, size).alias("span")
    ).select("span.*")


def _remove_lines(rows: pa.StructArray) -> tuple[list, list]:
    texts, removed_counts = [], []
    for text, spans in zip(*(column.to_pylist() for column in rows.flatten())):
        lines_to_remove = {
            n for s in spans or () for n in range(s["first_line"], s["last_line"] + 1)
        }
        texts.append(
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if n not in lines_to_remove
            )
        )
        removed_counts.append(len(lines_to_remove))
    return texts, removed_counts


def remove_duplicate_chunks(
    docs: DataFrame, paragraph_words: int = PARAGRAPH_WORDS
) -> DataFrame:
    """Remove duplicate chunks from each row's `text` and add a `removed_lines` count.

    Adjacent lines that also match the first occurrence are removed with the chunk, so the whole
    passage is dropped. The occurrence with the lowest `doc_id` (nulls first) is kept, and within a
    text the earliest, so every distinct line is retained at least once. Isolated short duplicate
    lines and passages within a line are not removed. An exact duplicate of a multi-line text
    becomes blank.

    Null and empty texts are unchanged, and long texts are not truncated. Duplicate rows count as
    one document and are not deduplicated against each other. All rows and other columns are kept,
    an existing `removed_lines` column is overwritten, and empty input produces empty output.
    """
    duplicates = find_duplicate_chunks(docs, paragraph_words)
    spans_col = temp_column_name()
    deduped_col = temp_column_name()
    duplicate_spans = duplicates.select(*_SPAN_COLUMNS).union(
        _find_duplicate_margins(docs, duplicates)
    )
    docs_with_spans = with_findings(docs, duplicate_spans, spans_col)
    has_duplicates = F.col(spans_col).isNotNull()
    source = F.struct(
        F.when(has_duplicates, sanitize_text()).otherwise("").alias("text"), spans_col
    )
    deduped = with_computed_columns(
        docs_with_spans,
        source,
        _remove_lines,
        f"{deduped_col} string, removed_lines long",
    )
    text = F.when(has_duplicates, F.col(deduped_col)).otherwise(F.col("text"))
    return deduped.withColumn("text", text).drop(spans_col, deduped_col)
