"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

from __future__ import annotations

import math
from collections import namedtuple
from pathlib import Path

import duckdb

from touchline.definitions import build_definition_sql
from touchline.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    """Sort rows by the non-float columns first so that rounding errors cannot change the order."""
    rows = [tuple(row) for row in rows]
    num_columns = len(rows[0]) if rows else 0
    is_float = [
        any(isinstance(row[i], float) for row in rows) for i in range(num_columns)
    ]
    column_order = sorted(range(num_columns), key=is_float.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(query, data_dir):
    """Run a query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
            )
        relation = connection.sql(query)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in relation.types]
        return list(zip(relation.columns, types)), relation.fetchall()


def run_sql_definition(name, data_dir):
    """Run one of the library's SQL definitions and return its rows as named tuples."""
    columns, rows = run_sql(build_definition_sql(name), data_dir)
    row_type = namedtuple(name, [column for column, _ in columns])
    return [row_type(*row) for row in rows]


def assert_matches_sql(df, query, data_dir):
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)
