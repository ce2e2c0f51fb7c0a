"""Helpers for combining boolean conditions into a single column."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
