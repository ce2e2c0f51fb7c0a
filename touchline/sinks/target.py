"""Base class for write targets, with shared write modes, row counting and write errors."""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.reporting import log_metrics

# Write behaviour when the table already exists.
WRITE_MODES = ("replace", "append", "fail")


def generate_table_name() -> str:
    """Generate a unique table name that fits within database identifier length limits."""
    return f"touchline_{uuid.uuid4().hex[:20]}"


class TableWriteError(RuntimeError):
    """Raised when a write fails. The `table` attribute holds the table name."""

    def __init__(self, table: str, reason: object):
        super().__init__(f"Could not write the table {table}: {reason}")
        self.table = table


class TableExistsError(TableWriteError):
    """Raised when the table already exists in `fail` mode. The table is left unchanged."""

    def __init__(self, table: str):
        super().__init__(table, "it exists already")


class Target(ABC):
    """Abstract store for named tables. `written` maps each table to the row count last written."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.written: dict[str, int] = {}

    def write(self, table: str, df: DataFrame, mode: str = "replace") -> int:
        """Write `df` and return its row count. A missing table is created from its schema."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"The write mode must be one of {list(WRITE_MODES)}, not {mode!r}"
            )
        return self._counted(
            table, df, lambda observed_df: self._save(table, observed_df, mode)
        )

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def temporary_table(self) -> AbstractContextManager[str]:
        """Return a context manager that yields a unique table name and drops the table on exit."""

    @abstractmethod
    def _save(self, table: str, df: DataFrame, mode: str) -> None:
        """Write `df` atomically, evaluating it only once. May raise TableExistsError."""

    def _counted(
        self, table: str, df: DataFrame, save: Callable[[DataFrame], None]
    ) -> int:
        """Run `save` and return the row count, using an Observation to avoid a separate count job."""
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", table):
            raise ValueError(
                f"A table name takes letters, digits and underscores, not {table!r}"
            )
        observation = Observation()
        try:
            save(df.observe(observation, F.count("*").alias("rows")))
        except TableWriteError:
            raise
        except Exception as error:
            raise TableWriteError(table, error) from error
        self.written[table] = observation.get["rows"]
        log_metrics(table, written_rows=self.written[table])
        return self.written[table]
