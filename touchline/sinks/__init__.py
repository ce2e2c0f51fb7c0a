"""Sinks for named tables: a folder, a Spark catalog database or a relational database."""

from touchline.sinks.folder import FolderTarget, scratch_target
from touchline.sinks.target import (
    WRITE_MODES,
    TableExistsError,
    TableWriteError,
    Target,
)

__all__ = [
    "WRITE_MODES",
    "FolderTarget",
    "TableExistsError",
    "TableWriteError",
    "Target",
    "scratch_target",
]
