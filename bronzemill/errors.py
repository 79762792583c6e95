"""Exceptions that abort a job. All of them leave the table unchanged."""

from __future__ import annotations


class IngestionError(Exception):
    """Base class for the library's exceptions."""


class ConfigurationError(IngestionError, ValueError):
    """A job's parameters are missing or contradict each other."""


class TableNotFound(IngestionError):
    """The requested table or version has not been committed at the given path."""


class ConcurrentCommit(IngestionError):
    """Another writer committed first; retrying the job starts from that commit."""


class AmbiguousMatch(IngestionError):
    """Multiple source rows would update the same target row."""


class SchemaMismatch(IngestionError):
    """The source and table schemas are incompatible. ``problems`` maps column names to their mismatches."""

    def __init__(self, problems: dict[str, str], hint: str):
        self.problems = problems
        details = "; ".join(
            f"{column}: {problem}" for column, problem in problems.items()
        )
        super().__init__(f"the source does not fit the table ({details}); {hint}")
