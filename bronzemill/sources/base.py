"""The source interface used by load jobs. A plain DataFrame is also accepted as a source."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A connection URL can contain credentials in its userinfo (before the @) or in a parameter.
_USER_INFO_PATTERN = re.compile(r"(?<=//)[^/\s]+(?=@)")
_SECRET_PARAM_PATTERN = re.compile(r"(?i)((?:password|pwd|secret|token)\w*=)[^&;\s]*")


@dataclass(frozen=True)
class Extract:
    """Rows extracted from a source. Call ``count_left_out`` only after they have been written."""

    rows: DataFrame
    count_left_out: Callable[[], int] = lambda: 0


class Source(Protocol):
    """Protocol for data sources that a job can read from."""

    def extract(
        self, spark: SparkSession, fallback_schema: StructType | None = None
    ) -> Extract:
        """Define a lazy read. A source with no schema of its own uses ``fallback_schema``."""


def extract(
    spark: SparkSession,
    source: Source | DataFrame,
    fallback_schema: StructType | None = None,
) -> Extract:
    """Define a lazy read of a ``Source`` or a DataFrame."""
    return (
        Extract(source)
        if isinstance(source, DataFrame)
        else source.extract(spark, fallback_schema)
    )


def redact(text: str, *secrets: str | None) -> str:
    """Mask connection URL credentials and the given secrets so that ``text`` is safe to log."""
    for secret in filter(None, secrets):
        text = text.replace(secret, "***")
    return _SECRET_PARAM_PATTERN.sub(r"\1***", _USER_INFO_PATTERN.sub("***", text))
