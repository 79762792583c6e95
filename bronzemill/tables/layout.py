"""Table layout: partitioning, dropped columns and file format."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    when,
)

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import column
from bronzemill.functions.timestamps import YEAR_MONTH, with_year_month
from bronzemill.operators.inference import drop_fields

TABLE_FORMATS = ("parquet", "orc")
# Spark's folder name for a null or empty partition value, and the characters it percent-encodes in paths.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHAR_PATTERN = r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
_MAX_FOLDER_NAME_BYTES = 255


@dataclass(frozen=True)
class Layout:
    """The storage layout of a bronze table, persisted with the table and applied to every later write.

    ``month_of`` is a time column from which the ``year`` and ``month`` partition columns are derived.
    ``partition_by`` lists source columns to partition by directly; empty strings in them are stored
    as null, and a value that cannot be encoded in a folder name fails the write. ``drop`` lists
    top-level columns to exclude, and may include ``month_of`` and columns missing from the source.
    ``table_format`` is the data file format. With ``mirror``, every commit also updates a
    plain copy of the current rows at ``BronzeTable.mirror_path``.
    """

    month_of: str | None = None
    partition_by: Sequence[str] = ()
    drop: Sequence[str] = ()
    table_format: str = "parquet"
    mirror: bool = False

    def __post_init__(self):
        if self.table_format not in TABLE_FORMATS:
            raise ConfigurationError(
                f"the table format must be {' or '.join(TABLE_FORMATS)}"
            )
        object.__setattr__(self, "partition_by", _to_name_tuple(self.partition_by))
        object.__setattr__(self, "drop", tuple(sorted(_to_name_tuple(self.drop))))
        self.require_stored(self.partition_columns)

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return (*(YEAR_MONTH if self.month_of else ()), *self.partition_by)

    def apply(self, df: DataFrame) -> DataFrame:
        """Derive the partition columns, then drop the excluded columns."""
        if self.month_of:
            df = with_year_month(df, self.month_of)
        partition_columns = {name.lower() for name in self.partition_by}
        for name, data_type in df.dtypes:
            if name.lower() in partition_columns and data_type == "string":
                df = df.withColumn(name, _normalize_partition_value(name))
        return drop_fields(df, self.drop)

    def gather(self, filtered_df: DataFrame) -> DataFrame:
        """Rebalance a filtered DataFrame to avoid writing one small file per input split.

        This is a no-op for partitioned layouts, whose writes already rebalance.
        """
        return filtered_df if self.partition_columns else filtered_df.hint("rebalance")

    def require_stored(self, required_columns: Iterable[str]) -> None:
        """Raise ``ConfigurationError`` if the layout drops any of ``required_columns``."""
        dropped_columns = {name.lower() for name in self.drop}
        conflicts = [
            name for name in required_columns if name.lower() in dropped_columns
        ]
        if conflicts:
            raise ConfigurationError(
                f"the job needs {', '.join(conflicts)}, which the layout drops"
            )


def _normalize_partition_value(name: str) -> Column:
    """Validate a string partition column and convert empty strings to null, as Spark reads them back."""
    value = column(name)
    n_bytes = octet_length(
        regexp_replace(concat(lit(name), value), _ESCAPED_CHAR_PATTERN, "%00")
    ) + len("=")
    return (
        when(
            value == NULL_PARTITION,
            raise_error(
                f"{name} cannot be partitioned by: {NULL_PARTITION} means null"
            ),
        )
        .when(
            n_bytes > _MAX_FOLDER_NAME_BYTES,
            raise_error(f"{name} cannot be partitioned by: a value is too long"),
        )
        .when(value != "", value)
    )


def _to_name_tuple(names: str | Iterable[str]) -> tuple[str, ...]:
    return (names,) if isinstance(names, str) else tuple(names)
