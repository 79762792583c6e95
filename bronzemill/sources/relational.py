"""Relational table sources, read over JDBC or from a Parquet dump with optional range partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import column, quote_identifier, union_all
from bronzemill.operators.estimates import estimate_partition_bounds
from bronzemill.sources.base import Extract
from bronzemill.storage import join_path

_JDBC_DEFAULTS = {
    # Without a fetch size, the PostgreSQL driver buffers the entire result set in executor memory.
    "fetchsize": "10000",
    # Prevent timestamps without a time zone from being shifted by the reader's local time zone.
    "preferTimestampNTZ": "true",
}
_JDBC_DRIVER_CLASSES = {"jdbc:postgresql:": "org.postgresql.Driver"}
_BACKTICK_DIALECTS = ("jdbc:mysql:", "jdbc:mariadb:")


@dataclass(frozen=True)
class RelationalTable:
    """A source table with its own schema. ``address`` is a JDBC URL or the folder of ``<table>.parquet``.

    If the numeric ``split_column`` is set, the table is read as ``num_ranges`` parallel ranges,
    each over its own connection. Without ``cut_points``, JDBC ranges have equal width, which
    causes skew if the column has gaps or hot values; see ``balanced_for``.
    Fields that may contain credentials are excluded from ``repr``.
    """

    address: str = field(repr=False)
    table: str
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    split_column: str | None = None
    num_ranges: int = 8
    cut_points: Sequence[int] | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if self.num_ranges < 1:
            raise ConfigurationError("a table is read as at least one range")

    def extract(
        self, spark: SparkSession, target_schema: StructType | None = None
    ) -> Extract:
        read = (
            self._read_database if self.address.startswith("jdbc:") else self._read_dump
        )
        return Extract(read(spark))

    def balanced_for(self, df: DataFrame) -> RelationalTable:
        """Return this source with range bounds that evenly split ``df``, such as the previous load."""
        column_name = self._numeric_split_column(df)
        if column_name is None or self.cut_points is not None:
            return self
        values_df = df.select(column(column_name).try_cast("bigint").alias("value"))
        bounds = estimate_partition_bounds(
            values_df, ["value"], self.num_ranges
        ).collect()
        return replace(self, cut_points=[bound.bound_value for bound in bounds] or None)

    def jdbc_properties(self) -> dict[str, str]:
        drivers = (
            driver
            for prefix, driver in _JDBC_DRIVER_CLASSES.items()
            if self.address.startswith(prefix)
        )
        connection_properties = {
            "driver": next(drivers, None),
            "user": self.user,
            "password": self.password,
        }
        properties = {**_JDBC_DEFAULTS, **connection_properties, **self.options}
        return {key: value for key, value in properties.items() if value is not None}

    def _read_database(self, spark: SparkSession) -> DataFrame:
        read_jdbc = partial(
            spark.read.jdbc, self.address, properties=self.jdbc_properties()
        )
        df = read_jdbc(self.table)
        if not self.split_column:
            # A single connection is read by one task. Rebalance to avoid writing the table as one file.
            return df.hint("rebalance")
        quote_char = "`" if self.address.startswith(_BACKTICK_DIALECTS) else '"'
        identifier = (
            quote_char
            + self._split_name(df).replace(quote_char, quote_char * 2)
            + quote_char
        )
        min_max_df = read_jdbc(
            f"(SELECT MIN({identifier}) AS low, MAX({identifier}) AS high FROM {self.table}) extremes"
        )
        return read_jdbc(
            self.table, predicates=range_predicates(identifier, self._cuts(min_max_df))
        )

    def _read_dump(self, spark: SparkSession) -> DataFrame:
        path = join_path(self.address, f"{self.table}.parquet")
        df = spark.read.options(**self.options).parquet(path)
        if not self.split_column:
            return df
        predicates = range_predicates(
            quote_identifier(self._split_name(df)),
            self.balanced_for(df).cut_points or (),
        )
        return union_all(map(df.where, predicates))

    def _numeric_split_column(self, df: DataFrame) -> str | None:
        numeric_columns = {
            f.name.lower(): f.name
            for f in df.schema
            if isinstance(f.dataType, NumericType)
        }
        return (
            numeric_columns.get(self.split_column.lower())
            if self.split_column
            else None
        )

    def _split_name(self, df: DataFrame) -> str:
        """Return the split column name with the casing used in the table schema."""
        column_name = self._numeric_split_column(df)
        if column_name is None:
            raise ConfigurationError(
                f"the split column {self.split_column} is missing or not numeric"
            )
        return column_name

    def _cuts(self, min_max_df: DataFrame) -> Sequence[int]:
        if self.cut_points is not None:
            return self.cut_points
        low, high = min_max_df.first()
        if low is None:
            return []
        width = int(high) - int(low) + 1
        return [
            int(low) + width * n // self.num_ranges for n in range(1, self.num_ranges)
        ]


def range_predicates(identifier: str, cut_points: Sequence[int]) -> list[str]:
    """Build SQL range predicates such that every row matches exactly one, for any cut points.

    The first and last ranges are open-ended, and the first includes nulls.
    """
    bounds = sorted({int(bound) for bound in cut_points})
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{identifier} >= {low} AND {identifier} < {high}"
        for low, high in pairwise(bounds)
    ]
    return [
        f"{identifier} < {bounds[0]} OR {identifier} IS NULL",
        *inner_predicates,
        f"{identifier} >= {bounds[-1]}",
    ]
