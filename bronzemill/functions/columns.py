"""Helpers for quoting column names and combining expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import DataType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote column names for use in ``select`` and ``groupBy``."""
    return [quote_identifier(name) for name in names]


def sql_literal(value: str | None) -> str:
    """Format a string as an SQL literal. Dollar signs are escaped too, to prevent Spark's ${...} substitution."""
    if value is None:
        return "NULL"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quote_identifier(name))


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return a column's data type, resolving its name by Spark's case sensitivity rules."""
    return df.select(quote_identifier(name)).schema[0].dataType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true where all the named columns are non-null."""
    return all_of(column(name).isNotNull() for name in names)


def prevent_pushdown(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Spark pushes a filter below a projection by inlining the projected expression at each
    reference. It does not push a filter through a generator.
    """
    return explode(array(value))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
