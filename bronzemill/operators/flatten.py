"""Flatten nested documents into relational tables, for tools that do not support structs or arrays."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, map_entries, posexplode, to_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import column

MAIN_TABLE = "main"
POSITION_COLUMN = "element_no"


class _Field(NamedTuple):
    name: str
    value: Column
    data_type: DataType


def flatten(df: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Return a ``main`` table with one row per document, and a child table per array with one row per element.

    A struct becomes ``<column>_<field>`` columns and a ``has_<column>`` flag. An array is replaced by its
    length, ``n_<column>``. Its child table has the ``keys``, a 1-based ``element_no``, and the element's
    fields, or the element itself under the singular of the array's name. Tables for nested arrays also
    include the positions of their parent elements. Maps are treated as arrays of entries, and variants
    become JSON strings. No table needs a shuffle, and each reads only its own columns.
    """
    fields = [
        _Field(field.name, column(field.name), field.dataType) for field in df.schema
    ]
    key_columns = [
        leaf.name
        for field in fields
        if field.name in keys
        for leaf in _iter_leaf_fields(field)
    ]
    if not keys or not set(keys) <= set(df.columns):
        raise ConfigurationError("flat tables need key columns that the collection has")
    tables = list(_flatten_to_tables(MAIN_TABLE, df, fields, key_columns))
    _require_unique_names([name for name, _ in tables])
    return dict(tables)


def _flatten_to_tables(
    name: str, df: DataFrame, fields: list[_Field], key_columns: list[str]
) -> Iterator[tuple[str, DataFrame]]:
    leaves = [leaf for field in fields for leaf in _iter_leaf_fields(field)]
    scalar_fields = [
        leaf for leaf in leaves if not isinstance(leaf.data_type, ArrayType)
    ]
    _require_unique_names([leaf.name for leaf in scalar_fields])
    yield name, df.select(*(leaf.value.alias(leaf.name) for leaf in scalar_fields))

    parent_keys = [
        leaf._replace(name=f"{name}_no") if leaf.name == POSITION_COLUMN else leaf
        for leaf in scalar_fields
        if leaf.name in key_columns
    ]
    for array_field in (
        leaf for leaf in leaves if isinstance(leaf.data_type, ArrayType)
    ):
        child_table = (
            array_field.name if name == MAIN_TABLE else f"{name}_{array_field.name}"
        )
        index_column, element_column, element_type = (
            f"_{child_table}_index",
            f"_{child_table}_element",
            array_field.data_type.elementType,
        )
        child_keys = [
            *parent_keys,
            _Field(POSITION_COLUMN, column(index_column) + 1, IntegerType()),
        ]
        if isinstance(element_type, StructType):
            element_fields = [
                _Field(field.name, column(element_column)[field.name], field.dataType)
                for field in element_type
            ]
        else:
            element_fields = [
                _Field(
                    array_field.name.removesuffix("s"),
                    column(element_column),
                    element_type,
                )
            ]
        exploded_df = df.select(
            "*", posexplode(array_field.value).alias(index_column, element_column)
        )
        yield from _flatten_to_tables(
            child_table,
            exploded_df,
            [*child_keys, *element_fields],
            [field.name for field in child_keys],
        )


def _iter_leaf_fields(field: _Field) -> Iterator[_Field]:
    """Recursively yield the scalar and array columns of a field."""
    name, value, data_type = field
    if isinstance(data_type, StructType):
        yield _Field(f"has_{name}", value.isNotNull(), BooleanType())
        for child in data_type:
            yield from _iter_leaf_fields(
                _Field(f"{name}_{child.name}", value[child.name], child.dataType)
            )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        yield from _iter_leaf_fields(
            _Field(name, map_entries(value), ArrayType(entry_type))
        )
    elif isinstance(data_type, ArrayType):
        yield _Field(f"n_{name}", array_size(value), IntegerType())
        yield field
    elif isinstance(data_type, VariantType):
        yield _Field(name, to_json(value), StringType())
    else:
        yield field


def _require_unique_names(names: list[str]) -> None:
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ConfigurationError(
            f"flattening gives the name {', '.join(duplicates)} twice; rename a column first"
        )
