"""Hash fingerprints for comparing wide values while shuffling little data.

Spark's hash functions ignore nulls and array boundaries, so ``[null, 'a']`` and ``['a']`` would collide,
as would rows where a value shifts to the next column. These fingerprints also hash null flags and array sizes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from bronzemill.functions.columns import column

_NARROW_TYPES = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def row_fingerprint(schema: StructType) -> tuple[Column, Column]:
    """Return two independent 64-bit hashes of the schema's columns."""
    hash_inputs = [
        expr for f in schema for expr in _build_hash_inputs(column(f.name), f.dataType)
    ]
    return xxhash64(lit(1), *hash_inputs), xxhash64(lit(2), *hash_inputs)


def column_fingerprint(field: StructField) -> Column:
    """Return a column's 64-bit hash, or the column itself for numeric, boolean, date and timestamp types."""
    if isinstance(field.dataType, _NARROW_TYPES):
        return column(field.name)
    return xxhash64(*_build_hash_inputs(column(field.name), field.dataType))


def _build_hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    if isinstance(data_type, StructType):
        field_inputs = [
            expr
            for f in data_type
            for expr in _build_hash_inputs(value[f.name], f.dataType)
        ]
        return [value.isNull(), *field_inputs]
    if isinstance(data_type, ArrayType):
        item_inputs = transform(
            value, lambda item: struct(*_build_hash_inputs(item, data_type.elementType))
        )
        return [value.isNull(), array_size(value), item_inputs]
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        hashes = transform(
            map_entries(value),
            lambda entry: xxhash64(*_build_hash_inputs(entry, entry_type)),
        )
        return [value.isNull(), array_size(hashes), sort_array(hashes)]
    return [
        value.isNull(),
        to_json(value) if isinstance(data_type, VariantType) else value,
    ]
