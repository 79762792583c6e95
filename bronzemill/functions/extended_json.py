"""Type conversion for Extended JSON, the format written by a document store's native export tools.

An ID, date or number may be wrapped in a single-member object, such as ``{"$numberLong": "7"}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from bronzemill.functions.json_values import convert, convert_scalar, get_member
from bronzemill.functions.timestamps import from_utc_time, parse_iso_timestamp

_NUMBER_WRAPPERS = ("$numberInt", "$numberLong", "$numberDecimal", "$numberDouble")
_NUMBER = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_ZERO = r"\A[+-]?[0.]+(?:[eE]|\z)"
# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MILLISECOND_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def convert_extended(value: Column, data_type: DataType) -> Column:
    """Convert a value as ``convert`` does, unwrapping Extended JSON type wrappers at any depth.

    ``$oid`` maps to a struct's ``oid`` field or to a string. Numbers may have an exponent. NaN, infinities,
    invalid dates and numbers that overflow their type become null.
    """
    return convert(value, data_type, _convert_extended_scalar, _get_field_or_oid)


def _get_field_or_oid(value: Column, name: str) -> Column:
    return (
        coalesce(get_member(value, "$oid"), get_member(value, name))
        if name == "oid"
        else get_member(value, name)
    )


def _get_string(value: Column, *names: str) -> Column:
    return get_member(value, *names).try_cast("string")


def _convert_extended_scalar(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (TimestampNTZType, TimestampType, DateType)):
        return from_utc_time(_parse_extended_timestamp(value), data_type)
    if isinstance(data_type, StringType):
        return coalesce(_get_string(value, "$oid"), convert_scalar(value, data_type))
    if not isinstance(data_type, NumericType):
        return convert_scalar(value, data_type)

    raw_text = coalesce(
        *[_get_string(value, wrapper) for wrapper in _NUMBER_WRAPPERS],
        _get_string(value),
    )
    # Normalise zeros, because Spark treats a zero with a large exponent as a large number.
    number_text = regexp_replace(
        regexp_extract(raw_text, _NUMBER, 0), f"{_ZERO}.*", "0"
    )
    if isinstance(data_type, IntegralType):
        decimal_value = number_text.try_cast("decimal(38,18)")
        return when(decimal_value % 1 == 0, decimal_value.try_cast(data_type))
    return number_text.try_cast(data_type)


def _parse_extended_timestamp(value: Column) -> Column:
    raw_text = coalesce(
        _get_string(value, "$date", "$numberLong"), _get_string(value, "$date")
    )
    milliseconds = regexp_extract(raw_text, r"\A-?\d+\z", 0).try_cast("bigint")
    microseconds = when(milliseconds.between(*_MILLISECOND_RANGE), milliseconds * 1000)
    timestamp_from_epoch = timestamp_add(
        "MICROSECOND", microseconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    return coalesce(
        timestamp_from_epoch,
        parse_iso_timestamp(coalesce(raw_text, _get_string(value))),
    )
