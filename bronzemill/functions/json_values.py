"""Strict JSON parsing based on Spark's VARIANT type.

Each line is parsed once. Its members are then looked up by case-sensitive name and converted
individually, so an invalid value becomes null without dropping the row or failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    lit,
    make_valid_utf8,
    map_entries,
    regexp_count,
    regexp_extract,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import column, prevent_pushdown
from bronzemill.functions.json_fallback import MAX_DECIMAL_DIGITS, parse_json_strict
from bronzemill.functions.timestamps import from_utc_time, parse_iso_timestamp
from bronzemill.shipping import ship_package

DOCUMENT_COLUMN = "_document"

_LONG_NUMBER = rf"[0-9][0-9.]{{{MAX_DECIMAL_DIGITS}}}"
_TAGS_BY_KIND = {
    "string": ["STRING"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "object": ["OBJECT"],
    "array": ["ARRAY"],
    "boolean": ["BOOLEAN"],
    "null": ["VOID"],
}
# The pattern that a value's text must match to be cast to each type.
_PATTERNS_BY_TYPE = (
    (IntegralType, r"-?\d+"),
    (DecimalType, r"-?\d+(\.\d+)?"),
    (FractionalType, r"-?\d+(\.\d+)?([eE][+-]?\d+)?"),
    (BooleanType, r"(true|false)"),
)


def with_parsed_document(
    df: DataFrame, text_column: str, *, keep_digits: bool = True
) -> DataFrame:
    """Add ``DOCUMENT_COLUMN``: the parsed line if it is exactly one standard JSON object, otherwise null.

    Most lines are parsed in the JVM. Lines that look like complete objects but fail Spark's parser fall back to
    ``parse_json_strict``. With ``keep_digits``, so do lines containing a number that Spark would round.
    """
    ship_package(df.sparkSession)
    text = column(text_column)
    document = col(DOCUMENT_COLUMN)
    use_native = text.rlike(r"\A\s*\{")
    if keep_digits:
        use_native &= ~text.rlike(_LONG_NUMBER)
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the line in an array
    # with its own hash as a sentinel, which is the second element only if there is no trailing content.
    sentinel = xxhash64(text)
    wrapped_text = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    parsed_df = df.withColumn(
        DOCUMENT_COLUMN,
        prevent_pushdown(when(use_native, try_parse_json(wrapped_text))),
    )
    is_fully_parsed = try_variant_get(DOCUMENT_COLUMN, "$[1]", "bigint") == sentinel
    fallback_text = when(
        document.isNull() & text.rlike(r"(?s)\A\s*\{.*\}\s*\z"), make_valid_utf8(text)
    )
    result = when(
        is_fully_parsed, variant_get(DOCUMENT_COLUMN, "$[0]", "variant")
    ).otherwise(parse_json_strict(fallback_text, keep_digits))
    return parsed_df.withColumn(DOCUMENT_COLUMN, prevent_pushdown(result))


def get_member(value: Column, *names: str) -> Column:
    """Return the value at a path of member names, or null if a member is missing or its parent is not an object."""
    for name in names:
        if '"' in name:
            value = try_element_at(value.try_cast("map<string,variant>"), lit(name))
        else:
            value = variant_get(value, f'$["{name}"]', "variant")
    return value


def flatten_values(document: Column) -> Column:
    """Flatten a document into an array of (``path``, ``value``) structs for the root and every nested value.

    A path is an array of member names, with null in place of each array index.
    """

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        members = transform(
            map_entries(value.try_cast("map<string,variant>")),
            lambda entry: make_node(array_append(path, entry["key"]), entry["value"]),
        )
        elements = transform(
            value.try_cast("array<variant>"),
            lambda element: make_node(
                array_append(path, lit(None).cast("string")), element
            ),
        )
        return coalesce(members, elements, array())

    def append_next_level(levels: Column, _: Column) -> Column:
        return array_append(
            levels, flatten(transform(element_at(levels, -1), get_children))
        )

    initial_levels = array(array(make_node(array(), document)))
    levels = initial_levels.cast(
        "array<array<struct<path:array<string>,value:variant>>>"
    )
    max_depth = zeroifnull(regexp_count(schema_of_variant(document), lit("<")))
    return flatten(
        aggregate(array_repeat(lit(0), max_depth), levels, append_next_level)
    )


def variant_tag(value: Column) -> Column:
    """Return a variant's type tag: VOID, BOOLEAN, BIGINT, DECIMAL, DOUBLE, STRING, ARRAY or OBJECT.

    BIGINT is a number with no fraction or exponent that fits in 64 bits. DOUBLE is a number with
    an exponent or more than 38 digits. Any other number is DECIMAL.
    """
    return substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)


def json_kind(tag: Column) -> Column:
    """Map a ``variant_tag`` to its JSON type name."""
    return coalesce(
        *[when(tag.isin(tags), kind) for kind, tags in _TAGS_BY_KIND.items()]
    )


def variant_to_text(value: Column) -> Column:
    """Return strings unquoted, nulls as null, and other values as compact JSON with sorted keys.

    A number written with a fractional part keeps one, so ``5.0`` stays distinct from ``5``.
    """
    text = try_variant_get(value, "$", "string")
    lost_fraction = (
        schema_of_variant(value).endswith(",0)") & text.try_cast("bigint").isNotNull()
    )
    return concat(text, when(lost_fraction, ".0").otherwise(""))


def convert(
    value: Column,
    data_type: DataType,
    scalar: Callable[[Column, DataType], Column] | None = None,
    field: Callable[[Column, str], Column] = get_member,
) -> Column:
    """Convert a JSON value to ``data_type``, returning null if it has the wrong format or is out of range.

    JSON dialects can override scalar conversion with ``scalar`` and struct field lookup with ``field``.
    """

    def convert_child(child: Column, child_type: DataType) -> Column:
        return convert(child, child_type, scalar, field)

    if isinstance(data_type, VariantType):
        return value
    if isinstance(data_type, StructType):
        fields = [
            convert_child(field(value, f.name), f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(value.try_cast("map<string,variant>").isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value.try_cast("array<variant>"),
            lambda item: convert_child(item, data_type.elementType),
        )
    if isinstance(data_type, MapType) and isinstance(data_type.keyType, StringType):
        entries = value.try_cast("map<string,variant>")
        return transform_values(
            entries, lambda _, map_value: convert_child(map_value, data_type.valueType)
        )
    return (scalar or convert_scalar)(value, data_type)


def convert_scalar(value: Column, data_type: DataType) -> Column:
    """Convert a JSON scalar to ``data_type``.

    Numeric strings are accepted as numbers. Whitespace is not trimmed, and decimals round half away from zero.
    """
    converted = _convert_text(variant_to_text(value), data_type)
    if isinstance(data_type, DecimalType):
        # A number with an exponent was already rounded to a double. Its text no longer shows that, so check the tag.
        return when(variant_tag(value) != "DOUBLE", converted)
    return converted


def _convert_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (TimestampNTZType, TimestampType, DateType)):
        return from_utc_time(parse_iso_timestamp(text), data_type)
    for base_type, pattern in _PATTERNS_BY_TYPE:
        if isinstance(data_type, base_type):
            return regexp_extract(text, rf"\A{pattern}\z", 0).try_cast(data_type)
    raise ConfigurationError(f"JSON has no value of type {data_type.simpleString()}")
