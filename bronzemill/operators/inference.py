"""Infer a table schema for a schemaless collection from all of its documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    lower,
    map_filter,
    nullif,
    size,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from bronzemill.functions.columns import column
from bronzemill.functions.json_fallback import MAX_DEPTH
from bronzemill.functions.json_values import (
    DOCUMENT_COLUMN,
    get_member,
    variant_to_text,
    with_parsed_document,
)
from bronzemill.operators.census import count_values, resolve_field_types

VERBATIM_COLUMN = "_verbatim"

_SCALAR_TYPES = {"boolean": BooleanType(), "bigint": LongType(), "double": DoubleType()}
# Integers of 16 or more digits may lose precision as doubles. Spark writes such doubles in scientific notation.
_LARGE_INTEGER_PATTERN = r"[0-9](?<![.\w][0-9])[0-9]{15}"
_LARGE_DOUBLE_PATTERN = r"\dE(?:1[5-9]|[2-9]\d|\d{3})|Infinity"
_OBJECT_LIKE_STRING_PATTERN = r'"(?: |\\[tnr]|\\u00(?:20|0[9aAdD]))*+(?:\{|\\u007[bB])'


@dataclass(frozen=True)
class InferredSchema:
    """A schema covering every field of every document, and the number of invalid lines skipped."""

    schema: StructType
    n_left_out: int

    def apply(self, lines: DataFrame, text_column: str) -> DataFrame:
        """Parse the documents into typed rows and append ``VERBATIM_COLUMN``.

        That column is null unless the conversion may be lossy or ambiguous: a double may have rounded
        an integer, or a string looks like a serialized JSON object. It then holds the affected
        top-level fields as a JSON object.

        Column names must be unique ignoring case. The most common spelling keeps its
        name, and the others get a numeric suffix: ``Date``, ``date_2``.
        """
        parsed_df = with_parsed_document(lines, text_column).where(
            col(DOCUMENT_COLUMN).isNotNull()
        )
        row = (
            col(DOCUMENT_COLUMN)
            .try_cast(self.schema)
            .cast(_sanitize_field_names(self.schema, VERBATIM_COLUMN))
        )
        typed_df = parsed_df.select(
            column(text_column).alias("line"), DOCUMENT_COLUMN, row.alias("row")
        )
        line = col("line")
        may_lose_precision = line.rlike(_LARGE_INTEGER_PATTERN) & to_json("row").rlike(
            _LARGE_DOUBLE_PATTERN
        )
        verbatim_pattern = f"{_LARGE_INTEGER_PATTERN}|{_OBJECT_LIKE_STRING_PATTERN}"
        verbatim_fields = _filter_json_fields(
            col(DOCUMENT_COLUMN),
            lambda _, value: to_json(value).rlike(verbatim_pattern),
        )
        return typed_df.select(
            "row.*",
            when(
                may_lose_precision | line.rlike(_OBJECT_LIKE_STRING_PATTERN),
                verbatim_fields,
            ).alias(VERBATIM_COLUMN),
        )


def infer_schema(
    lines: DataFrame, text_column: str, keep_whole: Sequence[str] = ()
) -> InferredSchema:
    """Infer the schema in one pass over all documents, so that even rare fields get a column.

    Fields with conflicting types become strings. Numbers are ``bigint`` if all are 64-bit integers, and
    otherwise ``double``. Containers nested deeper than ``MAX_DEPTH`` become JSON strings. The dotted paths
    in ``keep_whole`` become variants, which suits objects with dynamic keys that would
    otherwise produce one column per key.
    """
    counts = count_values(lines, text_column)
    dotted_path = array_join("path", ".")
    for path in keep_whole:
        counts = counts.where(~dotted_path.startswith(f"{path}."))
    field_type = when(dotted_path.isin(list(keep_whole)), "variant").otherwise(
        col("inferred_type")
    )
    children, n_skipped = defaultdict(list), 0
    for field in (
        resolve_field_types(counts.where(size("path") <= MAX_DEPTH))
        .withColumn("kind", field_type)
        .collect()
    ):
        if field.path:
            children[tuple(field.path[:-1])].append(field)
        else:
            n_skipped = field.n_present - field.n_values
    return InferredSchema(_build_struct_type((), children), n_skipped)


def field_as_text(df: DataFrame, path: str) -> Column:
    """Extract the field at a dotted path as a string, regardless of its inferred type.

    Also resolves fields whose parent is stored as a JSON string. Returns null if no document has the field.
    """
    root_field, *nested_path = path.split(".")
    verbatim_value = get_member(try_parse_json(VERBATIM_COLUMN), root_field)
    return when(verbatim_value.isNull(), _stored_field_as_text(df, path)).otherwise(
        variant_to_text(get_member(verbatim_value, *nested_path))
    )


def drop_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop top-level columns, also removing them from ``VERBATIM_COLUMN`` if it is present."""
    if names and VERBATIM_COLUMN in df.columns:
        dropped_names = [name.lower() for name in names]
        remaining_fields = _filter_json_fields(
            try_parse_json(VERBATIM_COLUMN),
            lambda name, _: ~lower(name).isin(dropped_names),
        )
        df = df.withColumn(VERBATIM_COLUMN, remaining_fields)
    return df.drop(*names)


def _filter_json_fields(
    document: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    return nullif(
        to_json(map_filter(document.try_cast("map<string,variant>"), predicate)),
        lit("{}"),
    )


def _stored_field_as_text(df: DataFrame, path: str) -> Column:
    path_parts = path.split(".")
    value, data_type = None, df.schema
    while path_parts and isinstance(data_type, StructType):
        name = _resolve_column_name(path_parts.pop(0), data_type.names)
        if name is None:
            return lit(None).cast("string")
        value = column(name) if value is None else value[name]
        data_type = data_type[name].dataType
    if isinstance(data_type, VariantType):
        return variant_to_text(get_member(value, *path_parts))
    if path_parts:
        return variant_to_text(
            get_member(try_parse_json(value.cast("string")), *path_parts)
        )
    if isinstance(data_type, (StructType, ArrayType)):
        return to_json(value)
    if isinstance(data_type, DoubleType):
        integer_value = value.try_cast("bigint")
        return when(integer_value == value, integer_value.cast("string")).otherwise(
            value.cast("string")
        )
    return value.cast("string")


def _build_struct_type(path: tuple, children: Mapping[tuple, list[Row]]) -> StructType:
    sorted_fields = sorted(
        children[path], key=lambda f: (f.path[-1].lower(), -f.n_present, f.path[-1])
    )
    return StructType(
        [
            StructField(f.path[-1], _resolve_data_type(f, children))
            for f in sorted_fields
        ]
    )


def _resolve_data_type(field: Row, children: Mapping[tuple, list[Row]]) -> DataType:
    child_fields = children[tuple(field.path)]
    if field.kind == "variant":
        return VariantType()
    if field.kind == "array" and len(field.path) < MAX_DEPTH:
        return ArrayType(
            _resolve_data_type(child_fields[0], children)
            if child_fields
            else StringType()
        )
    if field.kind == "struct" and child_fields:
        return _build_struct_type(tuple(field.path), children)
    return _SCALAR_TYPES.get(field.kind, StringType())


def _resolve_column_name(name: str, column_names: Sequence[str]) -> str | None:
    """Return a field's column name, allowing for a numeric suffix added after a case-insensitive collision."""
    if name in column_names:
        return name
    has_collision = name.lower() in map(str.lower, column_names)
    suffixed_names = (
        candidate
        for candidate in column_names
        if has_collision and re.fullmatch(rf"{re.escape(name)}_\d+", candidate)
    )
    return next(suffixed_names, None)


def _sanitize_field_names(data_type: DataType, *reserved_names: str) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_sanitize_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    original_names = {name.lower() for name in data_type.names}
    used_names = {"", *reserved_names}
    fields = []
    for field in data_type:
        name = field.name
        if name.lower() in used_names:
            suffixed_names = (f"{field.name}_{suffix}" for suffix in count(2))
            name = next(
                name
                for name in suffixed_names
                if name.lower() not in used_names | original_names
            )
        used_names.add(name.lower())
        fields.append(StructField(name, _sanitize_field_names(field.dataType)))
    return StructType(fields)
