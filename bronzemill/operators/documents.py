"""Parse JSON lines against a declared schema and split them into valid and rejected records."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    is_variant_null,
    lit,
    nullif,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import column, prevent_pushdown
from bronzemill.functions.extended_json import convert_extended
from bronzemill.functions.json_values import (
    DOCUMENT_COLUMN,
    convert,
    get_member,
    with_parsed_document,
)

REASON_COLUMN = "_reason"
RAW_LINE_COLUMN = "_raw_line"


@dataclass(frozen=True)
class DocumentSchema:
    """The columns to extract from each document. Their types are fixed regardless of the data.

    ``columns`` is a schema or DDL string; if omitted, an incremental load uses the target table's schema.
    ``paths`` gives the dotted field path of each column that is not a top-level field of the
    same name; an empty path selects the whole document. ``required`` maps error labels to required
    columns: ``{"key": "id"}`` gives the rejection reasons ``missing_key`` and ``bad_key``.
    ``extended`` enables Extended JSON type wrappers for ids, dates and numbers.
    """

    columns: StructType | str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    required: Mapping[str, str] = field(default_factory=dict)
    extended: bool = False

    def struct(self) -> StructType:
        if self.columns is None:
            raise ConfigurationError("the document schema declares no columns")
        return (
            StructType.fromDDL(self.columns)
            if isinstance(self.columns, str)
            else self.columns
        )


def validate_lines(
    lines: DataFrame, text_column: str, schema: DocumentSchema
) -> DataFrame:
    """Add the declared columns and a rejection reason (``REASON_COLUMN``, null if valid) to each line.

    The reason is ``malformed`` unless the line is exactly one JSON object, and otherwise comes from
    the first missing or invalid required column. ``text_column`` is renamed to ``RAW_LINE_COLUMN``.
    """
    declared_schema = schema.struct()
    document = col(DOCUMENT_COLUMN)
    unknown_columns = sorted(
        {*schema.paths, *schema.required.values()} - set(declared_schema.names)
    )
    if unknown_columns:
        raise ConfigurationError(
            f"the document schema has no column {', '.join(unknown_columns)}"
        )
    raw_values = {name: get_member(document, name) for name in declared_schema.names}
    for name, path in schema.paths.items():
        raw_values[name] = get_member(document, *path.split(".")) if path else document

    errors = [when(document.isNull(), "malformed")]
    for label, name in schema.required.items():
        errors.append(
            when(
                raw_values[name].isNull() | is_variant_null(raw_values[name]),
                f"missing_{label}",
            )
        )
        errors.append(when(column(name).isNull(), f"bad_{label}"))
    # Unlike CASE branches, concat_ws arguments benefit from common subexpression elimination.
    first_error = nullif(substring_index(concat_ws("\n", *errors), "\n", 1), lit(""))
    convert_value = convert_extended if schema.extended else convert
    typed_columns = [
        convert_value(raw_values[f.name], f.dataType).alias(f.name)
        for f in declared_schema
    ]
    parsed_df = with_parsed_document(
        lines.withColumnRenamed(text_column, RAW_LINE_COLUMN), RAW_LINE_COLUMN
    )
    typed_df = parsed_df.select("*", *typed_columns).withColumn(
        REASON_COLUMN, first_error
    )
    return typed_df.withColumn(
        REASON_COLUMN, prevent_pushdown(col(REASON_COLUMN))
    ).drop(DOCUMENT_COLUMN)


def split_lines(
    lines: DataFrame, text_column: str, schema: DocumentSchema
) -> tuple[DataFrame, DataFrame]:
    """Return the valid documents as typed rows, and the rejected lines unchanged with a ``reason``."""
    return _split_by_validity(
        validate_lines(lines, text_column, schema), lines, text_column
    )


@contextmanager
def split_lines_materialized(
    lines: DataFrame, text_column: str, schema: DocumentSchema
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Like ``split_lines``, but persisted within the context so writing both outputs parses each line once."""
    raw_line_if_rejected = when(col(REASON_COLUMN).isNotNull(), col(RAW_LINE_COLUMN))
    validated_df = validate_lines(lines, text_column, schema).withColumn(
        RAW_LINE_COLUMN, raw_line_if_rejected
    )
    try:
        yield _split_by_validity(
            validated_df.persist(StorageLevel.DISK_ONLY), lines, text_column
        )
    finally:
        validated_df.unpersist()


def _split_by_validity(
    validated_df: DataFrame, lines: DataFrame, text_column: str
) -> tuple[DataFrame, DataFrame]:
    reason = col(REASON_COLUMN)
    original_columns = [
        column(RAW_LINE_COLUMN if name == text_column else name).alias(name)
        for name in lines.columns
    ]
    valid_df = validated_df.where(reason.isNull()).drop(RAW_LINE_COLUMN, REASON_COLUMN)
    return valid_df, validated_df.where(reason.isNotNull()).select(
        *original_columns, reason.alias("reason")
    )
