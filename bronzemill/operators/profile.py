"""Data profiling: sample rows and per-column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from bronzemill.functions.columns import column, quote_identifiers, union_all
from bronzemill.functions.timestamps import utc_time

SAMPLE_SIZE = 5

_NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)


def sample_lines(rows: DataFrame, size: int = SAMPLE_SIZE) -> list[str]:
    """Return sample rows as JSON lines for logging. The scan stops after ``size`` rows."""
    json_line = to_json(
        struct(*quote_identifiers(rows.columns)), {"ignoreNullFields": "false"}
    )
    return [row[0] for row in rows.select(json_line).take(size)]


def preview(
    rows: DataFrame, order_by: Sequence[str], size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``size`` rows by ``order_by`` as a repeatable preview, without a full sort."""
    return rows.orderBy(*quote_identifiers(order_by)).limit(size)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per top-level column: type, null and distinct counts, min, max and max length.

    A statistic is null if it does not apply to the column's type. A numeric min or max is also
    null if it overflows ``decimal(22,2)``.
    """
    column_stats = [
        _build_column_stats(rows, field, position)
        for position, field in enumerate(rows.schema, 1)
    ]
    profile_df = rows.agg(array(*column_stats).alias("lines")).select(inline("lines"))
    distinct_counts_df = _count_distinct_values(rows)
    if distinct_counts_df is None:
        return profile_df
    n_distinct = coalesce("counted", "n_distinct")
    joined_df = profile_df.join(distinct_counts_df, "column_no", "left").withColumn(
        "n_distinct", n_distinct
    )
    return joined_df.select(profile_df.columns)


def _build_column_stats(rows: DataFrame, field: StructField, position: int) -> Column:
    value = column(field.name)
    data_type = field.dataType
    null_literal = lit(None)
    numeric_value = (
        value if isinstance(data_type, NumericType) else null_literal.cast("int")
    )
    is_temporal = isinstance(data_type, (TimestampNTZType, TimestampType, DateType))
    timestamp = (
        utc_time(rows, field.name)
        if is_temporal
        else null_literal.cast("timestamp_ntz")
    )
    if isinstance(data_type, (StringType, BinaryType)):
        length = F.length(value)
    elif isinstance(data_type, ArrayType):
        length = array_size(value)
    else:
        length = null_literal.cast("int")
    default_n_distinct = (
        null_literal if isinstance(data_type, _NESTED_TYPES) else lit(0)
    )
    return struct(
        lit(field.name).alias("column_name"),
        lit(position).alias("column_no"),
        lit(data_type.simpleString()).alias("data_type"),
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_null"),
        default_n_distinct.cast("bigint").alias("n_distinct"),
        F.min(numeric_value).try_cast("decimal(22,2)").alias("min_number"),
        F.max(numeric_value).try_cast("decimal(22,2)").alias("max_number"),
        F.min(timestamp).alias("min_time"),
        F.max(timestamp).alias("max_time"),
        F.max(length).alias("max_length"),
    )


def _count_distinct_values(rows: DataFrame) -> DataFrame | None:
    """Return exact distinct counts by ``column_no``, or None if all columns are nested.

    Columns of the same type are unpivoted and counted together. Multiple distinct counts in one
    aggregate would instead expand every row once per column, each copy as wide as all the columns.
    """
    structs_by_type: dict[str, list[Column]] = {}
    for position, field in enumerate(rows.schema, 1):
        if not isinstance(field.dataType, _NESTED_TYPES):
            value_struct = struct(
                lit(position).alias("column_no"), column(field.name).alias("value")
            )
            structs_by_type.setdefault(field.dataType.simpleString(), []).append(
                value_struct
            )
    if not structs_by_type:
        return None
    distinct_df = union_all(
        rows.select(inline(array(*structs)))
        .where("value IS NOT NULL")
        .distinct()
        .select("column_no")
        for structs in structs_by_type.values()
    )
    return distinct_df.groupBy("column_no").agg(count("*").alias("counted"))
